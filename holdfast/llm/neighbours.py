"""Approximate maximum inner product search (MIPS) with a permutation index.

Each vector is represented by an ordered list of its nearest pivots. Similar vectors have similar
pivot rankings, so the Spearman footrule distance between two rankings is a proxy for their angle,
and can be accumulated from one inverted file per pivot (Amato and Savino, "Approximate Similarity
Search in Metric Spaces using Inverted Files", 2008). The top candidates are then reranked using
the original vectors.

The index is hash-partitioned by id into shards of bounded size, each with its own inverted files.
Frequent pivots and heavily duplicated vectors therefore do not cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from holdfast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    concat_ranges,
)
from holdfast.llm.samples import bounded_sample
from holdfast.llm.tasks import Columns, map_batches, prepare_session
from holdfast.plans.scratch import materialize

# Maximum number of vectors, and of vector components, per shard or query block.
SHARD_ROWS = 8192
SHARD_VALUES = 1 << 22

_PIVOT_TYPE = np.dtype("<u2")
_ROW_BATCH_SIZE = 512
_QUERY_BATCH_SIZE = 32
_TRIAL_SEARCHES = 48
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Pivots:
    """Pivot unit vectors, one per row. A permutation lists the `depth` nearest pivots."""

    directions: np.ndarray
    depth: int

    def cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between every vector and every pivot."""
        return _normalize_vectors(vectors)[0] @ self.directions.T

    def permutations(self, cosines: np.ndarray) -> np.ndarray:
        """Return the indices of the nearest pivots for each row of cosines, nearest first."""
        nearest = np.argpartition(-cosines, self.depth - 1)[..., : self.depth]
        order = np.argsort(-np.take_along_axis(cosines, nearest, -1))
        return np.take_along_axis(nearest, order, -1).astype(_PIVOT_TYPE)


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a DataFrame of each vector's `shard`, `vec_id`, `vector` and `permutation`."""

    pivots: Pivots
    shards: int
    entries: DataFrame


class InvertedFiles:
    """One posting list of shard rows per pivot, weighted by `depth` minus the pivot's position."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._size, self._depth = permutations.shape
        # Every search copies `depth` posting lists, so use the smallest types that cannot overflow.
        row_type = np.min_scalar_type(self._size)
        sum_type = np.min_scalar_type(self._depth * (self._depth + 1) // 2)
        self._weight_at = np.arange(self._depth, 0, -1).astype(sum_type)
        self._file_sizes = np.bincount(permutations.ravel(), minlength=num_pivots)
        by_pivot = np.argsort(permutations.ravel(), kind="stable")
        split_offsets = lengths_to_offsets(self._file_sizes)[1:-1]
        self._rows = np.split((by_pivot // self._depth).astype(row_type), split_offsets)
        self._weights = np.split(self._weight_at[by_pivot % self._depth], split_offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to a permutation; unlisted pivots rank at `depth`.

        Disjoint rankings have distance depth * (depth + 1), and each shared pivot subtracts twice
        the smaller of its two weights, so only the posting lists of the given pivots are read.
        """
        pivot_ids = permutation.tolist()
        weights = np.concatenate([self._weights[pivot] for pivot in pivot_ids])
        np.minimum(
            weights,
            np.repeat(self._weight_at, self._file_sizes[permutation]),
            out=weights,
        )
        rows = np.concatenate([self._rows[pivot] for pivot in pivot_ids], dtype=np.intp)
        overlap = np.zeros(self._size, weights.dtype)
        np.add.at(overlap, rows, weights)
        return self._depth * (self._depth + 1) - 2.0 * overlap


def build_index(
    vectors: DataFrame, *, max_pivots: int = 1024, depth_fraction: float = 0.125
) -> PermutationIndex:
    """Build a permutation index over the valid (`vec_id`, `embedding`) rows.

    The pivots are a deterministic sample of at most `max_pivots` distinct vectors, and each
    permutation lists the nearest `depth_fraction` of them. A row is skipped if its id is null, or
    its vector is null, zero, or contains a null or non-finite component. Shorter vectors are
    treated as zero-padded. Other columns are ignored.
    """
    if not 0 < max_pivots < 1 << 16 or not 0 < depth_fraction <= 1:
        raise ValueError("there must be 1 to 65535 pivots, and a share of them listed")
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    num_rows, num_ids, dim = valid_df.selectExpr(
        "count(*)", "approx_count_distinct(vec_id)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample = bounded_sample(valid_df, "vec_id", 2 * max_pivots, num_ids).toArrow()
    directions, _ = _normalize_vectors(
        _to_matrix(sample["vector"].combine_chunks(), dim)
    )
    unique_indices = np.sort(np.unique(directions, axis=0, return_index=True)[1])[
        :max_pivots
    ]
    pivots = Pivots(
        directions[unique_indices], math.ceil(depth_fraction * len(unique_indices))
    )
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                cosines = pivots_bc.value.cosines(_to_matrix(chunk["vector"], dim))
                permutations = pivots_bc.value.permutations(cosines)
                offsets = np.arange(len(chunk) + 1) * pivots_bc.value.depth
                yield {
                    "vec_id": chunk["vec_id"],
                    "vector": chunk["vector"],
                    "permutation": to_binary_array(permutations.ravel(), offsets),
                }

    num_shards = max(1, math.ceil(num_rows / _rows_per_task(dim)))
    schema = "vec_id long, vector array<double>, permutation binary"
    ranked_df = map_batches(valid_df, rank_pivots, schema)
    sharded_df = ranked_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards).cast("int")
    )
    return PermutationIndex(pivots, num_shards, materialize(sharded_df))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.97,
    min_reranked: int = 200,
) -> DataFrame:
    """Find each query's approximate top `k` rows by inner product, excluding its own id.

    `queries` follows the schema and validation rules of `build_index`. Queries are grouped into
    blocks, and every block is searched against every shard. Each shard reranks its nearest rows by
    footrule distance, using a few of its own rows as trial queries to estimate how many are needed
    to reach `target_recall`. It reranks at least `min_reranked` rows, plus any ties at the cutoff.
    Harder data therefore increases run time instead of reducing recall.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `score`. Ties are
    broken by the smaller vec_id. Duplicate entry ids keep their best score, and duplicate query
    ids keep their smallest vector. The result is empty if there are no entries or no queries.
    """
    spark = queries.sparkSession
    prepare_session(spark)
    pivots_bc = spark.sparkContext.broadcast(index.pivots)

    def search_shard(query_block: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(query_block) or not len(entries):
            return _RESULT_SCHEMA.empty_table()
        shard = _Shard(pivots_bc.value, entries)
        rerank_count = max(shard.reranking_needed(k, target_recall), min_reranked, k)
        vectors = _to_matrix(
            query_block["vector"].combine_chunks(), pivots_bc.value.directions.shape[1]
        )
        return shard.search(
            query_block["query_id"].to_numpy(), vectors, k, rerank_count
        )

    query_df = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = materialize(query_df)
    num_blocks = max(
        1,
        math.ceil(query_df.count() / _rows_per_task(index.pivots.directions.shape[1])),
    )
    query_df = query_df.withColumns(
        {
            "block": pmod(xxhash64("query_id"), num_blocks).cast("int"),
            "shard": _explode_range(index.shards),
        }
    )
    entries_df = index.entries.withColumn("block", _explode_range(num_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_df.groupBy("shard", "block")
        .cogroup(entries_df.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


class _Shard:
    """The in-memory vectors and inverted files of one shard."""

    def __init__(self, pivots: Pivots, entries: pa.Table):
        entries = entries.sort_by("vec_id")
        num_pivots, dim = pivots.directions.shape
        self._pivots = pivots
        self._ids = entries["vec_id"].to_numpy()
        self._repeats = np.count_nonzero(self._ids[1:] == self._ids[:-1])
        self._vectors = _to_matrix(entries["vector"].combine_chunks(), dim)
        _, self._lengths = _normalize_vectors(self._vectors)
        buffer, _ = get_string_buffers(entries["permutation"].combine_chunks())
        self._files = InvertedFiles(
            buffer.view(_PIVOT_TYPE).reshape(len(entries), -1), num_pivots
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, rerank_count: int
    ) -> pa.Table:
        """Run `nearest` for each query in a block and return the combined results."""
        query_args = zip(query_ids, queries, self._promises(queries), strict=True)
        ids, scores = zip(
            *(self.nearest(*args, k, rerank_count) for args in query_args), strict=True
        )
        result_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
            _RESULT_SCHEMA,
        )

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        k: int,
        rerank_count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank the top `rerank_count` rows by estimate; return the top `k` ids and exact scores."""
        rows = np.flatnonzero(self._ids != query_id)
        if len(rows) > rerank_count:
            estimates = estimates[rows]
            rows = rows[
                ~(estimates < np.partition(estimates, -rerank_count)[-rerank_count])
            ]
        # Unlike a matrix product, this gives equal vectors equal scores regardless of row position.
        products = self._vectors.take(rows, axis=0)
        products *= query
        scores = products.sum(axis=1)
        # Fetch one extra row per duplicate so that `k` distinct ids remain after deduplication.
        order = _top_k_indices(scores, k + self._repeats)
        if self._repeats:
            first_indices = np.unique(self._ids[rows[order]], return_index=True)[1]
            order = order[np.sort(first_indices)[:k]]
        return self._ids[rows[order]], scores[order]

    def reranking_needed(self, k: int, recall: float) -> int:
        """Estimate how many rows to rerank to reach `recall`, using sampled rows as queries."""
        trial_queries = np.unique(
            self._vectors[:: math.ceil(len(self._ids) / _TRIAL_SEARCHES)], axis=0
        )
        ranks = []
        for query, estimates in zip(
            trial_queries, self._promises(trial_queries), strict=True
        ):
            true_neighbours = np.argsort(-(self._vectors @ query))[: k + 1]
            ranks.append(
                np.count_nonzero(estimates > estimates[true_neighbours, None], axis=1)
                + 1
            )
        return math.ceil(np.quantile(np.concatenate(ranks), recall))

    def _promises(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's estimated inner products. Rows of equal norm keep footrule order.

        The pivots are a sample of the rows, so their cosines provide estimates of the mean,
        standard deviation and minimum.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            # Stack one-row matrices so that rounding does not depend on a query's batch position.
            cosines = self._pivots.cosines(
                queries[start : start + _QUERY_BATCH_SIZE, None]
            )[:, 0]
            footrules = list(
                map(self._files.footrule, self._pivots.permutations(cosines))
            )
            cosine_stats = (
                cosines.mean(axis=1),
                cosines.std(axis=1),
                cosines.min(axis=1),
            )
            for distances, mean, std, min_cosine in zip(
                footrules, *cosine_stats, strict=True
            ):
                z_scores = (distances.mean() - distances) / (distances.std() or 1)
                yield self._lengths * np.maximum(mean + std * z_scores, min_cosine)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest scores without a full sort.

    Ties keep their input order, and NaN sorts last.
    """
    keys, candidates = -scores, np.arange(len(scores))
    if 0 < k < len(scores):
        candidates = candidates[~(keys > np.partition(keys, k - 1)[k - 1])]
    return candidates[np.argsort(keys[candidates], kind="stable")[:k]]


def _filter_valid_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long").alias(id_alias),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return typed_df.where(col(id_alias).isNotNull() & is_finite & is_nonzero)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _rows_per_task(dim: int) -> int:
    return max(1, min(SHARD_ROWS, SHARD_VALUES // dim))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with `dim` columns, zero-padding or truncating as needed.

    Truncation is safe because a query's extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    lengths = np.minimum(lengths, dim)
    matrix = np.zeros((len(vectors), dim))
    values = vectors.flatten().to_numpy()[concat_ranges(starts, lengths)]
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, scaling first so squares do not overflow or underflow."""
    scale = np.maximum(
        np.abs(vectors).max(axis=-1, keepdims=True), np.finfo(float).tiny
    )
    norms = np.maximum(np.linalg.norm(vectors / scale, axis=-1, keepdims=True), 1)
    return vectors / scale / norms, (scale * norms)[..., 0]
