"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Identical texts are deduplicated into one shingle set, which gets a bitmap signature and a
   prefix of its rarest shingles.
2. Matching sets share several prefix shingles and fall in the same or adjacent size bands, so
   candidates are grouped into *cells*: the sets in one size band that share a prefix shingle.
3. Each cell is processed as one *tile*, or split into several if it is too large for one task.
4. Within a tile, bitmap popcounts give an upper bound on each overlap. Only the remaining
   candidates are joined with their sorted shingle arrays and verified by exact intersection.

No step produces false negatives, and candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.llm.components import connected_components
from holdfast.llm.fetching import KeyBloomFilter, bloom_filter_join
from holdfast.llm.shingles import SimilarityConfig, bitmap_of, stack_bitmaps
from holdfast.llm.tallies import collect_counts, tally
from holdfast.llm.tasks import (
    Columns,
    colocate_groups,
    groups,
    batch_results,
    map_batches,
    text_digest,
    sanitize_text,
    with_text_columns,
)
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize, scratch_scope
from holdfast.plans.sizing import max_rows_per_task

# Number of counters in the shingle frequency sketch. Affects performance only, never the result.
SKETCH_CELLS = 1 << 21

# Approximate maximum number of sets and shingles on one side of a tile.
TILE_SETS = 256
TILE_SHINGLES = 1 << 20

_DOCUMENT_KEYS = ["doc_id", "digest"]
_CELL_KEYS = ["anchor", "band"]
_TILE_KEYS = [*_CELL_KEYS, "row", "column"]
_BOTH_SIDES = -1


def jaccard_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest doc_id in
    its component) and `digest` (of its text). A large cluster of near-duplicates takes linear
    work, because sets already known to be connected are not compared again.

    A text that is null or has no words has no shingles and matches nothing, not even an identical
    text. Long texts are not truncated. The threshold is inclusive. Rows with duplicate ids are
    clustered by text like any others, and rows with a null id are dropped. Other columns are
    ignored.
    """
    texts = _select_text_with_digest(documents)
    with scratch_scope(documents.sparkSession) as keep:
        sets = _build_shingle_sets(texts, similarity)
        labelled = _with_component(sets, _compute_components(texts, sets, similarity))
        min_doc_ids = labelled.groupBy("component").agg(
            F.min("doc_id").alias("first_id")
        )
        digest_components = skew_safe_join(
            labelled.select("digest", "size", "component"), min_doc_ids, ["component"]
        )
        members = skew_safe_join(
            materialize(texts.drop("text")), digest_components, ["digest"]
        )
        component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
        result = members.withColumns(
            {"n_shingles": col("size"), "component_id": component_id}
        )
        return keep(result.select("doc_id", "n_shingles", "component_id", "digest"))


def jaccard_links(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each matching pair of distinct texts once, with `left_id` <= `right_id`.

    Each text is represented by its smallest doc_id; use the `digest` from `jaccard_components` to
    find the documents that share it. Edge cases are handled as in `jaccard_components`.
    """
    texts = _select_text_with_digest(documents)
    with scratch_scope(documents.sparkSession) as keep:
        sets = _build_shingle_sets(texts, similarity)
        members = _cell_members(sets, similarity).withColumn("settled", lit(False))
        candidates = _filter_by_bitmap(_cross_tiles(members), sets, similarity)
        shingle_arrays = _recompute_shingles(texts, sets, candidates, similarity)
        links = _verify_candidates(
            candidates, shingle_arrays, similarity, spanning=False
        ).distinct()
        for side in ("left", "right"):
            doc_ids = sets.select(
                col("set_id").alias(side), col("doc_id").alias(f"{side}_doc")
            )
            links = skew_safe_join(links, doc_ids, [side])
        id_columns = "left_doc", "right_doc"
        return keep(
            links.select(
                least(*id_columns).alias("left_id"),
                greatest(*id_columns).alias("right_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component of `jaccard_components`.

    All columns are preserved. If several rows have the same id and text, an arbitrary one is kept.
    Only rows that match a Bloom filter of the ids with rows to drop are shuffled.
    """
    members = jaccard_components(documents, similarity)
    is_representative = col("doc_id") == col("component_id")
    has_rows_to_drop = (count("*") > 1) | ~every(is_representative)
    duplicate_ids = (
        members.groupBy("doc_id").agg(has_rows_to_drop.alias("loses")).where("loses")
    )
    bloom_filter = KeyBloomFilter(
        materialize(duplicate_ids.select("doc_id")), ["doc_id"]
    )
    retained_keys = materialize(
        bloom_filter.passing(members.where(is_representative))
        .select(_DOCUMENT_KEYS)
        .distinct()
    )

    valid_docs = documents.where(col("doc_id").isNotNull())
    keyed_docs = valid_docs.select(
        "doc_id", text_digest(), struct("*").alias("document")
    )
    deduplicated = bloom_filter_join(
        retained_keys, bloom_filter.passing(keyed_docs), _DOCUMENT_KEYS
    ).dropDuplicates(_DOCUMENT_KEYS)
    return (
        bloom_filter.failing(keyed_docs).unionByName(deduplicated).select("document.*")
    )


def _select_text_with_digest(documents: DataFrame) -> DataFrame:
    valid_docs = documents.where(col("doc_id").isNotNull())
    return valid_docs.select("doc_id", text_digest(), sanitize_text())


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `set_id`, smallest `doc_id`, `digest`, `size`, `bitmap` and prefix per unique text.

    The prefix is split into `rare` shingles, whose posting lists fit in one task, and `common` ones.
    """

    def get_sketch_buckets(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 32).view(np.int64) % SKETCH_CELLS

    def get_block_buckets(block: pa.RecordBatch) -> np.ndarray:
        return get_sketch_buckets(np.concatenate(similarity.sets(block["text"])))

    spark = texts.sparkSession
    counts = collect_counts(
        tally(texts.select("text"), get_block_buckets), SKETCH_CELLS
    )
    rare_threshold = np.median(counts) + max_rows_per_task(spark)
    sketch = spark.sparkContext.broadcast(
        counts.astype(np.min_scalar_type(counts.max()))
    )

    def compute_signatures(block: pa.Array) -> Columns:
        sets = similarity.sets(block)
        rare = []
        common = []
        for shingles in sets:
            frequencies = sketch.value[get_sketch_buckets(shingles)]
            prefix = np.argsort(frequencies, kind="stable")[
                : similarity.prefix_length(len(shingles))
            ]
            is_rare = frequencies[prefix] <= rare_threshold
            rare.append(shingles[prefix[is_rare]].view(np.int64))
            common.append(shingles[prefix[~is_rare]].view(np.int64))
        sizes = list(map(len, sets))
        bitmaps = list(map(bitmap_of, sets))
        return {"size": sizes, "bitmap": bitmaps, "rare": rare, "common": common}

    schema = "size long, bitmap binary, rare array<long>, common array<long>"
    signature_aggs = [
        first(name).alias(name) for name in ("size", "bitmap", "rare", "common")
    ]
    return materialize(
        with_text_columns(texts, compute_signatures, schema)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _shared_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return postings of potentially shared prefix shingles, for sets that have enough to match."""
    rare, common = (
        sets.select("set_id", explode(column).alias("shingle"))
        for column in ("rare", "common")
    )
    rare_with_counts = rare.withColumn(
        "holders", count("*").over(Window.partitionBy("shingle"))
    )
    shared = rare_with_counts.where(col("holders") > 1).drop("holders").union(common)
    return (
        shared.join(sets.select("set_id", "size").hint("merge"), "set_id")
        .withColumn("shared", count("*").over(Window.partitionBy("set_id")))
        .where(col("shared") > similarity.shared_by_chance(col("size")))
        .drop("shared")
    )


def _cell_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets in each cell that has a candidate pair, with the cell's number of `chunks`.

    Each set is assigned to its own size band and replicated to the next larger one as a `guest`.
    Cells are keyed by their smallest set id (`anchor`) instead of the shingle, so near-duplicates
    are compared in only a few cells.
    """
    # Slightly wider than the maximum size ratio of matching sets, so rounding never skips a band.
    band_width = math.log(100 / similarity.percent) + 1e-6
    postings = (
        materialize(_shared_postings(sets, similarity))
        .withColumn("guest", explode(lit([False, True])))
        .withColumn("band", floor(log("size") / band_width) + col("guest").cast("int"))
    )
    has_pair = (count("*") > 1) & ~every("guest")
    anchors = (
        postings.groupBy("shingle", "band")
        .agg(when(has_pair, F.min("set_id")).alias("anchor"))
        .dropna()
    )
    anchored_postings = skew_safe_join(postings, anchors, ["shingle", "band"])
    members = materialize(anchored_postings.drop("shingle").distinct())
    chunk_counts = members.groupBy(_CELL_KEYS).agg(_chunks(lit(True)).alias("chunks"))
    return materialize(skew_safe_join(members, chunk_counts, _CELL_KEYS)).withColumn(
        "component", col("set_id")
    )


def _chunks(condition: Column) -> Column:
    """Build an aggregate for the number of chunks (tile sides) needed by sets meeting `condition`."""
    total_shingles = F.sum(when(condition, least("size", lit(TILE_SHINGLES))))
    return ceil(
        greatest(count_if(condition) / TILE_SETS, total_shingles / TILE_SHINGLES)
    )


def _compute_components(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute components in two passes: within chunks, then across chunks for unconnected pairs."""
    members = _cell_members(sets, similarity)
    large_cell_members = members.where(col("chunks") > 1)
    candidates = _filter_by_bitmap(_chunk_tiles(members), sets, similarity)
    required_ids = candidates.select("set_id").union(
        large_cell_members.select("set_id")
    )
    shingle_arrays = _recompute_shingles(texts, sets, required_ids, similarity)
    components = connected_components(
        _verify_candidates(candidates, shingle_arrays, similarity)
    )
    if large_cell_members.isEmpty():
        return components

    labelled = materialize(
        _with_component(large_cell_members.drop("component"), components)
    )
    component_sizes = labelled.groupBy(*_CELL_KEYS, "component").count()
    largest_components = component_sizes.groupBy(_CELL_KEYS).agg(
        F.max(struct("count", "component")).alias("largest")
    )
    flagged_members = skew_safe_join(
        labelled, largest_components, _CELL_KEYS
    ).withColumn("settled", col("component") == col("largest.component"))
    cross_component_links = materialize(
        _verify_candidates(
            _filter_by_bitmap(_cross_tiles(flagged_members), sets, similarity),
            shingle_arrays,
            similarity,
        )
    )
    return (
        components
        if cross_component_links.isEmpty()
        else connected_components(cross_component_links.union(components))
    )


def _with_component(frame: DataFrame, components: DataFrame) -> DataFrame:
    joined = frame.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per chunk. Large cells are hashed with two salts so that chunks overlap."""
    salts = sequence(lit(0).cast("long"), least(col("chunks") - 1, lit(1)))
    chunk = pmod(xxhash64("set_id", "row"), col("chunks"))
    salted = members.withColumn("row", explode(salts))
    return salted.withColumns({"column": chunk, "side": lit(_BOTH_SIDES)})


def _cross_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per pair of chunks in a cell, unless both contain only `settled` sets."""
    is_settled = col("settled")
    num_unsettled_chunks = col("loose_chunks")
    chunk_counts = members.groupBy(_CELL_KEYS).agg(
        _chunks(~is_settled).alias("loose_chunks"),
        _chunks(is_settled).alias("settled_chunks"),
    )
    set_hash = xxhash64("set_id")
    chunk = when(
        is_settled, num_unsettled_chunks + pmod(set_hash, col("settled_chunks"))
    ).otherwise(pmod(set_hash, num_unsettled_chunks))
    num_paired_chunks = when(is_settled, num_unsettled_chunks).otherwise(
        num_unsettled_chunks + col("settled_chunks")
    )
    other_chunk = col("other")
    return materialize(
        skew_safe_join(
            members, chunk_counts.where(num_unsettled_chunks > 0), _CELL_KEYS
        )
        .withColumn(
            "other", explode(sequence(lit(0).cast("long"), num_paired_chunks - 1))
        )
        .withColumns(
            {
                "row": least(chunk, other_chunk),
                "column": greatest(chunk, other_chunk),
                "side": when(chunk == other_chunk, _BOTH_SIDES).otherwise(
                    (chunk > other_chunk).cast("int")
                ),
            }
        )
    )


def _filter_by_bitmap(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of each tile whose bitmap indicates a possible match with another member."""
    schema = (
        "anchor long, band long, row long, column long, "
        "set_id long, component long, size long, guest boolean, side int"
    )
    column_names = StructType.fromDDL(schema).names

    def filter_tile(tile: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        is_candidate = np.zeros(len(tile["set_id"]), bool)
        for member, candidates in _iter_candidates(tile, similarity):
            is_candidate[member] = is_candidate[candidates] = True
        return {name: tile[name][is_candidate] for name in column_names}

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_results(map(filter_tile, groups(batches, _TILE_KEYS)))

    tiles_with_bitmaps = bloom_filter_join(
        tiles.select(column_names), sets.select("set_id", "bitmap"), ["set_id"]
    )
    return materialize(
        map_batches(
            colocate_groups(tiles_with_bitmaps, _TILE_KEYS), filter_batches, schema
        )
    )


def _recompute_shingles(
    texts: DataFrame,
    sets: DataFrame,
    required_ids: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Recompute `shingles` from text for the required sets, to avoid storing them for every set."""

    def shingle_texts(block: pa.Array) -> Columns:
        shingle_arrays = similarity.sets(block)
        return {
            "shingles": list(map(bytes, shingle_arrays)),
            "bitmap": list(map(bitmap_of, shingle_arrays)),
        }

    representatives = sets.select("set_id", "doc_id", "digest").join(
        required_ids, "set_id", "left_semi"
    )
    required_texts = bloom_filter_join(
        materialize(representatives), texts, _DOCUMENT_KEYS
    ).dropDuplicates(_DOCUMENT_KEYS)
    shingled = with_text_columns(
        required_texts, shingle_texts, "shingles binary, bitmap binary"
    )
    return materialize(shingled.select("set_id", "shingles", "bitmap"))


def _verify_candidates(
    tiles: DataFrame,
    shingle_arrays: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Return the verified links in each tile, or only a spanning forest of them if `spanning`."""

    def verify_tile(tile: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        shingles = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"]]
        component, matches = tile["component"], []
        for member, candidates in _iter_candidates(tile, similarity):
            for candidate in candidates:
                if component[member] == component[candidate]:
                    continue
                if similarity.links(shingles[member], shingles[candidate]):
                    matches.append((member, candidate))
                    if spanning:
                        component[component == component[candidate]] = component[member]
        left, right = tile["set_id"][np.array(matches, np.int64).reshape(-1, 2).T]
        return {"left": left, "right": right}

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_results(map(verify_tile, groups(batches, _TILE_KEYS)))

    tiles_with_shingles = colocate_groups(
        bloom_filter_join(tiles, shingle_arrays, ["set_id"]), _TILE_KEYS
    )
    return map_batches(tiles_with_shingles, verify_batches, "left long, right long")


def _iter_candidates(
    tile: dict[str, np.ndarray], similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with its higher-indexed candidate matches in other components."""
    bitmaps = stack_bitmaps(tile["bitmap"])
    sizes, component, is_guest, side = (
        tile[name] for name in ("size", "component", "guest", "side")
    )
    for member in range(len(sizes) - 1):
        is_eligible = component != component[member]
        is_eligible[:member] = False
        if is_guest[member]:
            is_eligible &= ~is_guest
        if side[member] != _BOTH_SIDES:
            is_eligible &= side != side[member]
        candidates = np.flatnonzero(is_eligible)
        may_match = similarity.may_link(
            sizes[member], bitmaps[member], sizes[candidates], bitmaps[candidates]
        )
        if may_match.any():
            yield member, candidates[may_match]
