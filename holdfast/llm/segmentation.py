"""Sample distinct SentencePiece segmentations of whole texts, and decode token ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of
them without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search
finds those k without enumerating the rest (Maddison et al., "A* Sampling", 2014). Each set of
paths enters a priority queue with its maximum perturbed score, which is itself a Gumbel variable
located at the set's exact log probability mass, and is only expanded when it is popped.
"""

import heapq
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from holdfast.llm.arrays import lengths_to_offsets, to_list_array
from holdfast.llm.lattice import Lattice
from holdfast.llm.pieces import PieceVocabulary, load_pieces
from holdfast.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    prepare_session,
    iter_row_ranges,
    sanitize_text,
)

SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_prob double, perturbed double, "
    "log_inclusion double, round_trips boolean"
)


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    num_samples: int = 2,
    *,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations per text, or all of them if it has fewer.

    Requires no shuffle. `model_path` points to a SentencePiece model; a smaller `alpha` flattens
    its distribution. Returns one row per sample:

    - `doc_id`, `sample` (1-based, in sampling order) and `ids`;
    - `log_prob`: the natural log of the sample's probability among the text's segmentations;
    - `perturbed`: `log_prob` plus Gumbel noise;
    - `log_inclusion`: the log inclusion probability, given the next perturbed score. Weights
      of exp(log_prob - log_inclusion) give unbiased estimates over all segmentations;
    - `round_trips`: whether the ids decode to exactly the input text. True unless the model's
      normalization changed the text, or the text contains the model's whitespace marker.

    The noise depends only on `seed` and `doc_id`, so results are deterministic across partitioning
    and task retries, and duplicate rows get identical samples. A null `doc_id` is treated like any
    other. A null or empty text yields one sample with no ids. Other columns are ignored.
    """
    if num_samples < 1:
        raise ValueError("at least one sample is needed")
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def search_lattices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Larger blocks mean fewer lattices overall, as each block builds one per distinct word.
        for block in iter_blocks(batches, 2 * BLOCK_BYTES):
            yield from _sample_block(
                load_pieces(model_broadcast.value), block, num_samples, alpha
            )

    doc_id = col("doc_id").cast("long").alias("doc_id")
    keyed_df = documents.select(
        doc_id, sanitize_text(), xxhash64(lit(seed), doc_id).alias("key")
    )
    return map_batches(keyed_df, search_lattices, SAMPLE_SCHEMA)


def with_decoded_text(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the `text` column by decoding each row's `ids` array.

    Control ids decode to an empty string, and malformed bytes become U+FFFD. The text is null if
    the array is null or contains a null or out-of-vocabulary id. Other columns pass through.
    """
    prepare_session(df.sparkSession)
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for start, stop in iter_row_ranges(
                rows.offsets.to_numpy().astype(np.int64), BLOCK_BYTES
            ):
                yield _decode(load_pieces(model_broadcast.value), rows[start:stop])

    decoded = arrow_udf(decode_ids, "binary")("ids")
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


class _Branch(NamedTuple):
    """The paths that share `steps` edges with sample `parent`, then take an edge not in `excluded`."""

    negated_score: float
    parent: int
    steps: int
    excluded: tuple[int, ...]


class _AStarSearch:
    """A* search state for a single text.

    A branch's best path inherits the branch's perturbed score and is distributed as an ordinary
    sample from the branch. It is therefore sampled in one pass, and the branches that diverge from
    it are pushed onto the priority queue.
    """

    def __init__(self, lattice: Lattice, key: int, num_samples: int):
        self._lattice = lattice
        self._samples = num_samples
        self.random = np.random.default_rng(key % (1 << 64))
        self._agenda = [_Branch(-self.random.gumbel(), 0, 0, ())]
        self._branch: _Branch | None = None
        self.paths: list[np.ndarray] = []
        self.log_probs: list[float] = []
        self.scores: list[float] = []

    def open_branch(self) -> np.ndarray:
        """Pop the highest-scoring branch from the queue and return the prefix of its best path."""
        branch = self._branch = heapq.heappop(self._agenda) if self._agenda else None
        if not branch or not branch.excluded:
            return np.zeros(0, np.int64)
        edges = self._alternatives(branch.excluded)
        perturbed = self._lattice.log_probs[edges] + self.random.gumbel(size=len(edges))
        return np.append(
            self.paths[branch.parent][: branch.steps], edges[perturbed.argmax()]
        )

    def close_branch(self, path: np.ndarray) -> None:
        """Record the current branch's best path and split its other paths by divergence point."""
        if not (branch := self._branch):
            return
        log_probs = self._lattice.log_probs[path]
        prefix_logp = (np.cumsum(log_probs) - log_probs)[branch.steps :]
        edge_logp = log_probs[branch.steps :]
        diverge_probs = -np.expm1(edge_logp)
        if branch.excluded:
            other_edges = self._alternatives((*branch.excluded, path[branch.steps]))
            diverge_probs[0] = np.exp(self._lattice.log_probs[other_edges]).sum()
        branch_points = np.flatnonzero(diverge_probs > 0)
        # The negative log of an exponential variable is Gumbel distributed.
        noise = self.random.standard_exponential(len(branch_points))
        perturbed = prefix_logp[branch_points] + np.log(
            diverge_probs[branch_points] / noise
        )
        # Each branch yields a sample before any lower-scoring one, so only the top k are needed.
        top_k = min(self._samples - len(self.paths), len(branch_points))
        for index in np.argpartition(-perturbed, top_k - 1)[:top_k] if top_k else ():
            step = branch.steps + branch_points[index]
            excluded = (*(branch.excluded if step == branch.steps else ()), path[step])
            truncated = np.logaddexp(branch.negated_score, -perturbed[index])
            heapq.heappush(
                self._agenda, _Branch(truncated, len(self.paths), step, excluded)
            )
        self.paths.append(path)
        self.log_probs.append(log_probs.sum())
        self.scores.append(-branch.negated_score)

    def log_inclusion(self, sample_index: int) -> float:
        """Return the log probability that a sample's perturbed score exceeds the best queued one."""
        if not self._agenda:
            return 0.0
        margin = self.log_probs[sample_index] + self._agenda[0].negated_score
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )

    def _alternatives(self, excluded: tuple[int, ...]) -> np.ndarray:
        siblings = self._lattice.siblings(excluded[0])
        return np.array([edge for edge in siblings if edge not in excluded], np.int64)


def _sample_block(
    vocab: PieceVocabulary, block: pa.RecordBatch, num_samples: int, alpha: float
) -> Iterator[Columns]:
    """Run a block's searches in lockstep so that their paths can be sampled as a batch."""
    lattice = Lattice(vocab, vocab.normalize(block["text"]), alpha)
    searches = [
        _AStarSearch(lattice, key, num_samples) for key in block["key"].to_pylist()
    ]
    for _ in range(num_samples):
        prefixes = [search.open_branch() for search in searches]
        seeds = np.array([search.random.integers(1 << 62) for search in searches])
        for search, path in zip(
            searches, lattice.complete(prefixes, seeds), strict=True
        ):
            search.close_branch(path)

    for sample_index in range(max(len(search.paths) for search in searches)):
        rows = [
            row
            for row, search in enumerate(searches)
            if sample_index < len(search.paths)
        ]
        paths = [searches[row].paths[sample_index] for row in rows]
        ids, offsets = lattice.ids(
            np.concatenate(paths), lengths_to_offsets(list(map(len, paths)))
        )
        texts = block["text"].take(rows).cast(pa.binary())
        yield {
            "doc_id": block["doc_id"].take(rows),
            "sample": np.full(len(rows), sample_index + 1),
            "ids": to_list_array(ids, offsets),
            "log_prob": [searches[row].log_probs[sample_index] for row in rows],
            "perturbed": [searches[row].scores[sample_index] for row in rows],
            "log_inclusion": [
                searches[row].log_inclusion(sample_index) for row in rows
            ],
            "round_trips": pc.equal(vocab.decode(ids, offsets), texts),
        }


def _decode(vocab: PieceVocabulary, rows: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
    ids = rows.flatten().fill_null(-1).to_numpy()
    is_invalid_id = (ids < 0) | (ids >= len(vocab))
    is_valid_row = pc.and_(
        rows.is_valid(), np.diff(lengths_to_offsets(is_invalid_id)[offsets]) == 0
    )
    return pc.if_else(
        is_valid_row, vocab.decode(np.where(is_invalid_id, 0, ids), offsets), None
    )
