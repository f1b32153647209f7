"""Aggregate large numbers of occurrences into a fixed-size count table.

Shuffling one row per occurrence would cost more than shuffling the corpus itself. Instead, each
task pre-aggregates its counts and emits one compressed row per table slice that it touched.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from holdfast.llm.tasks import Columns, iter_blocks, colocate_groups, map_batches
from holdfast.llm.words import run_start_mask
from holdfast.plans.sizing import input_bytes

SCHEMA = "slice long, cells binary, counts binary"
SLICE_CELLS = 1 << 16
BUFFERED_OCCURRENCES = 1 << 21

# Tree aggregation: each slice is first summed in one salt bucket ("lane") per LANE_BYTES of input,
# and each further level divides the number of buckets by LANE_FAN_IN.
LANE_BYTES = 1 << 30
LANE_FAN_IN = 256


def tally(
    frame: DataFrame,
    extract_cells: Callable[[pa.RecordBatch], np.ndarray],
    slice_size: int = SLICE_CELLS,
) -> DataFrame:
    """Count the cell indices (below 2**32) that `extract_cells` returns for each block of `frame`.

    The result has one row per `slice_size` consecutive cells; read it with `iter_slices`.
    """

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for occurrences in _buffer_arrays(map(extract_cells, iter_blocks(batches))):
            cells, counts = np.unique(occurrences, return_counts=True)
            starts = np.flatnonzero(run_start_mask(cells // slice_size))
            spans = list(pairwise([*starts, len(cells)]))
            yield {
                "slice": cells[starts] // slice_size,
                "cells": [
                    _pack(np.diff(cells[start:stop], prepend=0))
                    for start, stop in spans
                ],
                "counts": [_pack(counts[start:stop]) for start, stop in spans],
            }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for slice_id, partials in groupby(iter_slices(batches), itemgetter(0)):
            first_cell = slice_id * slice_size
            totals = np.zeros(slice_size, np.int64)
            for _, cells, counts in partials:
                totals[cells - first_cell] += counts
            nonzero = np.flatnonzero(totals > 0)
            deltas = np.diff(nonzero + first_cell, prepend=0)
            yield {
                "slice": [slice_id],
                "cells": [_pack(deltas)],
                "counts": [_pack(totals[nonzero])],
            }

    partial_df = map_batches(frame, count_cells, SCHEMA)
    num_buckets = min(input_bytes(frame) // LANE_BYTES, LANE_FAN_IN**2)
    while num_buckets > 1:
        salted_df = partial_df.withColumn("lane", spark_partition_id() % num_buckets)
        partial_df = map_batches(
            colocate_groups(salted_df, ["slice", "lane"]), merge_counts, SCHEMA
        )
        num_buckets //= LANE_FAN_IN
    return map_batches(colocate_groups(partial_df, ["slice"]), merge_counts, SCHEMA)


def iter_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (slice id, ascending cell indices, counts) for each row of a `tally` result."""
    for batch in batches:
        for slice_id, deltas, counts in zip(
            batch["slice"], batch["cells"], batch["counts"]
        ):
            yield slice_id.as_py(), np.cumsum(_unpack(deltas.as_py())), _unpack(
                counts.as_py()
            )


def collect_counts(counts_df: DataFrame, size: int) -> np.ndarray:
    """Collect a `tally` result into a dense array of `size` counts, regardless of input volume."""
    dense_counts = np.zeros(size, np.int64)
    for _, cells, counts in iter_slices(counts_df.toArrow().to_batches()):
        dense_counts[cells] = counts
    return dense_counts


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array.astype(np.uint32))
        size += len(array)
        if size >= BUFFERED_OCCURRENCES:
            combined = np.concatenate(buffer)
            buffer = []
            size = 0
            yield combined
    if size:
        yield np.concatenate(buffer)


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, prepending a one-byte header with their byte width."""
    width = np.min_scalar_type(values.max()).itemsize
    return bytes([width]) + zstandard.compress(values.astype(f"<u{width}").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed[1:]), f"<u{packed[0]}").astype(
        np.int64
    )
