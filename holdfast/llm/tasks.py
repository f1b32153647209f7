"""Run NumPy and Arrow code inside Spark tasks, on a bounded amount of data at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.filesystem import hadoop_path, unique_name
from holdfast.llm.arrays import get_string_buffers
from holdfast.llm.words import run_start_mask
from holdfast.plans.scratch import new_scratch_path

# How much text is worked on at once. A longer text is never cut: it is a block of its own.
BLOCK_BYTES = 1 << 20

# Spark holds several copies of each batch for Python outside its heap, and by default allows 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_GROUPS_PER_BATCH = 1024

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def sanitize_text(name: str = "text") -> Column:
    """A text column with null as the empty text, and U+FFFD in place of malformed UTF-8."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def text_digest(name: str = "text") -> Column:
    """The SHA-256 of `whole_text`, marked as never null so that no join hashes twice to check."""
    return coalesce(unhex(sha2(sanitize_text(name), 256)), lit(b"")).alias("digest")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice has at most `size` bytes of `text`, or just one row."""
    for batch in batches:
        for start, stop in iter_row_ranges(get_string_buffers(batch["text"])[1], size):
            yield batch.slice(start, stop - start)


def iter_row_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows that each hold at most `size` elements, or just one row."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + size, "right") - 1
        )
        yield start, stop
        start = stop


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, for work that yields its rows as columns by name."""
    prepare_session(frame.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, fields) for columns in work(batches))
        _release_memory()

    run.__name__ = work.__name__
    return frame.mapInArrow(run, schema)


def with_text_columns(
    frame: DataFrame,
    work: Callable[[pa.Array], Columns],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that `work` computes for a block of texts, replacing any of the same name.

    Only the texts travel to Python, as given by `whole_text`.
    """
    prepare_session(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_blocks(
            (pa.record_batch({"text": texts}) for texts in columns), size
        ):
            yield _to_record_batch(work(block["text"]), fields).to_struct_array()
        _release_memory()

    run.__name__ = work.__name__
    # Marked so that a filter on one of the new columns does not run the function a second time.
    function = arrow_udf(run, struct).asNondeterministic()
    result = unique_name("result")
    return (
        frame.withColumn(result, function(sanitize_text()))
        .withColumns({name: col(result)[name] for name in struct.names})
        .drop(result)
    )


def colocate_groups(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each key together, one after the other, as `groups` needs them."""
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of equal keys: far cheaper than `applyInArrow` for tiny groups."""
    parts: list[dict[str, np.ndarray]] = []
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        starts = np.flatnonzero(
            np.any([run_start_mask(columns[key]) for key in keys], axis=0)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            if parts and any(parts[0][key][0] != columns[key][start] for key in keys):
                yield _concat_columns(parts)
                parts = []
            parts.append({name: values[start:stop] for name, values in columns.items()})
    if parts:
        yield _concat_columns(parts)


def batch_results(results: Iterable[dict[str, np.ndarray]]) -> Iterator[Columns]:
    """Join the results of many tiny groups into batches that are worth sending."""
    results = iter(results)
    while parts := list(islice(results, _GROUPS_PER_BATCH)):
        yield _concat_columns(parts)


@cache
def prepare_session(spark: SparkSession) -> None:
    """Send this library's code to the executors, and bound Arrow batches unless the user has."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("holdfast"), "holdfast"
        ):
            archive.writestr(name, source)
    file_system, path = hadoop_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
    stream = file_system.create(path)
    try:
        stream.write(packed.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())


def _iter_module_sources(folder: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()


def _release_memory() -> None:
    """A worker outlives its task, and both allocators would hold on to what the task has freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), fields)


def _concat_columns(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
