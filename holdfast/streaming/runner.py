"""Shared helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from holdfast.filesystem import find_files
from holdfast.plans.scratch import scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state partitioning settings for a stream.

    Without an `interval`, such as '1 minute', the stream stops once it has caught up.
    `state_partitions` is fixed by the first run, and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamConfig()


def create_file_stream_reader(
    spark: SparkSession, config: StreamConfig = AVAILABLE_NOW
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if config.files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", config.files_per_batch)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    config: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch of new or updated rows, checkpointing under `output`.

    After a failure, Spark retries the last batch with the same batch ID, so `write_batch` should
    commit to `StoredTable`s in `output` using that ID as the commit number.
    """
    spark = stream_df.sparkSession
    if not find_files(spark, output, "_progress") and find_files(
        spark, output, "*/commit=[0-9]*"
    ):
        # Without a checkpoint, batch IDs would restart at 0 and be skipped as already committed.
        raise ValueError(
            f"{output} holds numbered commits, but no record of a stream's progress"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _START_LOCK, _temporary_state_config(spark, config):
        return writer.option("checkpointLocation", f"{output}/_progress").start()


@contextmanager
def _temporary_state_config(
    spark: SparkSession, config: StreamConfig
) -> Iterator[None]:
    """Override the session settings that a stream copies at startup, and restore them on exit.

    State never expires and should be kept on disk, so RocksDB is used unless another provider is set.
    """
    overrides = {}
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        overrides[f"{_STATE_STORE}.providerClass"] = _ROCKSDB
        overrides[f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"] = "true"
    if config.state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
