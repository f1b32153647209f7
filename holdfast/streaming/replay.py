"""Replay archived tables as file streams, to backfill or test a job."""

import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.scratch import new_scratch_path
from holdfast.plans.sizing import max_rows_per_task
from holdfast.sources.json_lines import read_lines, write_lines
from holdfast.streaming.runner import StreamConfig, create_file_stream_reader

DEFAULT_BATCHES = 3


def restore_archived_files(lines: DataFrame) -> str:
    """Write archived lines as text files to a scratch directory and return its path."""
    scratch_dir = new_scratch_path(lines.sparkSession, "files")
    write_lines(lines, scratch_dir)
    return scratch_dir


def stream_config_for_files(
    spark: SparkSession, input_dir: str, num_batches: int = DEFAULT_BATCHES
) -> StreamConfig:
    """Return a config that reads the text files in `input_dir` in about `num_batches` batches."""
    num_files = len(read_lines(spark, input_dir).inputFiles())
    return StreamConfig(files_per_batch=max(1, math.ceil(num_files / num_batches)))


def replay_table(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> tuple[DataFrame, StreamConfig]:
    """Return `df` as a stream of about `num_batches` batches, and the config to run it with."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "arrivals")
    num_rows = df.count()
    df.write.option("maxRecordsPerFile", math.ceil(num_rows / num_batches)).parquet(
        scratch_dir
    )
    num_files = len(spark.read.schema(df.schema).parquet(scratch_dir).inputFiles())
    config = StreamConfig(
        files_per_batch=max(1, math.ceil(num_files / num_batches)),
        state_partitions=max(
            spark.sparkContext.defaultParallelism, num_rows // max_rows_per_task(spark)
        ),
    )
    return (
        create_file_stream_reader(spark, config).schema(df.schema).parquet(scratch_dir),
        config,
    )
