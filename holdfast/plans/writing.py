"""Write a partitioned table without first sorting by the partition column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, max_writers: int) -> Iterator[None]:
    """Temporarily let each write task open `max_writers` files before falling back to a sort."""
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, max_writers)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_value)
