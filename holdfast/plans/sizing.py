"""Size checks that guard every broadcast and every collect to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TASK_ROWS_SETTING = "spark.holdfast.taskRows"
DEFAULT_TASK_ROWS = 100_000

_STORED_BYTES_PER_ROW = 10
_MIN_ROWS_PER_TASK = 64


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def balanced_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the rows per task for an even shuffle, capped at `max_rows_per_task`."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max_rows_per_task(spark), max(_MIN_ROWS_PER_TASK, total_rows // num_partitions)
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources in the logical plan of `df`.

    Filters and aggregations are ignored, so a DataFrame derived from a large table counts as
    small only after it has been materialized.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the input size of `df` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast threshold, which is negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input of `df` is too small for skew detection to be worth its cost."""
    return input_bytes(df) <= max_rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW


def storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the currently running executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising `ValueError` rather than truncating above `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return rows


def collect_to_local_df(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Collect `df` with `collect_bounded` and return its rows as a local DataFrame."""
    return create_local_df(
        df.sparkSession, collect_bounded(df, max_rows, description), df.schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size from Python rows, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
