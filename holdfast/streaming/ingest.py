"""Load raw JSON Lines files into stored tables, quarantining invalid lines.

Spark's file source tracks which files it has processed, so each run loads only new files, whether
the job is scheduled daily or runs continuously.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from holdfast.functions.times import utc_date
from holdfast.plans.concurrency import run_concurrently
from holdfast.plans.scratch import materialize
from holdfast.plans.writing import open_files
from holdfast.schema import LOG_COLUMNS, LOG_SCHEMA
from holdfast.sources import json_lines
from holdfast.sources.json_lines import BAD, BLANK, GOOD, LINE_STATUSES
from holdfast.stores.event_log import EventLog
from holdfast.stores.table import StoredTable
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    create_file_stream_reader,
    start_stream,
)

_LINE_COUNT_COLUMNS = (
    "total_lines",
    "blank_lines",
    "bad_lines",
    "loaded_rows",
    "undated_rows",
)
_FILE_AUDIT_SCHEMA = "file_name string, " + ", ".join(
    f"{name} bigint" for name in (*_LINE_COUNT_COLUMNS, "first_ts", "last_ts")
)


class IngestStream(ABC):
    """Parses incoming files and writes invalid lines, unchanged, to `output/quarantine`."""

    def __init__(self, spark: SparkSession, output: str):
        quarantine_schema = StructType.fromDDL("file_name string, line_text string")
        self.spark, self.output = spark, output
        self.quarantine = StoredTable(spark, f"{output}/quarantine", quarantine_schema)

    def start(
        self, input_dir: str, config: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start loading the unprocessed files under `input_dir`."""
        text_df = (
            create_file_stream_reader(self.spark, config)
            .options(**json_lines.TEXT_OPTIONS)
            .text(input_dir)
        )
        return start_stream(
            json_lines.with_file_name(text_df, input_dir),
            self.store,
            self.output,
            config,
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        # Parse once for all output tables, retaining the raw text only for invalid lines.
        invalid_text = when(col("verdict") == BAD, col("line_text"))
        parsed_lines = json_lines.parse_and_validate_lines(lines).withColumn(
            "line_text", invalid_text
        )
        # Partition by `verdict`, without a sort, so that each table reads only the lines it needs.
        with open_files(lines.sparkSession, len(LINE_STATUSES) + 1):
            validated_lines = materialize(parsed_lines, partition_by="verdict")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.commit(
                batch_id, json_lines.bad_lines(validated_lines)
            ),
            lambda: self.store_judged(validated_lines, batch_id),
        )

    @abstractmethod
    def store_judged(self, validated_lines: DataFrame, batch_id: int) -> None:
        """Commit the valid rows from `parse_and_validate_lines` under `batch_id`."""


class AuditedIngest(IngestStream):
    """Writes valid rows to `output/events`, partitioned by UTC day, and audits line counts per file."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        event_schema = StructType([*LOG_SCHEMA, StructField("day", DateType())])
        self.events = StoredTable(
            spark, f"{output}/events", event_schema, partition_by=["day"]
        )
        self.receipts = StoredTable(
            spark, f"{output}/receipts", StructType.fromDDL(_FILE_AUDIT_SCHEMA)
        )

    def store_judged(self, validated_lines: DataFrame, batch_id: int) -> None:
        events = json_lines.select_valid_rows(validated_lines).withColumn(
            "day", utc_date(col("ts"))
        )
        self.events.commit(batch_id, events.hint("rebalance", "day"))
        self.receipts.commit(batch_id, _count_lines_by_file(validated_lines))

    def report(self) -> DataFrame:
        """Return the line counts by status and the timestamp range of each file loaded so far."""
        return (
            self.receipts.read()
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )


class DistinctIngest(IngestStream):
    """Writes deduplicated events to `output/events`, however often or late duplicates arrive.

    Events are deduplicated against the stored log, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.events = EventLog(spark, f"{output}/events")

    def store_judged(self, validated_lines: DataFrame, batch_id: int) -> None:
        self.events.merge(batch_id, json_lines.select_valid_rows(validated_lines))

    def read(self) -> DataFrame:
        return self.events.read().select(*LOG_COLUMNS)


def _count_lines_by_file(validated_lines: DataFrame) -> DataFrame:
    line_status = col("verdict")
    return validated_lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(line_status == BLANK).alias("blank_lines"),
        count_if(line_status == BAD).alias("bad_lines"),
        count_if(line_status == GOOD).alias("loaded_rows"),
        count_if((line_status == GOOD) & col("ts").isNull()).alias("undated_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
