"""The persistent activity log, with deduplicating batch merges."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_and, col, count, lit, unix_date, xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from holdfast.functions.fingerprints import row_fingerprint
from holdfast.functions.times import utc_date, week_start
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import broadcast_threshold_bytes, can_broadcast
from holdfast.plans.writing import open_files
from holdfast.schema import LOG_COLUMNS
from holdfast.sources.tables import FEED_SCHEMA
from holdfast.stores.table import StoredTable

# A batch that touches more weeks than this is compared with the whole log, without pruning.
MAX_LISTED_WEEKS = 1_000

# Up to MAX_OPEN_WEEKS weeks are written without a shuffle, each task keeping a file open per week.
# Longer logs are range-partitioned by time so that each task sorts only about SORTED_ROWS rows.
MAX_OPEN_WEEKS = 32
SORTED_ROWS = 500_000

_FINGERPRINT_BYTES = 8

_STORAGE_SCHEMA = StructType([*FEED_SCHEMA, StructField("week", DateType())])


class EventLog:
    """Events partitioned by the UTC week of `ts`, each tagged with its source `delivery_no`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _STORAGE_SCHEMA, partition_by=["week"])

    def add(self, commit_id: int, events: DataFrame) -> None:
        """Append all `events`, including duplicates, as `commit_id` unless that commit exists."""
        if self.table.has(commit_id):
            return
        incoming = _to_storage_schema(events)
        num_weeks, num_rows = (
            incoming.groupBy("week").count().agg(count("*"), F.sum("count")).first()
        )
        # By default each task sorts its whole input by week, at many times its compressed size.
        if num_weeks <= MAX_OPEN_WEEKS:
            with open_files(incoming.sparkSession, MAX_OPEN_WEEKS + 1):
                self.table.commit(commit_id, incoming)
        else:
            num_partitions = math.ceil(num_rows / SORTED_ROWS)
            salt = xxhash64(*LOG_COLUMNS)
            self.table.commit(
                commit_id, incoming.repartitionByRange(num_partitions, "ts", salt)
            )

    def merge(
        self, commit_id: int, events: DataFrame, delivery_no: int | None = None
    ) -> None:
        """Like `add`, but deduplicate on all log columns, within the batch and against the log."""
        if self.table.has(commit_id):
            return
        incoming = _to_storage_schema(events)
        stored = self.table.read(before=commit_id)
        if self.table.existed_before(commit_id):
            week_counts = _count_rows_by_week(incoming)
            stored = _find_candidate_duplicates(
                _prune_week_partitions(stored, week_counts),
                incoming,
                sum(week_counts.values()),
            )
        new_events = _to_storage_schema(
            _deduplicate_against_stored(incoming, stored), delivery_no
        )
        # Most of a batch falls in one week. Rebalancing splits that week across many tasks and
        # coalesces late-arriving rows for older weeks into a few files. Unlike range partitioning,
        # it needs no sampling pass, which would compute the new events twice.
        with open_files(new_events.sparkSession, MAX_OPEN_WEEKS + 1):
            self.table.commit(commit_id, new_events.hint("rebalance", "week"))

    def read(self) -> DataFrame:
        return self.table.read().select(FEED_SCHEMA.fieldNames())


def _to_storage_schema(events: DataFrame, delivery_no: int | None = None) -> DataFrame:
    return events.selectExpr(*LOG_COLUMNS).withColumns(
        {
            "delivery_no": lit(delivery_no).cast("int"),
            "week": week_start(utc_date(col("ts"))),
        }
    )


def _count_rows_by_week(df: DataFrame) -> dict[int | None, int]:
    """Return the row count per week, for at most `MAX_LISTED_WEEKS + 1` weeks."""
    # Use epoch days because a corrupt timestamp can fall outside Python's supported date range.
    return dict(df.groupBy(unix_date("week")).count().take(MAX_LISTED_WEEKS + 1))


def _prune_week_partitions(
    stored: DataFrame, weeks: Collection[int | None]
) -> DataFrame:
    """Read only the week partitions found by `_count_rows_by_week`, unless there are too many."""
    if len(weeks) > MAX_LISTED_WEEKS:
        return stored
    week = unix_date("week")
    return stored.where(week.isin(list(weeks)) | (week.isNull() & lit(None in weeks)))


def _find_candidate_duplicates(
    stored: DataFrame, incoming: DataFrame, min_rows: int
) -> DataFrame:
    """Return stored rows that may match a row of `incoming`, which has at least `min_rows` rows.

    If the batch has too many fingerprints to broadcast, intersect them with the log's first. The
    intersection is usually small enough to broadcast, which avoids shuffling non-matching wide
    rows. Only the weeks in the intersection are scanned a second time.
    """
    fingerprint = row_fingerprint(LOG_COLUMNS)
    lookup_keys = incoming.select("week", fingerprint)
    may_fit_broadcast = min_rows * _FINGERPRINT_BYTES <= broadcast_threshold_bytes(
        incoming.sparkSession
    )
    if may_fit_broadcast and not can_broadcast(lookup_keys):
        lookup_keys = materialize(lookup_keys.distinct())
    if not can_broadcast(lookup_keys):
        lookup_keys = materialize(
            _intersect_distinct(lookup_keys, stored.select("week", fingerprint))
        )
        stored = _prune_week_partitions(stored, _count_rows_by_week(lookup_keys))
    fingerprinted = stored.select("*", fingerprint)
    return skew_safe_join(
        fingerprinted, lookup_keys.drop("week"), ["fingerprint"], "left_semi"
    )


def _intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute `intersect` with one aggregation instead of two plus a sort-merge join."""
    return (
        left.withColumn("side", lit(0b01))
        .union(right.withColumn("side", lit(0b10)))
        .groupBy(left.columns)
        .agg(bit_or("side").alias("sides"))
        .where(col("sides") == 0b11)
        .drop("sides")
    )


def _deduplicate_against_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct incoming rows not yet stored, using null-safe equality on all log columns.

    Uses an aggregation rather than a join so that duplicates are combined before the shuffle.
    """
    tagged_incoming = incoming.select(*LOG_COLUMNS, lit(True).alias("fresh"))
    tagged_stored = stored.select(*LOG_COLUMNS, lit(False).alias("fresh"))
    return (
        tagged_incoming.union(tagged_stored)
        .groupBy(*LOG_COLUMNS)
        .agg(bool_and("fresh").alias("fresh"))
        .where("fresh")
        .drop("fresh")
    )
