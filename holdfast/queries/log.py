"""Queries that read, validate and clean the activity log."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.deliveries import merge_feed
from holdfast.operators import cleaning, profiling, sketches
from holdfast.plans.scratch import new_scratch_path
from holdfast.sources import json_lines
from holdfast.sources.tables import activity_feed, activity_lines, activity_log
from holdfast.streaming.ingest import AuditedIngest
from holdfast.streaming.replay import restore_archived_files


def read_activity_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the raw activity files into typed log rows."""
    files = restore_archived_files(activity_lines(spark, data_dir).select("line_text"))
    return json_lines.read_activity(spark, files)


def infer_activity_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the raw activity files with its inferred type."""
    files = restore_archived_files(activity_lines(spark, data_dir).select("line_text"))
    return json_lines.infer_fields(json_lines.read_lines(spark, files))


def ingest_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw activity files and return a per-file audit of line outcomes."""
    stream = AuditedIngest(spark, new_scratch_path(spark, "ingest"))
    stream.start(
        restore_archived_files(activity_lines(spark, data_dir))
    ).awaitTermination()
    return stream.report()


def merge_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feed deliveries into the stored log, deduplicating redelivered rows."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    return merge_feed(log, feed, new_scratch_path(spark, "event-log"))


def activity_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in each log column."""
    return profiling.profile_columns(activity_log(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each log column, by day and overall."""
    return sketches.approx_cardinalities(activity_log(spark, data_dir))


def user_agent_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating system and activity counts for each user agent."""
    return profiling.user_agent_os_counts(activity_log(spark, data_dir))


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with multiple users, duplicate events or missing events."""
    return profiling.find_anomalous_sessions(activity_log(spark, data_dir))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages, statuses, tiers and genders that appear in the feed but not in the log."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    return profiling.find_unseen_categories(log, feed)


def paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who have ever been on the paid tier."""
    return cleaning.get_paid_users(activity_log(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events of users who have ever been on the paid tier."""
    return cleaning.clean_events(activity_log(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and users removed by each cleaning rule."""
    return cleaning.audit_cleaning(activity_log(spark, data_dir))
