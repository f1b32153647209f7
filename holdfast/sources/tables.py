"""Readers for the input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from holdfast.schema import LOG_SCHEMA

FEED_SCHEMA = StructType([*LOG_SCHEMA, StructField("delivery_no", IntegerType())])
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
SCORED_SCHEMA = (
    "session_id bigint, user_id string, model_name string, fold int, "
    "activity_date timestamp_ntz, level string, churn int, probability array<double>"
)
OFFER_SCHEMA = (
    "offer_id bigint, monthly_price int, retention_cost int, lifetime_months int, "
    "annual_rate double"
)


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, one row per user event."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir}/activity_log.parquet")


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events that arrived after the log's cutoff, numbered by daily delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/activity_feed.parquet")


def activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw JSON Lines activity files, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/activity_lines.parquet")


def scored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model predictions for held-out sessions, with the outcomes observed later."""
    return spark.read.schema(SCORED_SCHEMA).parquet(
        f"{data_dir}/scored_sessions.parquet"
    )


def offer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate retention offers."""
    return spark.read.schema(OFFER_SCHEMA).parquet(f"{data_dir}/offer_terms.parquet")
