"""Clean the activity log and filter it to users who have ever been on the paid tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from holdfast.functions.agents import operating_system
from holdfast.plans.joins import skew_safe_join
from holdfast.schema import MISSING, PAID_LEVEL

# Log columns not used by any feature.
UNUSED_COLUMNS = ("auth", "first_name", "last_name", "method", "artist", "location")


def clean_events(log: DataFrame) -> DataFrame:
    """Return the cleaned, registered events of users who ever paid, including free-tier events."""
    return filter_by_users(apply_row_cleaning(log), get_paid_users(log))


def apply_row_cleaning(log: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules. These are stateless, so they also work on streams."""
    return normalize_values(filter_registered(log))


def normalize_values(log: DataFrame) -> DataFrame:
    """Drop unused columns, fill missing values and map user agents to an OS, keeping all rows."""
    filled = fill_missing(drop_unused_columns(log))
    return filled.withColumn("user_agent", operating_system(col("user_agent")))


def is_registered() -> Column:
    """Check that `registration` and `user_id` are non-null. An empty string is a valid user ID."""
    return col("registration").isNotNull() & col("user_id").isNotNull()


def filter_registered(log: DataFrame) -> DataFrame:
    return log.where(is_registered())


def drop_unused_columns(log: DataFrame) -> DataFrame:
    return log.drop(*UNUSED_COLUMNS)


def fill_missing(log: DataFrame) -> DataFrame:
    """Fill null `gender` with the `MISSING` category, and null or NaN `length` with 0."""
    return log.fillna({"gender": MISSING, "length": 0.0})


def get_paid_users(log: DataFrame) -> DataFrame:
    """Return the distinct users with a registered event on the paid tier."""
    return (
        filter_registered(log)
        .where(col("level") == PAID_LEVEL)
        .select("user_id")
        .distinct()
    )


def filter_by_users(
    df: DataFrame, users: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose `user_id` is in `users`. See `skew_safe_join` for `sample_from`."""
    return skew_safe_join(df, users, ["user_id"], "left_semi", sample_from).select(
        df.columns
    )


def audit_cleaning(log: DataFrame) -> DataFrame:
    """Count rows by the first cleaning rule that drops them, or as 'kept' if none does.

    Paid status is computed in a per-user aggregation, which avoids joining the log.
    """
    has_registration = col("registered")
    has_user_id = col("user_id").isNotNull()
    outcomes = {
        "no_registration": ~has_registration,
        "no_user": has_registration & ~has_user_id,
        "never_paid": has_registration & has_user_id & ~col("paid"),
        "kept": has_registration & has_user_id & col("paid"),
    }
    per_user = log.groupBy(
        "user_id", col("registration").isNotNull().alias("registered")
    ).agg(
        (count_if(col("level") == PAID_LEVEL) > 0).alias("paid"),
        count("*").alias("row_count"),
        has_user_id.cast("long").alias("users"),
        count_if(col("gender").isNull()).alias("missing_gender"),
        count_if(col("length").isNull() | isnan("length")).alias("missing_length"),
    )

    def sum_counts(outcome: str, condition: Column) -> Column:
        sums = [
            coalesce(F.sum(when(condition, col(name))), lit(0)).alias(name)
            for name in ("row_count", "users", "missing_gender", "missing_length")
        ]
        return struct(lit(outcome).alias("outcome"), *sums)

    report = per_user.agg(
        array(*(sum_counts(*item) for item in outcomes.items())).alias("rows")
    )
    return report.select(inline("rows"))
