"""Data quality checks on the raw log: column profiling and anomalous session detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftright,
    stack,
    when,
)

from holdfast.functions.agents import operating_system
from holdfast.functions.fingerprints import row_fingerprint
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.sizing import create_local_df

# Categorical log columns whose values become count columns or one-hot features.
CATEGORY_COLUMNS = ("page", "status", "level", "gender")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency.

    All columns are counted in a single scan. They are unpivoted into one value column per data
    type, which avoids casting every number to a string.
    """
    types = sorted({data_type for _, data_type in df.dtypes})
    value_cols = [f"value_{i}" for i in range(len(types))]
    stack_exprs = [
        expr
        for index, (name, col_type) in enumerate(df.dtypes)
        for expr in (
            lit(index),
            *(df[name] if t == col_type else lit(None) for t in types),
        )
    ]
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_exprs).alias("index", *value_cols)
    )
    is_null = F.expr(" AND ".join(f"{value_col} IS NULL" for value_col in value_cols))
    profile = (
        unpivoted.groupBy("index", *value_cols)
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("nulls"),
            count_if(~is_null).alias("distinct_values"),
            F.max(when(~is_null, col("count"))).alias("top_value_rows"),
        )
    )
    schema = "index int, column_name string"
    column_names = create_local_df(df.sparkSession, enumerate(df.columns), schema)
    return column_names.join(profile, "index", "left").drop("index").fillna(0)


def user_agent_os_counts(log: DataFrame) -> DataFrame:
    """Return each distinct user agent with its operating system and event count."""
    agents = (
        log.fillna({"user_agent": ""})
        .groupBy("user_agent")
        .agg(count("*").alias("events"))
    )
    return agents.select(
        "user_agent", operating_system(col("user_agent")).alias("os"), "events"
    )


def find_anomalous_sessions(log: DataFrame) -> DataFrame:
    """Find sessions with multiple users, duplicate rows or gaps in `item_in_session`."""
    events = log.where(col("session_id").isNotNull())
    # Only rows with a duplicate fingerprint are shuffled in full and compared on every column.
    fingerprinted = events.select("*", row_fingerprint(log.columns))
    duplicate_keys = (
        fingerprinted.groupBy("fingerprint")
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    duplicate_counts = (
        skew_safe_join(fingerprinted, duplicate_keys, ["fingerprint"], "left_semi")
        .groupBy(log.columns)
        .agg((count("*") - 1).alias("repeats"))
        .where(col("repeats") > 0)
        .select("session_id", "repeats")
    )
    session_users = events.groupBy("session_id", "user_id").agg(
        count("*").alias("actions")
    )
    # Track positions in 64-bit bitmaps, so a session shuffles a word or two instead of its rows.
    position_stats = (
        events.where(col("item_in_session") >= 0)
        .groupBy("session_id", shiftright("item_in_session", 6).alias("word"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, int(item_in_session & 63))))").alias(
                "held"
            ),
            F.max("item_in_session").alias("highest"),
        )
    )
    metrics = session_users.unionByName(
        position_stats, allowMissingColumns=True
    ).unionByName(duplicate_counts, allowMissingColumns=True)
    return (
        metrics.groupBy("session_id")
        .agg(
            F.sum("actions").alias("events"),
            count_if(col("user_id") != "").alias("users"),
            F.sum("repeats").alias("repeated_rows"),
            (F.max("highest") - (F.sum("held") - 1)).alias("missing_items"),
        )
        .fillna(0)
        .where("users > 1 OR repeated_rows > 0 OR missing_items > 0")
    )


def find_unseen_categories(
    log: DataFrame, feed: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find values of `columns` that occur in `feed` but not in `log`, with occurrence counts."""

    def unpivot_categories(df: DataFrame, id_cols: list[str]) -> DataFrame:
        string_df = df.select(*id_cols, *(col(name).cast("string") for name in columns))
        unpivoted = string_df.unpivot(id_cols, list(columns), "column_name", "category")
        return unpivoted.dropna(subset="category")

    category_keys = ["column_name", "category"]
    feed_categories = (
        unpivot_categories(feed, ["session_id", "delivery_no"])
        .groupBy(category_keys)
        .agg(
            count("*").alias("events"),
            count_distinct("session_id").alias("sessions"),
            F.min("delivery_no").alias("first_delivery"),
        )
    )
    known_categories = unpivot_categories(
        log.select(*columns).distinct(), []
    ).distinct()
    return feed_categories.join(known_categories, category_keys, "left_anti")
