"""Churn reports: class balance, label leakage, segment rates and pre-cancellation engagement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    posexplode,
    struct,
    try_divide,
    when,
)

from holdfast.functions.times import epoch_seconds
from holdfast.operators.cleaning import filter_by_users, get_paid_users
from holdfast.operators.counters import (
    CONFIRMATION_COUNT_COLUMN,
    LABEL_COUNTERS,
    page_column_name,
    status_column_name,
)
from holdfast.operators.labels import (
    DEFAULT_HORIZON,
    ever_cancelled,
    with_sessions_until_cancellation,
)
from holdfast.operators.sessions import rollup_sessions, session_events
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.scratch import materialize_unless_tiny
from holdfast.schema import FEATURE_PAGES, KNOWN_STATUSES, MISSING

SEGMENT_COLUMNS = ("gender", "level", "user_agent")


def class_balance_by_horizon(timelines: DataFrame, max_horizon: int = 5) -> DataFrame:
    """Return the positive label rate and the F1 of a never-churn baseline for each horizon."""
    churn_counts = [count_if(col("sessions_left") <= h) for h in range(max_horizon + 1)]
    counts = with_sessions_until_cancellation(timelines).agg(
        count("*").alias("sessions"), array(*churn_counts).alias("labelled")
    )
    churn_share = try_divide("churn_sessions", "sessions")
    retained_share = 1 - churn_share
    per_horizon = posexplode("labelled").alias("horizon", "churn_sessions")
    return counts.select("sessions", per_horizon).select(
        "horizon",
        "sessions",
        "churn_sessions",
        churn_share.alias("churn_share"),
        (2 * retained_share * retained_share / (1 + retained_share)).alias(
            "baseline_f1"
        ),
    )


def audit_label_leakage(sessions: DataFrame) -> DataFrame:
    """Measure label leakage from events included in status counts but not in page features.

    Cancellation pages are excluded from the page features but still add to the status counts,
    so a linear model can recover them from the difference between the two totals.
    """
    status_sum = " + ".join(status_column_name(status) for status in KNOWN_STATUSES)
    page_sum = " + ".join(page_column_name(page) for page in FEATURE_PAGES)
    cancelling_sessions = count_if(col(CONFIRMATION_COUNT_COLUMN) > 0)
    return sessions.groupBy(
        expr(f"({status_sum}) - ({page_sum}) AS hidden_events")
    ).agg(
        count("*").alias("sessions"),
        cancelling_sessions.alias("cancelling_sessions"),
        (cancelling_sessions / count("*")).alias("cancelling_share"),
    )


def churn_rate_by_segment(sessions: DataFrame) -> DataFrame:
    """Compute user churn rates over a cube of the segment values in each user's first session.

    A rolled-up column has the value 'all' and sets its bit in the `rolled_up` grouping ID.
    """
    first_session = F.min(
        struct(epoch_seconds(col("ts")), "session_id", *SEGMENT_COLUMNS)
    )
    users = (
        sessions.groupBy("user_id")
        .agg(first_session.alias("first"), ever_cancelled().alias("churned"))
        .select(*(f"first.{name}" for name in SEGMENT_COLUMNS), "churned")
        .fillna(MISSING)
    )
    return (
        users.cube(*SEGMENT_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("users"),
            F.sum("churned").alias("churned_users"),
            avg("churned").alias("churn_rate"),
        )
        .fillna("all")
        .select("rolled_up", *SEGMENT_COLUMNS, "users", "churned_users", "churn_rate")
    )


def engagement_before_cancellation(
    log: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Aggregate page usage by `sessions_left` until cancellation; -1 covers all other sessions."""
    timelines = build_user_timelines(
        rollup_sessions(log, LABEL_COUNTERS, attributes=(), listening=False)
    )
    sessions_left = col("sessions_left")
    session_stages = materialize_unless_tiny(
        with_sessions_until_cancellation(timelines).select(
            "session_id",
            when(sessions_left <= horizon, sessions_left)
            .otherwise(-1)
            .cast("int")
            .alias("stage"),
        )
    )
    page_visits = (
        session_events(log)
        .dropna(subset="page")
        .groupBy("session_id", "user_id", "page")
    )
    page_usage = (
        filter_by_users(page_visits.count(), get_paid_users(log), sample_from=log)
        .join(session_stages, "session_id")
        .groupBy("stage", "page")
        .agg(
            F.sum("count").alias("events"),
            count_distinct("session_id").alias("sessions_with_page"),
        )
    )
    # Safe to broadcast: at most horizon + 2 rows.
    stage_counts = broadcast(
        session_stages.groupBy("stage").agg(count("*").alias("sessions"))
    )
    return page_usage.join(stage_counts, "stage").select(
        col("stage").alias("sessions_left"),
        "page",
        "sessions",
        "events",
        "sessions_with_page",
        (col("events") / col("sessions")).alias("events_per_session"),
    )
