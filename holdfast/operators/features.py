"""Session features: deviations from each user's averages and intervals between their sessions.

Except in `point_in_time_features`, user statistics are retrospective: they cover all of a user's
sessions, including later ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, expr, lit

from holdfast.functions.rates import ratio_or_zero
from holdfast.functions.times import utc_date, whole_second_timestamp
from holdfast.operators.cleaning import filter_by_users
from holdfast.operators.counters import FEATURE_COUNTERS, Counters
from holdfast.operators.sessions import (
    BY_SESSION,
    rollup_with_discovered_counters,
    rollup_sessions,
    rollup_with_feed,
)
from holdfast.operators.timelines import (
    TIMELINE_ORDER,
    build_user_timelines,
    with_session_start,
)
from holdfast.plans.ordered import RunningSum, WindowScan, GroupSum
from holdfast.plans.scratch import materialize


def build_session_features(
    log: DataFrame,
    counters: Counters = FEATURE_COUNTERS,
    keys: Sequence[str] = BY_SESSION,
) -> DataFrame:
    """Build the feature table from a raw activity log, with one row per session of a paid user."""
    timelines = build_user_timelines(rollup_sessions(log, counters, keys=keys))
    return with_features(timelines).selectExpr(*feature_columns(counters))


def build_discovered_features(log: DataFrame) -> DataFrame:
    """Build the feature table with a count column for each page and status in its sessions."""
    sessions, counters = rollup_with_discovered_counters(log)
    features = with_features(build_user_timelines(sessions))
    return counters.unpack(features).selectExpr(*feature_columns(counters))


def build_features_with_feed(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the feature table from both inputs; `is_new` flags session ids absent from `log`."""
    timelines = build_user_timelines(rollup_with_feed(log, feed, FEATURE_COUNTERS))
    return with_features(timelines).selectExpr(*feature_columns(), "is_new")


def new_session_features(
    log: DataFrame, feed: DataFrame, counters: Counters = FEATURE_COUNTERS
) -> DataFrame:
    """Build the new rows of `build_features_with_feed`, sorting only affected users' timelines."""
    sessions = materialize(rollup_with_feed(log, feed, counters))
    affected_users = sessions.where("is_new").select("user_id").distinct()
    features = with_features(
        build_user_timelines(filter_by_users(sessions, affected_users)),
        with_session_start(sessions),
    )
    return features.where("is_new").selectExpr(*feature_columns(counters))


def feature_columns(counters: Counters = FEATURE_COUNTERS) -> list[str]:
    """Return the column names of the feature table, in order."""
    return [
        "session_id",
        "user_id",
        "gender",
        "level",
        "user_agent",
        "item_in_session",
        "length",
        "number_of_songs",
        "avg_session_length",
        "total_sessions",
        "avg_songs_per_session",
        "deviation_from_avg_length",
        "deviation_from_avg_songs",
        *counters.columns,
        "registration_date",
        "activity_date",
        "tenure",
        "activity_recency",
        "avg_session_interval",
        "stddev_session_interval",
        "normalized_length",
    ]


def with_features(
    timelines: DataFrame,
    all_sessions: DataFrame | None = None,
    **extra_scans: WindowScan,
) -> DataFrame:
    """Add every derived column of the feature table to the output of `build_user_timelines`.

    If `timelines` covers a subset of users, pass `all_sessions` for the global mean interval.
    `extra_scans` are computed in the same pass over the timelines.
    """
    fallback = global_avg_interval(
        timelines if all_sessions is None else all_sessions
    ).scalar()
    return (
        with_user_stats(timelines, **extra_scans)
        .transform(impute_intervals, fallback)
        .transform(with_deviations)
        .transform(with_recency)
        .transform(with_dates)
    )


def with_dates(sessions: DataFrame) -> DataFrame:
    """Add registration and session start times, and `tenure`: UTC calendar days between them."""
    registration = col("registration")
    start = col("ts")
    return sessions.withColumns(
        {
            "registration_date": whole_second_timestamp(registration),
            "activity_date": whole_second_timestamp(start),
            "tenure": datediff(utc_date(start), utc_date(registration)),
        }
    )


def with_recency(timelines: DataFrame) -> DataFrame:
    """Add the minutes since the start of the user's previous session, 0 for the first."""
    return timelines.withColumn("activity_recency", col("gap") / 60)


def with_user_stats(
    timelines: DataFrame,
    scan_type: type[WindowScan] = GroupSum,
    **extra_scans: WindowScan,
) -> DataFrame:
    """Add the columns of `user_session_stats` and `interval_stats` to each session.

    They cover all of the user's sessions, or with `RunningSum` only those up to the current one.
    """
    terms = {
        "total_sessions": lit(1),
        "length_sum": col("length"),
        "songs_sum": col("number_of_songs"),
        **_interval_sum_terms(),
    }
    sums = {name: scan_type(term) for name, term in terms.items()}
    return TIMELINE_ORDER.scan(timelines, **sums, **extra_scans).withColumns(
        {
            "avg_session_length": expr("length_sum / total_sessions"),
            "avg_songs_per_session": expr("songs_sum / total_sessions"),
            **_interval_stat_exprs(),
        }
    )


def with_deviations(sessions: DataFrame) -> DataFrame:
    """Add each session's deviations from the user averages computed by `with_user_stats`."""
    length = col("length")
    avg_length = col("avg_session_length")
    return sessions.withColumns(
        {
            "deviation_from_avg_length": length - avg_length,
            "deviation_from_avg_songs": col("number_of_songs")
            - col("avg_songs_per_session"),
            "normalized_length": ratio_or_zero(length, avg_length),
        }
    )


def point_in_time_features(timelines: DataFrame) -> DataFrame:
    """Compute user statistics as of each session, avoiding leakage from later sessions."""
    return with_user_stats(timelines, RunningSum).select(
        "session_id",
        "user_id",
        col("total_sessions").alias("sessions_so_far"),
        "avg_session_length",
        "avg_songs_per_session",
        "avg_session_interval",
        "stddev_session_interval",
    )


def user_session_stats(sessions: DataFrame) -> DataFrame:
    """Compute each user's session count, and mean listening time and songs per session."""
    return sessions.groupBy("user_id").agg(
        count("*").alias("total_sessions"),
        avg("length").alias("avg_session_length"),
        avg("number_of_songs").alias("avg_songs_per_session"),
    )


def interval_stats(timelines: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each user's session intervals.

    Intervals are in minutes, and zero intervals are excluded. The mean is null if there are no
    intervals, and the standard deviation is null if there are fewer than two.
    """
    sums = [F.sum(term).alias(name) for name, term in _interval_sum_terms().items()]
    stats = [stat.alias(name) for name, stat in _interval_stat_exprs().items()]
    return timelines.groupBy("user_id").agg(*sums).select("user_id", "gaps", *stats)


def global_avg_interval(timelines: DataFrame) -> DataFrame:
    """Return one row with the mean interval in minutes over all sessions of returning users.

    The result is 0 if there are no returning users. Unlike the per-user mean, it includes zero
    intervals, even those of first sessions. A user's intervals sum to the time between their first
    and last sessions, so no sort is needed.
    """
    user_spans = timelines.groupBy("user_id").agg(
        count("*").alias("sessions"), (F.max("start") - F.min("start")).alias("seconds")
    )
    total_seconds = F.sum(col("seconds").cast("double"))
    avg_interval = ratio_or_zero(total_seconds / 60, F.sum("sessions")).alias(
        "global_avg_interval"
    )
    return user_spans.where(col("sessions") > 1).agg(avg_interval)


def impute_intervals(stats: DataFrame, fallback: Column) -> DataFrame:
    """Impute null mean intervals with `fallback` and null standard deviations with 0."""
    return stats.withColumns(
        {
            "imputed": col("avg_session_interval").isNull(),
            "global_avg_interval": fallback,
            "avg_session_interval": coalesce("avg_session_interval", fallback),
            "stddev_session_interval": coalesce("stddev_session_interval", lit(0.0)),
        }
    )


def _interval_sum_terms() -> dict[str, Column]:
    """Return the per-session terms of the sums used by `_interval_stat_exprs`."""
    gap = col("gap")
    return {
        "gaps": (gap > 0).cast("int"),
        "gap_sum": gap,
        "gap_square_sum": gap.cast("decimal(18, 0)") * gap,
    }


def _interval_stat_exprs() -> dict[str, Column]:
    # Subtract exact integers: with doubles, a user with constant intervals would get
    # floating-point error instead of a standard deviation of 0.
    variance_numerator = (
        "double(gaps * gap_square_sum - CAST(gap_sum AS decimal(18, 0)) * gap_sum)"
    )
    return {
        "avg_session_interval": expr("try_divide(gap_sum, gaps) / 60"),
        "stddev_session_interval": expr(
            f"CASE WHEN gaps > 1 THEN sqrt({variance_numerator} / gaps / (gaps - 1)) / 60 END"
        ),
    }
