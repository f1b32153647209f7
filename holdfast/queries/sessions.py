"""Queries that build sessions, features, labels and user-level train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.jobs.deliveries import update_sessions
from holdfast.jobs.preparation import write_labelled_sessions
from holdfast.operators import (
    churn_insights,
    features,
    labels,
    navigation,
    sessions,
    splits,
    survival,
)
from holdfast.operators.counters import (
    CONFIRMATION_COUNT_COLUMN,
    FEATURE_COUNTERS,
    LABEL_COUNTERS,
    NO_COUNTERS,
    Counters,
)
from holdfast.operators.evaluation import constant_baseline
from holdfast.operators.sessions import (
    BY_USER_AND_SESSION,
    ROLLUP_COLUMNS,
    rollup_sessions,
)
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.scratch import new_scratch_path
from holdfast.schema import KNOWN_PAGES, KNOWN_STATUSES
from holdfast.sources.tables import activity_feed, activity_lines, activity_log
from holdfast.streaming.replay import restore_archived_files

_ID_COLUMNS = ("session_id", "user_id")


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per session id, with totals and initial attributes."""
    return rollup_sessions(activity_log(spark, data_dir)).select(*ROLLUP_COLUMNS)


def session_rollup_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by user and session id, so users who share a session id are not merged."""
    log = activity_log(spark, data_dir)
    return rollup_sessions(log, keys=BY_USER_AND_SESSION).select(*ROLLUP_COLUMNS)


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits to each known page per session."""
    return sessions.activity_counts(
        activity_log(spark, data_dir), Counters.of(pages=KNOWN_PAGES)
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses with each known HTTP status per session."""
    counters = Counters.of(statuses=KNOWN_STATUSES)
    return sessions.activity_counts(activity_log(spark, data_dir), counters)


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paying user's session count, mean listening time and mean song count."""
    return features.user_session_stats(_load_listening_sessions(spark, data_dir))


def session_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's deviation from its user's mean listening time and song count."""
    timelines = build_user_timelines(_load_listening_sessions(spark, data_dir))
    return features.with_deviations(features.with_user_stats(timelines)).select(
        *_ID_COLUMNS,
        "length",
        "number_of_songs",
        "deviation_from_avg_length",
        "deviation_from_avg_songs",
        "normalized_length",
    )


def session_tenure_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's dates, user tenure and minutes since the user's previous session."""
    log = activity_log(spark, data_dir)
    rollup = rollup_sessions(log, attributes=["registration"], listening=False)
    timelines = build_user_timelines(rollup.select(*_ID_COLUMNS, "ts", "registration"))
    return features.with_recency(features.with_dates(timelines)).select(
        *_ID_COLUMNS, "registration_date", "activity_date", "tenure", "activity_recency"
    )


def session_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of the intervals between each user's sessions."""
    timelines = build_user_timelines(
        _load_minimal_sessions(spark, data_dir).select(*_ID_COLUMNS, "ts")
    )
    return features.interval_stats(timelines)


def impute_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval statistics, imputing missing intervals with the mean for returning users."""
    timelines = build_user_timelines(
        _load_minimal_sessions(spark, data_dir).select(*_ID_COLUMNS, "ts")
    )
    fallback = features.global_avg_interval(timelines).scalar()
    return features.impute_intervals(features.interval_stats(timelines), fallback).drop(
        "gaps"
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user statistics as of each session, using only that session and earlier ones."""
    return features.point_in_time_features(
        build_user_timelines(_load_listening_sessions(spark, data_dir))
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table, with count columns for the known pages and statuses."""
    return features.build_session_features(activity_log(spark, data_dir))


def session_features_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with a count column for each page and status seen in its sessions."""
    return features.build_discovered_features(activity_log(spark, data_dir))


def churn_labels_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session as churn if the user cancels in it or in one of their next three."""
    return _select_labels(
        labels.with_churn_ahead(_load_cancellation_timelines(spark, data_dir))
    )


def churn_labels_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each session as churn if the user cancelled in it or in one of their previous three."""
    return _select_labels(
        labels.with_churn_trailing(_load_cancellation_timelines(spark, data_dir))
    )


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the log and add the training label."""
    return labels.build_labelled_sessions(activity_log(spark, data_dir))


def labelled_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled feature table built from the raw activity files."""
    files = restore_archived_files(activity_lines(spark, data_dir).select("line_text"))
    return write_labelled_sessions(
        spark, files, new_scratch_path(spark, "labelled-sessions")
    )


def upsert_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each feed delivery into the labelled sessions table and return the result."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    updated_sessions = update_sessions(
        log, feed, new_scratch_path(spark, "session-store")
    )
    return updated_sessions.select(*ROLLUP_COLUMNS, "churn")


def user_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying user's churn status and labelled session count."""
    timelines = _load_cancellation_timelines(spark, data_dir)
    return labels.user_churn_status(labels.with_churn_ahead(timelines))


def label_horizon_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance for each label horizon from 0 to 5."""
    return churn_insights.class_balance_by_horizon(
        _load_cancellation_timelines(spark, data_dir)
    )


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the HTTP status counts leak visits to the cancellation pages."""
    return churn_insights.audit_label_leakage(
        _load_minimal_sessions(spark, data_dir, FEATURE_COUNTERS)
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user churn rate by gender, initial subscription tier and operating system."""
    rollup = rollup_sessions(activity_log(spark, data_dir), LABEL_COUNTERS)
    return churn_insights.churn_rate_by_segment(rollup)


def engagement_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how usage of each page changes over the last sessions before a cancellation."""
    return churn_insights.engagement_before_cancellation(activity_log(spark, data_dir))


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve of paying users by days since registration."""
    log = activity_log(spark, data_dir)
    rollup = rollup_sessions(log, LABEL_COUNTERS, ["registration"], listening=False)
    return survival.survival_curve(survival.user_survival_intervals(rollup))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each page transition occurs, is redirected and is followed by churn."""
    return navigation.page_transitions(activity_log(spark, data_dir))


def stratified_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to an 80/20 train/test split stratified by churn."""
    return stratified_user_folds(spark, data_dir).drop("fold")


def stratified_user_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to train or test, and each training user to one of three folds."""
    rollup = _load_minimal_sessions(spark, data_dir, LABEL_COUNTERS)
    return splits.split_users(labels.user_cancellations(rollup))


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's label with its user's train/test split and fold."""
    timelines = _load_cancellation_timelines(spark, data_dir)
    user_split = splits.split_users(labels.user_cancellations(timelines))
    sessions_with_split = splits.with_split_assignment(
        labels.with_churn_ahead(timelines), user_split
    )
    return sessions_with_split.select(*_ID_COLUMNS, "churn", "side", "fold")


def cv_train_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's role in each of the three cross-validation rounds."""
    cv_assignments = splits.with_validation_rounds(split_sessions(spark, data_dir))
    return cv_assignments.select("cv_round", *_ID_COLUMNS, "churn", "used_for")


def baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a constant no-churn baseline on the test sessions."""
    test_sessions = split_sessions(spark, data_dir).where(col("side") == splits.TEST)
    return constant_baseline(test_sessions).selectExpr(
        "sessions AS test_sessions", "fn AS churn_sessions", "auc", "weighted_f1"
    )


def _load_minimal_sessions(
    spark: SparkSession, data_dir: str, counters: Counters = NO_COUNTERS
) -> DataFrame:
    """Load sessions with only their user, start time and counters to keep the scan cheap."""
    return rollup_sessions(
        activity_log(spark, data_dir), counters, attributes=(), listening=False
    )


def _load_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_sessions(activity_log(spark, data_dir), attributes=())


def _load_cancellation_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = _load_minimal_sessions(spark, data_dir, LABEL_COUNTERS)
    return build_user_timelines(
        rollup.select(*_ID_COLUMNS, "ts", CONFIRMATION_COUNT_COLUMN)
    )


def _select_labels(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        *_ID_COLUMNS, col(CONFIRMATION_COUNT_COLUMN).alias("confirmations"), "churn"
    )
