"""Churn labels based on each session's proximity to a cancellation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from holdfast.operators.counters import CONFIRMATION_COUNT_COLUMN, FEATURE_COUNTERS
from holdfast.operators.features import feature_columns, with_features
from holdfast.operators.sessions import rollup_sessions
from holdfast.operators.timelines import TIMELINE_ORDER, build_user_timelines
from holdfast.plans.ordered import NextNonNull, PreviousNonNull

# Number of sessions labelled as churn in addition to the cancellation session.
DEFAULT_HORIZON = 3

LABELLED_COLUMNS = (
    *(name for name in feature_columns() if name != CONFIRMATION_COUNT_COLUMN),
    "churn",
)


def build_labelled_sessions(
    log: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build the feature table from a raw log, with `churn` in place of the confirmation count."""
    return label_sessions(rollup_sessions(log, FEATURE_COUNTERS), horizon)


def label_sessions(sessions: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Build the labelled feature table from sessions already rolled up with `FEATURE_COUNTERS`."""
    return with_features_and_churn(build_user_timelines(sessions), horizon).selectExpr(
        *LABELLED_COLUMNS
    )


def with_features_and_churn(
    timelines: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add the columns of `with_features` and `with_churn_ahead` in one pass over the timelines."""
    features = with_features(
        timelines, next_cancellation=NextNonNull(_cancellation_position())
    )
    return features.withColumn(
        "churn", _within_horizon(_sessions_until_cancellation(), horizon)
    )


def with_sessions_until_cancellation(timelines: DataFrame) -> DataFrame:
    """Add the number of sessions until the user next cancels: 0 if in this one, null if never."""
    scanned = TIMELINE_ORDER.scan(
        timelines, next_cancellation=NextNonNull(_cancellation_position())
    )
    return scanned.withColumn("sessions_left", _sessions_until_cancellation())


def with_churn_ahead(timelines: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Add `churn`: 1 if the user cancels in this session or one of the next `horizon` sessions.

    Use this label for training, since it marks the sessions in which an offer can still help.
    """
    return with_sessions_until_cancellation(timelines).withColumn(
        "churn", _within_horizon(col("sessions_left"), horizon)
    )


def with_churn_trailing(
    timelines: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add `churn`: 1 if this session or one of the previous `horizon` has exactly one confirmation.

    This labels the sessions after a cancellation rather than those before it. A session with
    multiple confirmations does not count as a cancellation.
    """
    position = col("position")
    cancel_position = when(col(CONFIRMATION_COUNT_COLUMN) == 1, position)
    sessions_since_cancel = position - coalesce(cancel_position, "last_cancellation")
    return TIMELINE_ORDER.scan(
        timelines, last_cancellation=PreviousNonNull(cancel_position)
    ).withColumn("churn", _within_horizon(sessions_since_cancel, horizon))


def user_churn_status(labelled: DataFrame) -> DataFrame:
    """Return each user's churn flag, session count and number of sessions labelled as churn."""
    return labelled.groupBy("user_id").agg(
        F.max("churn").alias("churned"),
        count("*").alias("sessions"),
        F.sum("churn").alias("churn_sessions"),
    )


def user_cancellations(sessions: DataFrame) -> DataFrame:
    """Compute each user's `churned` flag, consistent with `with_churn_ahead` but without a sort."""
    return sessions.groupBy("user_id").agg(ever_cancelled().alias("churned"))


def ever_cancelled() -> Column:
    """Return an aggregate that is 1 if any session has a cancellation confirmation, else 0."""
    return (F.max(CONFIRMATION_COUNT_COLUMN) > 0).cast("int")


def _cancellation_position() -> Column:
    """Return the session's position if it has a cancellation confirmation, else null."""
    return when(col(CONFIRMATION_COUNT_COLUMN) > 0, col("position"))


def _sessions_until_cancellation() -> Column:
    return coalesce(_cancellation_position(), "next_cancellation") - col("position")


def _within_horizon(distance: Column, horizon: int) -> Column:
    if horizon < 0:
        raise ValueError(f"the horizon cannot be negative, got {horizon}")
    return when(distance <= horizon, 1).otherwise(0)
