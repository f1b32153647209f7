"""Per-user session timelines, used to compute recency, user statistics and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from holdfast.functions.times import epoch_seconds
from holdfast.plans.ordered import GroupOrder, PreviousNonNull, RunningSum
from holdfast.plans.scratch import materialize

TIMELINE_ORDER = GroupOrder(keys=["user_id"], order=["start", "session_id"])


def build_user_timelines(sessions: DataFrame) -> DataFrame:
    """Materialize the sessions and apply `order_user_sessions`."""
    return order_user_sessions(materialize(sessions))


def with_session_start(sessions: DataFrame) -> DataFrame:
    """Add `start`, the session start time in epoch seconds."""
    return sessions.withColumn("start", epoch_seconds(col("ts")))


def order_user_sessions(sessions: DataFrame) -> DataFrame:
    """Order each user's sessions chronologically for use with `TIMELINE_ORDER.scan`.

    Adds `start` in epoch seconds, a 1-based `position`, and `gap`, the seconds since the previous
    session's start (0 for the first). Users with very many sessions are split into ranges across
    tasks to avoid skew. The input may be read several times, so it should be cheap to rescan.
    """
    with_start = with_session_start(sessions)
    ordered = TIMELINE_ORDER.scan(
        TIMELINE_ORDER.split(with_start),
        position=RunningSum(lit(1)),
        previous_start=PreviousNonNull("start"),
    )
    gap = coalesce(col("start") - col("previous_start"), lit(0))
    return ordered.withColumn("gap", gap).drop("previous_start")
