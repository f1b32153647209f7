"""Page transitions and their association with churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    struct,
)

from holdfast.operators.cleaning import filter_by_users, get_paid_users
from holdfast.operators.counters import LABEL_COUNTERS
from holdfast.operators.labels import DEFAULT_HORIZON, with_churn_ahead
from holdfast.operators.sessions import rollup_sessions, session_events
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.ordered import GroupOrder, PreviousNonNull
from holdfast.plans.scratch import materialize
from holdfast.schema import MISSING

REDIRECT_STATUS = 307

# `copy` is a unique tiebreaker, so even duplicate events can be ordered and split across tasks.
_SESSION_EVENT_ORDER = GroupOrder(
    ["session_id"], ["ts", "item_in_session", "page", "status", "copy"]
)


def page_transitions(log: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Compute counts and session churn rates per `from_page` and `to_page` of consecutive events.

    `redirects` counts the `moves` that began with a redirect. Null pages become 'Missing'.
    """
    events = filter_by_users(session_events(log), get_paid_users(log)).fillna(
        {"page": MISSING}
    )
    events_with_id = events.withColumn("copy", monotonically_increasing_id())
    page_events = materialize(
        events_with_id.select("session_id", *_SESSION_EVENT_ORDER.order)
    )
    transitions = (
        _SESSION_EVENT_ORDER.scan(
            _SESSION_EVENT_ORDER.split(page_events),
            before=PreviousNonNull(struct("page", "status")),
        )
        .where(col("before").isNotNull())
        .withColumns({"from_page": col("before.page"), "to_page": col("page")})
        .groupBy("session_id", "from_page", "to_page")
        .agg(
            count("*").alias("moves"),
            count_if(col("before.status") == REDIRECT_STATUS).alias("redirects"),
        )
    )
    sessions = rollup_sessions(log, LABEL_COUNTERS, attributes=(), listening=False)
    labels = with_churn_ahead(build_user_timelines(sessions), horizon).select(
        "session_id", "churn"
    )
    return (
        transitions.join(labels, "session_id")
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("redirects").alias("redirects"),
            count("*").alias("sessions"),
            F.sum("churn").alias("churn_sessions"),
            avg("churn").alias("churn_rate"),
        )
    )
