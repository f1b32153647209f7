"""Roll up events into sessions.

The rollup has two stages. `aggregate_partial_sessions` reduces the log to about one row per session
and user before any shuffle or join. `merge_partial_sessions` combines these partial aggregates into
sessions. Partials computed at different times can also be merged, which incremental jobs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from holdfast.operators.cleaning import (
    is_registered,
    filter_by_users,
    get_paid_users,
    apply_row_cleaning,
    normalize_values,
)
from holdfast.operators.counters import NO_COUNTERS, Counters, pack_counts
from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import can_broadcast
from holdfast.schema import PAID_LEVEL

# Columns taken from a session's first event in addition to the user, in tie-breaking order.
SESSION_ATTRIBUTES = ("registration", "level", "gender", "user_agent")

# Columns summed per session in addition to the counters.
LISTENING_COLUMNS = ("length", "number_of_songs")

BY_SESSION = ("session_id",)
BY_USER_AND_SESSION = ("user_id", "session_id")

ROLLUP_COLUMNS = (
    "session_id",
    "user_id",
    "gender",
    "level",
    "user_agent",
    "registration",
    "ts",
    "item_in_session",
    "length",
    "number_of_songs",
)

_TS_BITS, _ITEM_BITS = 42, 20


def rollup_sessions(
    log: DataFrame,
    counters: Counters = NO_COUNTERS,
    attributes: Sequence[str] = SESSION_ATTRIBUTES,
    keys: Sequence[str] = BY_SESSION,
    listening: bool = True,
) -> DataFrame:
    """Clean the raw log and aggregate it to one row per session in a single scan.

    Each session has the `ts`, user and `attributes` of its first event, the maximum
    `item_in_session`, the columns of `counters`, and the `LISTENING_COLUMNS` totals if `listening`.
    By default, users who share a session id share a session; see `BY_USER_AND_SESSION`.
    """
    drop_cols = () if listening else LISTENING_COLUMNS
    if can_broadcast(log):
        # Rescanning a small log for paid users is cheaper than materializing its partial sessions.
        partials = aggregate_partial_sessions(
            session_events(log), counters, attributes
        ).drop(*drop_cols)
        return merge_partial_sessions(
            filter_by_users(partials, get_paid_users(log)), keys
        )
    partials = aggregate_partial_sessions(
        apply_row_cleaning(log), counters, attributes, [has_paid()]
    ).drop(*drop_cols)
    return build_paid_user_sessions(materialize(partials), keys)


def rollup_with_feed(log: DataFrame, feed: DataFrame, counters: Counters) -> DataFrame:
    """Roll up both inputs into sessions in one scan; `is_new` flags session ids absent from `log`.

    Rows that cleaning would drop still mark their id as seen, so they are kept with a null user.
    """
    combined = log.withColumn("in_log", lit(True)).unionByName(
        feed.select(log.columns).withColumn("in_log", lit(False))
    )
    events = normalize_values(
        combined.withColumn("user_id", when(is_registered(), col("user_id")))
    )
    flags = has_paid(), bool_or("in_log").alias("in_log")
    partials = materialize(aggregate_partial_sessions(events, counters, flags=flags))
    new_session_flags = partials.groupBy("session_id").agg(
        (~bool_or("in_log")).alias("is_new")
    )
    return build_paid_user_sessions(partials.drop("in_log")).join(
        new_session_flags, "session_id"
    )


def has_paid() -> Column:
    """Return the `paid` aggregate: whether any cleaned event occurred on the paid tier."""
    return bool_or(col("level") == PAID_LEVEL).alias("paid")


def build_paid_user_sessions(
    partials: DataFrame, keys: Sequence[str] = BY_SESSION
) -> DataFrame:
    """Build paid users' sessions from partials of all cleaned events, aggregated with `has_paid`.

    A partial without a session id or timestamp is excluded, but can still mark its user as paid.
    """
    return merge_partial_sessions(
        _filter_paid_users(partials.where(_has_session_and_ts()), partials), keys
    )


def session_events(log: DataFrame) -> DataFrame:
    """Return cleaned events that have a session id and timestamp, for both free and paid users."""
    return apply_row_cleaning(log).where(_has_session_and_ts())


def aggregate_partial_sessions(
    events: DataFrame,
    counters: Counters = NO_COUNTERS,
    attributes: Sequence[str] = SESSION_ATTRIBUTES,
    flags: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events into partial sessions, grouped by session, user and `attributes`.

    `ts` and `first_item` identify each partial's first event. Taking the minimum of that pair as a
    struct would make Spark sort the whole log, so its low bits are packed into one long to allow
    hash aggregation. The high bits, which rarely differ, are added to the grouping key to keep the
    result exact for any values. `flags` are additional aggregates to compute for each partial.
    """
    high_bits = [
        expr(f"shiftright(ts, {_TS_BITS}) AS ts_high"),
        expr(f"shiftright(item_in_session, {_ITEM_BITS}) AS item_high"),
    ]
    ts_low = f"ts & {2**_TS_BITS - 1}"
    item_mask = 2**_ITEM_BITS - 1
    low_bits = f"shiftleft({ts_low}, {_ITEM_BITS}) | coalesce(item_in_session & {item_mask}, 0)"
    return (
        counters.number_pages(events)
        .groupBy("session_id", "user_id", *attributes, *high_bits)
        .agg(
            expr(f"min({low_bits}) AS first_low"),
            F.max("item_in_session").alias("item_in_session"),
            F.sum("length").alias("length"),
            count("song").alias("number_of_songs"),
            *counters.counts(),
            *flags,
        )
        .selectExpr(
            f"shiftleft(ts_high, {_TS_BITS}) | shiftright(first_low, {_ITEM_BITS}) AS ts",
            f"shiftleft(item_high, {_ITEM_BITS}) | (first_low & {item_mask}) AS first_item",
            "* EXCEPT (ts_high, item_high, first_low)",
        )
    )


def merge_partial_sessions(
    partials: DataFrame, keys: Sequence[str] = BY_SESSION
) -> DataFrame:
    """Merge the output of `aggregate_partial_sessions` into one row per `keys`."""
    first_event_cols = [
        "ts",
        "first_item",
        "user_id",
        *(a for a in SESSION_ATTRIBUTES if a in partials.columns),
    ]
    sum_cols = [
        c
        for c in partials.columns
        if c not in (*keys, *first_event_cols, "item_in_session")
    ]
    first_event_exprs = [
        f"opening.{name}"
        for name in first_event_cols
        if name not in (*keys, "first_item")
    ]
    return (
        partials.groupBy(*keys)
        .agg(
            F.min(struct(*first_event_cols)).alias("opening"),
            F.max("item_in_session").alias("item_in_session"),
            *(expr(f"sum({name}) AS {name}") for name in sum_cols),
        )
        .selectExpr(*keys, *first_event_exprs, "item_in_session", *sum_cols)
    )


def activity_counts(log: DataFrame, counters: Counters) -> DataFrame:
    """Return only the id and count columns of each session."""
    sessions = rollup_sessions(log, counters, attributes=(), listening=False)
    return sessions.select("session_id", *counters.columns)


def rollup_with_discovered_counters(log: DataFrame) -> tuple[DataFrame, Counters]:
    """Return sessions with packed page and status counts, and the counters to `unpack` them.

    The counters cover the values found in these sessions, except those that would leak the label.
    """
    flags = has_paid(), count("*").alias("actions")
    group_cols = [*SESSION_ATTRIBUTES, "page", "status"]
    partials = materialize(
        aggregate_partial_sessions(
            apply_row_cleaning(log), attributes=group_cols, flags=flags
        )
    )
    paid_partials = _filter_paid_users(partials.where(_has_session_and_ts()), partials)
    sessions = merge_partial_sessions(paid_partials.drop("page", "status", "actions"))
    counters = Counters.discover(paid_partials).without_label_proxies()
    return sessions.join(pack_counts(paid_partials), "session_id"), counters


def _has_session_and_ts() -> Column:
    return col("session_id").isNotNull() & col("ts").isNotNull()


def _filter_paid_users(df: DataFrame, paid_flags: DataFrame) -> DataFrame:
    return filter_by_users(
        df.drop("paid"), paid_flags.where("paid").select("user_id").distinct()
    )
