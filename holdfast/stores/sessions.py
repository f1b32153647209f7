"""A table of labelled sessions, updated incrementally from batches of events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, when
from pyspark.sql.types import StructType

from holdfast.functions.times import epoch_seconds
from holdfast.operators.cleaning import filter_by_users
from holdfast.operators.counters import CONFIRMATION_COUNT_COLUMN, LABEL_COUNTERS
from holdfast.operators.features import with_recency
from holdfast.operators.labels import DEFAULT_HORIZON, with_churn_ahead
from holdfast.operators.sessions import (
    BY_SESSION,
    merge_partial_sessions,
    session_events,
    aggregate_partial_sessions,
)
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.concurrency import run_concurrently
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize, scratch_scope
from holdfast.stores.payers import PaidUserStore, PendingRowStore
from holdfast.stores.table import create_lookup_table

_SESSION_TOTALS_SCHEMA = (
    "session_id bigint, user_id string, gender string, level string, user_agent string, "
    "registration bigint, ts bigint, item_in_session bigint, length double, "
    f"number_of_songs bigint, {CONFIRMATION_COUNT_COLUMN} bigint"
)


class SessionStore:
    """Incrementally maintains labelled sessions, so that `read` matches a full recompute.

    Also stores the paid users, the partial session aggregates of all users (paid or not), and the
    sessions pending their user's first payment, so raw events never need to be reprocessed. Each
    batch looks up and rebuilds only the affected sessions, relabels only the tail of their users'
    timelines, and leaves all other rows unchanged.
    A store must always be opened with the same `horizon`.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: int = DEFAULT_HORIZON):
        partial_schema = StructType.fromDDL(
            f"{_SESSION_TOTALS_SCHEMA}, first_item bigint"
        )
        session_schema = StructType.fromDDL(
            f"{_SESSION_TOTALS_SCHEMA}, activity_recency double, churn int"
        )
        self.spark = spark
        self.path = path
        self.horizon = horizon
        self.payers = PaidUserStore(spark, f"{path}/payers")
        self.waiting = PendingRowStore(
            self.payers, f"{path}/waiting", partial_schema[:2]
        )
        self.parts = create_lookup_table(
            spark, f"{path}/parts", partial_schema, by="session_id"
        )
        self.sessions = create_lookup_table(
            spark, f"{path}/sessions", session_schema, "user_id", BY_SESSION
        )

    def apply(self, commit_number: int, events: DataFrame) -> None:
        """Apply raw events as one commit. A retry resumes a partial commit or skips a completed one."""
        if self.sessions.has(commit_number):
            return
        partials = aggregate_partial_sessions(session_events(events), LABEL_COUNTERS)
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.parts.commit(commit_number, partials),
                lambda: self.payers.admit(commit_number, events),
            )
            session_keys = self.parts.read_commit(commit_number).select(
                "session_id", "user_id"
            )
            _, changed_sessions = run_concurrently(
                self.spark,
                lambda: self.waiting.hold(commit_number, session_keys),
                lambda: self._changed_sessions(commit_number),
            )
            self.sessions.commit(commit_number, changed_sessions)

    def read(self) -> DataFrame:
        """Return one row per session of a paid user, with aggregates, `activity_recency` and `churn`."""
        return self.sessions.read()

    def _changed_sessions(self, commit_number: int) -> DataFrame:
        partials = self._parts_to_merge(commit_number)
        neighbours = self._neighbours(commit_number, partials)
        sessions = merge_partial_sessions(partials).unionByName(
            neighbours, allowMissingColumns=True
        )
        labelled_sessions = with_recency(
            with_churn_ahead(build_user_timelines(sessions), self.horizon)
        )
        is_rebuilt = col("context").isNull()
        is_relabelled = expr(
            "NOT context AND (churn, activity_recency) != (old_churn, old_recency)"
        )
        return labelled_sessions.where(is_rebuilt | is_relabelled).select(
            self.sessions.schema.fieldNames()
        )

    def _parts_to_merge(self, commit_number: int) -> DataFrame:
        """Return paid users' partial aggregates for sessions with new events or a newly paid user."""
        new_partials = self.parts.read_commit(commit_number)
        if not self.sessions.existed_before(commit_number):
            return filter_by_users(
                new_partials, self.payers.table.read_commit(commit_number)
            )
        affected_keys = new_partials.select("session_id", "user_id").unionByName(
            self.waiting.released(commit_number)
        )
        stored_partials = self.parts.read_around(affected_keys, before=commit_number)
        matched_partials = skew_safe_join(
            stored_partials,
            affected_keys.drop("user_id").distinct(),
            BY_SESSION,
            "left_semi",
        )
        partials = materialize(new_partials.unionByName(matched_partials))
        return filter_by_users(partials, self.payers.among(partials, commit_number))

    def _neighbours(self, commit_number: int, partials: DataFrame) -> DataFrame:
        """Return the stored sessions whose label or recency may change when `partials` are merged.

        A session's old and new start times both come from its owners' partial aggregates, so a
        user's timeline can change only from their earliest partial onward, and labels only up to
        `horizon` sessions before it. One extra session, flagged as `context`, is included to
        compute the recency of the session after it.
        """
        stored_sessions = self.sessions.read_around(
            partials, before=commit_number
        ).withColumnsRenamed({"churn": "old_churn", "activity_recency": "old_recency"})
        if not self.sessions.existed_before(commit_number):
            return stored_sessions.withColumn("context", lit(False))
        start_time = epoch_seconds(col("ts"))
        first_changes = partials.groupBy("user_id").agg(
            F.min(start_time).alias("first_change")
        )
        is_before_change = start_time < col("first_change")
        # Each session from the first change onward gets its own window partition. For a user's
        # earlier sessions, Spark keeps only the latest few in each task before the shuffle.
        latest_first = Window.partitionBy(
            "user_id", when(~is_before_change, col("session_id"))
        ).orderBy(start_time.desc(), desc("session_id"))
        return (
            skew_safe_join(stored_sessions, first_changes, ["user_id"])
            .withColumn("age", row_number().over(latest_first))
            .where(col("age") <= self.horizon + 1)
            .join(partials.select("session_id").distinct(), "session_id", "left_anti")
            .select(
                *stored_sessions.columns,
                (is_before_change & (col("age") > self.horizon)).alias("context"),
            )
        )
