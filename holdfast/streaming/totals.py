"""Running totals per session and per model, upserted into keyed tables as rows arrive.

Each is a streaming aggregation: a batch is partially aggregated before the shuffle, and only the
keys in that batch have their state updated and their rows written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.money import Offer
from holdfast.models.training import SessionModel
from holdfast.operators.counters import Counters
from holdfast.operators.evaluation import confusion_counts
from holdfast.operators.retention import DEFAULT_OFFER
from holdfast.operators.roc import filter_valid_outcomes, with_score
from holdfast.operators.sessions import session_events
from holdfast.schema import CONFIRMATION_PAGE, FEATURE_PAGES, PAID_LEVEL
from holdfast.stores.table import StoredTable
from holdfast.streaming.runner import AVAILABLE_NOW, StreamConfig, start_stream


@dataclass(frozen=True)
class StreamingAggregateTable:
    """Upserts the streaming aggregate `totals` into `output/table` on `keys`."""

    totals: DataFrame
    keys: Sequence[str]
    output: str

    @property
    def table(self) -> StoredTable:
        spark = self.totals.sparkSession
        path = f"{self.output}/table"
        return StoredTable(
            spark, path, self.totals.schema, self.keys, auto_compact=True
        )

    def start(self, config: StreamConfig = AVAILABLE_NOW) -> StreamingQuery:
        return start_stream(self.totals, self.store, self.output, config)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch was committed before a failure, but must be consumed for the state to advance.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.commit(batch_id, updates_df)

    def read(self) -> DataFrame:
        return self.table.read()


def build_session_totals(events: DataFrame, output: str) -> StreamingAggregateTable:
    """Build running totals for registered users' sessions, with no inactivity timeout."""
    counters = Counters(pages={"confirmations": CONFIRMATION_PAGE})
    return StreamingAggregateTable(
        _aggregate_by_session(events, counters), ["session_id"], output
    )


def build_session_scores(
    events: DataFrame, model: SessionModel, output: str
) -> StreamingAggregateTable:
    """Build a running churn score for each session, using a model fitted on `LIVE_LAYOUT`."""
    scores = model.score(_aggregate_by_session(events, Counters.of(FEATURE_PAGES)))
    columns = ["session_id", "user_id", "events", "score", "prediction"]
    return StreamingAggregateTable(scores.select(columns), ["session_id"], output)


def build_daily_confusion_matrix(
    scored_sessions: DataFrame, output: str, offer: Offer = DEFAULT_OFFER
) -> StreamingAggregateTable:
    """Build confusion matrix counts and short-term benefit per model and session start date."""
    keys = ["model_name", "activity_day"]
    outcomes = filter_valid_outcomes(with_score(scored_sessions))
    counts = confusion_counts(
        outcomes.withColumn("activity_day", to_date("activity_date")), keys
    )
    counts_with_benefit = counts.withColumn(
        "short_term_benefit", offer.short_term_benefit()
    )
    return StreamingAggregateTable(counts_with_benefit, keys, output)


def _aggregate_by_session(events: DataFrame, counters: Counters) -> DataFrame:
    return (
        counters.number_pages(session_events(events))
        .groupBy("session_id")
        .agg(
            F.min(struct("ts", "item_in_session", "user_id"))["user_id"].alias(
                "user_id"
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            F.max("item_in_session").alias("item_in_session"),
            F.sum("length").alias("length"),
            count("song").alias("number_of_songs"),
            *counters.counts(),
            bool_or(col("level").eqNullSafe(PAID_LEVEL)).alias("paid"),
        )
    )
