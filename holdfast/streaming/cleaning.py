"""Clean incoming events, buffering each user's events until they first pay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.cleaning import (
    UNUSED_COLUMNS,
    filter_by_users,
    apply_row_cleaning,
)
from holdfast.plans.concurrency import run_concurrently
from holdfast.schema import LOG_SCHEMA
from holdfast.stores.payers import PaidUserStore, PendingRowStore
from holdfast.stores.table import INITIAL_COMMIT, StoredTable
from holdfast.streaming.runner import AVAILABLE_NOW, StreamConfig, start_stream


class EventCleaningStream:
    """Writes the cleaned events of users who have ever paid to `output/events`.

    Other users' events are buffered in a table rather than in streaming state, where all events
    for a hot key would have to fit in one task's memory. They are copied to the output in the
    batch in which their user first pays.
    """

    def __init__(
        self, spark: SparkSession, output: str, schema: StructType = LOG_SCHEMA
    ):
        cleaned_schema = StructType(
            [field for field in schema if field.name not in UNUSED_COLUMNS]
        )
        self.spark, self.output = spark, output
        self.payers = PaidUserStore(spark, f"{output}/payers")
        self.waiting = PendingRowStore(self.payers, f"{output}/waiting", cleaned_schema)
        self.events = StoredTable(spark, f"{output}/events", cleaned_schema)

    def start(
        self,
        events: DataFrame,
        config: StreamConfig = AVAILABLE_NOW,
        history: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start processing `events`. On the first run, seed the paid users from `history` if given."""
        if history is not None and not self.events.commit_numbers():
            self.payers.admit(INITIAL_COMMIT, history)
        return start_stream(events, self.store, self.output, config)

    def store(self, events: DataFrame, batch_id: int) -> None:
        self.payers.admit(batch_id, events)
        cleaned_events = apply_row_cleaning(events)

        def commit_paid_user_events() -> None:
            paid_user_events = filter_by_users(
                cleaned_events, self.payers.among(cleaned_events, batch_id)
            )
            self.events.commit(
                batch_id, paid_user_events.unionByName(self.waiting.released(batch_id))
            )

        run_concurrently(
            self.spark,
            commit_paid_user_events,
            lambda: self.waiting.hold(batch_id, cleaned_events),
        )

    def read(self) -> DataFrame:
        return self.events.read()
