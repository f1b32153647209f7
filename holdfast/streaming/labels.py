"""Update churn labels and recency as events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.stores.sessions import SessionStore
from holdfast.streaming.runner import AVAILABLE_NOW, StreamConfig, start_stream


def start_label_stream(
    events: DataFrame, store: SessionStore, config: StreamConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that applies each micro-batch of `events` to `store`.

    A late event can change a session's start time or user, or relabel adjacent sessions. Timelines
    are therefore kept in the store's tables, where a hot key can span tasks, not in streaming state.
    """
    return start_stream(
        events,
        lambda batch_df, batch_id: store.apply(batch_id, batch_df),
        store.path,
        config,
    )
