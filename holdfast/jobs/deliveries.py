"""Incrementally update stored tables from a feed of numbered daily deliveries.

Each delivery is committed under its own number, so runs are resumable and idempotent: only new
deliveries are applied.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators.labels import DEFAULT_HORIZON
from holdfast.plans.scratch import scratch_scope
from holdfast.stores.event_log import EventLog
from holdfast.stores.sessions import SessionStore
from holdfast.stores.table import INITIAL_COMMIT, StoredTable

_NUMBERS_AT_ONCE = 1_000


def merge_feed(log: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Store `log`, merge in each delivery's new rows, and return the full event log."""
    event_log = EventLog(log.sparkSession, output)
    event_log.add(INITIAL_COMMIT, log)
    for delivery_no, events in pending_deliveries(feed, event_log.table):
        with scratch_scope(log.sparkSession):
            event_log.merge(delivery_no, events, delivery_no=delivery_no)
    return event_log.read()


def update_sessions(
    log: DataFrame, feed: DataFrame, output: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Store the labelled sessions of `log`, apply each delivery, and return the current table."""
    store = SessionStore(log.sparkSession, output, horizon)
    store.apply(INITIAL_COMMIT, log)
    for delivery_no, events in pending_deliveries(feed, store.sessions):
        store.apply(delivery_no, events)
    return store.read()


def pending_deliveries(
    feed: DataFrame, table: StoredTable
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the number and rows of each delivery not yet committed to `table`, in order.

    Later commits depend on earlier ones, so an out-of-order delivery raises `ValueError`.
    """
    committed = set(table.commit_numbers())
    latest_commit = max(committed, default=INITIAL_COMMIT)
    for delivery_no in _delivery_numbers(feed):
        if delivery_no in committed:
            continue
        if delivery_no < latest_commit:
            raise ValueError(
                f"delivery {delivery_no} arrived after delivery {latest_commit} was applied"
            )
        yield delivery_no, feed.where(col("delivery_no") == delivery_no)


def _delivery_numbers(feed: DataFrame) -> Iterator[int]:
    """Yield distinct delivery numbers in ascending order, fetching one page at a time."""
    numbers = feed.select("delivery_no").distinct().orderBy("delivery_no")
    page = numbers.take(_NUMBERS_AT_ONCE)
    while page:
        yield from (row.delivery_no for row in page)
        page = numbers.where(col("delivery_no") > page[-1].delivery_no).take(
            _NUMBERS_AT_ONCE
        )
