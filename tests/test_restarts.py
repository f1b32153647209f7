"""Stored tables and their jobs recover from interrupted runs without data loss or duplicates."""

import random
import re
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.functions.fingerprints import row_fingerprint
from holdfast.jobs.deliveries import merge_feed, update_sessions
from holdfast.operators.counters import LABEL_COUNTERS
from holdfast.operators.features import with_recency
from holdfast.operators.labels import with_churn_ahead
from holdfast.operators.profiling import find_anomalous_sessions
from holdfast.operators.sessions import rollup_sessions
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.sizing import create_local_df
from holdfast.schema import LOG_SCHEMA
from holdfast.stores import table as table_module
from holdfast.stores.event_log import EventLog
from holdfast.stores.sessions import SessionStore
from holdfast.stores.table import StoredTable, read_table
from holdfast.streaming import totals
from holdfast.streaming.cleaning import EventCleaningStream
from holdfast.streaming.ingest import AuditedIngest, DistinctIngest
from holdfast.streaming.labels import start_label_stream
from holdfast.streaming.runner import StreamConfig, create_file_stream_reader
from tests.builders import (
    COLLIDING_USER_AGENTS,
    DAY,
    action,
    cancellation,
    make_feed_df,
    json_line,
    make_log_df,
    make_messy_actions,
    make_synthetic_churn_actions,
)
from tests.compare import assert_same_rows, table

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1, state_partitions=2)


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_after_commit(table_name: str, commit_id: int):
    """Inject a crash right after `table_name` writes `commit_id`, and assert that the block raises."""
    original_write = StoredTable._write

    def write_then_crash(self, current_commit_id, *args):
        write_dir = original_write(self, current_commit_id, *args)
        if self.path.endswith(table_name) and current_commit_id == commit_id:
            raise SimulatedCrash("planned crash")
        return write_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", write_then_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="planned crash"
        ):
            yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def arrive(spark, inbox):
    """Provide a function that appends one event file to the inbox and returns a stream of all its files."""

    def append_events(*events):
        make_log_df(spark, list(events)).coalesce(1).write.mode("append").parquet(
            str(inbox)
        )
        return (
            create_file_stream_reader(spark, ONE_FILE_PER_BATCH)
            .schema(LOG_SCHEMA)
            .parquet(str(inbox))
        )

    return append_events


def make_key_value_df(spark, **values):
    return create_local_df(spark, values.items(), "key string, value int")


def test_commit_is_idempotent_and_visible_only_when_complete(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.commit(0, make_key_value_df(spark, a=1))
    stored_table.commit(0, make_key_value_df(spark, a=2))
    stored_table.commit(1, make_key_value_df(spark, b=3))
    next(tmp_path.glob("commit=1/*/_SUCCESS")).unlink()
    assert table(stored_table.read(), "key", "value") == [("a", 1)]
    stored_table.commit(1, make_key_value_df(spark, b=4))
    assert table(stored_table.read(), "key", "value") == [("a", 1), ("b", 4)]


def test_upserts_keep_latest_row_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LIVE_WRITES", 3)
    stored_table = StoredTable(spark, output, keys=["key"], auto_compact=True)
    for commit_id, keys in enumerate(["abc", "b", "bd", "c", "d"]):
        stored_table.commit(
            commit_id, make_key_value_df(spark, **dict.fromkeys(keys, commit_id))
        )
    current_df = read_table(spark, output)
    assert table(current_df, "key", "value") == [("a", 0), ("b", 2), ("c", 3), ("d", 4)]
    assert all(
        re.search("=3/write=snapshot|=4/write=delta", f)
        for f in current_df.inputFiles()
    )
    assert table(stored_table.read(before=3), "key", "value") == [
        ("a", 0),
        ("b", 2),
        ("c", 0),
        ("d", 2),
    ]
    assert table(stored_table.read_commit(3), "key", "value") == [("c", 3)]


def test_copy_of_keyed_table_does_not_inherit_upsert_keys(spark, tmp_path):
    keyed_path = f"{tmp_path}/keyed"
    unkeyed_path = f"{tmp_path}/plain"
    StoredTable(spark, keyed_path, keys=["key"]).commit(
        0, make_key_value_df(spark, a=1)
    )
    for commit_id in range(2):
        StoredTable(spark, unkeyed_path).commit(
            commit_id, read_table(spark, keyed_path)
        )
    assert read_table(spark, unkeyed_path).count() == 2


def test_read_after_replace_returns_latest_version(spark, output):
    stored_table = StoredTable(spark, output)
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(make_key_value_df(spark, a=1))
    stored_table.replace(make_key_value_df(spark, b=2))
    assert table(stored_table.read(), "key", "value") == [("b", 2)]


def test_merge_feed_resumes_after_crash_and_is_idempotent(spark, output, monkeypatch):
    monkeypatch.setattr("holdfast.jobs.deliveries._NUMBERS_AT_ONCE", 1)
    old_event = action("a", 1)
    undated_event = action("a", 2, ts=None)
    new_event = action("a", 3)
    log_df = make_log_df(spark, [old_event, old_event, undated_event])
    feed_df = make_feed_df(
        spark,
        [old_event, new_event, new_event],
        [undated_event, new_event, action("a", 4)],
    )
    with crash_after_commit("output", 1):
        merge_feed(log_df, feed_df, output)
    for _ in range(2):
        merged_rows = table(
            merge_feed(log_df, feed_df, output), "session_id", "delivery_no"
        )
        assert merged_rows == [(1, None), (1, None), (2, None), (3, 1), (4, 2)]
    with pytest.raises(ValueError, match="delivery 0 arrived after"):
        merge_feed(
            log_df, feed_df.withColumn("delivery_no", feed_df.delivery_no - 1), output
        )


def test_rows_with_extreme_timestamps_are_stored_and_deduplicated(spark, output):
    timestamps = [-(2**63), -(10**15), 1_740_000_000_000_000, 2**63 - 1]
    rows = [action("a", 1, ts=ts) for ts in timestamps]
    swapped_rows = [action("a", 1, ts=0, song="x"), action("a", 1, ts=0, artist="x")]
    merged_df = merge_feed(
        make_log_df(spark, rows[:2]),
        make_feed_df(spark, rows, rows + swapped_rows),
        output,
    )
    assert table(merged_df, "ts") == sorted(zip([*timestamps, 0, 0]))


@pytest.mark.parametrize("listed_weeks", [2, 1_000])
def test_merge_deduplicates_edge_case_rows_across_batches(
    spark, output, either_size, listed_weeks, monkeypatch
):
    monkeypatch.setattr("holdfast.stores.event_log.MAX_LISTED_WEEKS", listed_weeks)
    timestamps = [None, -(2**63), -9 * 10**15, 0, 9 * 10**15, 2**63 - 1]
    edge_cases = [
        dict.fromkeys(LOG_SCHEMA.names),
        *(action(None, None, ts=ts) for ts in timestamps),
    ]
    messy_rows = make_messy_actions(60, seed=0)
    batches = [edge_cases * 2 + messy_rows[:40], [], edge_cases + messy_rows[20:]]
    event_log = EventLog(spark, output)
    for batch_id, rows in enumerate(batches):
        event_log.merge(batch_id, make_log_df(spark, rows))
    assert_same_rows(
        event_log.read().drop("delivery_no"),
        make_log_df(spark, edge_cases + messy_rows).distinct(),
    )


def test_deduplication_keeps_distinct_rows_on_fingerprint_collision(
    spark, inbox, output, either_size
):
    rows = [action("a", 1, user_agent=agent) for agent in COLLIDING_USER_AGENTS]
    colliding_df = make_log_df(spark, rows)
    expected = sorted(zip(COLLIDING_USER_AGENTS))
    assert (
        colliding_df.select(row_fingerprint(colliding_df.columns)).distinct().count()
        == 1
    )
    assert table(
        find_anomalous_sessions(make_log_df(spark, [*rows, rows[0]])), "repeated_rows"
    ) == [(1,)]

    merged_df = merge_feed(
        make_log_df(spark, rows[:1]), make_feed_df(spark, rows), f"{output}/merged"
    )
    assert table(merged_df, "user_agent") == expected
    (inbox / "one.json").write_text("\n".join(map(json_line, rows * 2)))
    ingest = DistinctIngest(spark, f"{output}/ingested")
    ingest.start(str(inbox)).awaitTermination()
    assert table(ingest.read(), "user_agent") == expected


def test_late_events_reassign_and_relabel_stored_sessions(spark, output):
    paid_events = [
        action("a", session_id, 100 * session_id) for session_id in range(1, 6)
    ]
    free_events = [action("b", 3, 50, level="free"), action("b", 9, level="free")]
    log_df = make_log_df(spark, [*paid_events, *free_events, action("c", 20)])
    # Once b is a paid user, session 3 moves to b, putting a's first session within the churn horizon.
    feed_df = make_feed_df(spark, [cancellation("a", 5, 501)], [action("b", None)])
    with crash_after_commit("payers", 2):
        update_sessions(log_df, feed_df, output)
    assert table(
        update_sessions(log_df, feed_df, output), "session_id", "user_id", "churn"
    ) == [
        *((1, "a", 1), (2, "a", 1), (3, "b", 0), (4, "a", 1), (5, "a", 1)),
        *((9, "b", 0), (20, "c", 0)),
    ]
    changed_df = SessionStore(spark, output).sessions.read_commit(2)
    assert table(changed_df, "session_id") == [(1,), (3,), (4,), (9,)]


@pytest.mark.parametrize("horizon", [0, 3])
def test_incremental_sessions_with_late_events_match_full_rebuild(
    spark, output, horizon
):
    rng = random.Random(horizon)
    events = make_synthetic_churn_actions(range(60), seed=horizon) + make_messy_actions(
        60, horizon, sessions=30
    )
    events.sort(key=lambda row: (row["ts"] or 0) + rng.choice([0] * 20 + [5, 15]) * DAY)
    history, *deliveries = (events[i : i + 800] for i in range(0, len(events), 800))
    actual_df = update_sessions(
        make_log_df(spark, history), make_feed_df(spark, *deliveries), output, horizon
    )
    timelines = build_user_timelines(
        rollup_sessions(make_log_df(spark, events), LABEL_COUNTERS)
    )
    expected_df = with_recency(with_churn_ahead(timelines, horizon))
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_audited_ingest_resumes_and_then_loads_only_new_files(spark, inbox, output):
    line = json_line(action("a", 1, -1))
    # The truncated line is synthetic test data.
    (inbox / "one.json").write_text(f'{line}\n{line}\n \n{{"ts": \n{{}}\n')
    ingest = AuditedIngest(spark, output)
    with crash_after_commit("events", 0):
        ingest.start(str(inbox)).awaitTermination()
    (inbox / "two.json").write_text(json_line(action("a", 2)))
    for _ in range(2):
        ingest.start(str(inbox)).awaitTermination()
        count_columns = (
            "total_lines",
            "blank_lines",
            "bad_lines",
            "loaded_rows",
            "undated_rows",
        )
        assert table(ingest.report(), "file_name", *count_columns) == [
            ("one.json", 5, 1, 1, 3, 1),
            ("two.json", 1, 0, 0, 1, 0),
        ]
    days = [str(day) for day, in table(ingest.events.read(), "day")]
    assert days == ["None", "2023-12-31", "2023-12-31", "2024-01-01"]
    assert table(ingest.quarantine.read(), "file_name", "line_text") == [
        ("one.json", '{"ts": ')
    ]


def test_audited_ingest_handles_batches_missing_some_line_types(spark, output):
    # All lines, including the malformed ones, are synthetic test data.
    batches = {
        "empty": [],
        "blank": ["", "\t"],
        "bad": ["noise", "noise", None],
        None: ["{}"] * 2,
    }
    ingest = AuditedIngest(spark, output)
    for batch_id, (file_name, lines) in enumerate(batches.items()):
        rows = [(file_name, line) for line in lines]
        ingest.store(
            create_local_df(spark, rows, "file_name string, line_text string"), batch_id
        )
    count_columns = (
        "total_lines",
        "blank_lines",
        "bad_lines",
        "loaded_rows",
        "undated_rows",
    )
    assert table(ingest.report(), "file_name", *count_columns) == [
        (None, 2, 0, 0, 2, 2),
        ("bad", 3, 0, 3, 0, 0),
        ("blank", 2, 2, 0, 0, 0),
    ]
    assert table(ingest.quarantine.read(), "line_text") == [
        (None,),
        ("noise",),
        ("noise",),
    ]
    assert table(ingest.events.read(), "ts", "day") == [(None, None)] * 2


def test_ingest_deduplicates_redelivered_events_across_restart(spark, inbox, output):
    ingest = DistinctIngest(spark, output)
    # All lines, including the malformed one, are synthetic test data.
    (inbox / "one.json").write_text('{"ts":1,"page":"Home"}\n{}\nnoise\n')
    with crash_after_commit("events", 0):
        ingest.start(str(inbox)).awaitTermination()
    (inbox / "two.json").write_text(
        '{"page": "H\\u006fme", "ts": 1, "x": 0}\n{}\n{"ts":2}\n'
    )
    ingest.start(str(inbox)).awaitTermination()
    assert table(ingest.read(), "ts") == [(None,), (1,), (2,)]
    assert table(ingest.quarantine.read(), "line_text") == [("noise",)]


def test_pending_events_are_emitted_once_when_user_becomes_paid(spark, arrive, output):
    stream = EventCleaningStream(spark, output)
    history_df = make_log_df(spark, [action("old", 0)])
    free_events = [
        action(user_id, 1, level="free") for user_id in ("old", "late", "never")
    ]
    stream.start(
        arrive(*free_events), ONE_FILE_PER_BATCH, history_df
    ).awaitTermination()
    assert table(stream.read(), "user_id") == [("old",)]
    with crash_after_commit("payers", 1):
        stream.start(
            arrive(action("late", 2)), ONE_FILE_PER_BATCH, history_df
        ).awaitTermination()
    stream.start(
        arrive(action("late", 3)), ONE_FILE_PER_BATCH, history_df
    ).awaitTermination()
    stored_rows = table(stream.read(), "user_id", "session_id")
    assert stored_rows == [("late", 1), ("late", 2), ("late", 3), ("old", 1)]


def test_compaction_removes_released_events_from_pending_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_WRITES", 1)
    stream = EventCleaningStream(spark, output)
    paid_df = make_log_df(spark, [action("late", 2)])
    stream.store(
        make_log_df(
            spark, [action(user_id, 1, level="free") for user_id in ("late", "never")]
        ),
        0,
    )
    for _ in range(2):
        stream.store(paid_df, 1)
        assert table(read_table(spark, f"{output}/waiting"), "user_id") == [("never",)]
        assert table(stream.waiting.released(1), "user_id") == [("late",)]
    assert table(stream.read(), "user_id", "session_id") == [("late", 1), ("late", 2)]


def test_running_totals_preserve_state_when_committed_batch_is_replayed(
    spark, arrive, output
):
    original_conf = spark.conf.getAll
    with crash_after_commit("table", 0):
        first_run = totals.build_session_totals(
            arrive(action("b", 1, 5), action("c", 2)), output
        )
        first_run.start(ONE_FILE_PER_BATCH).awaitTermination()
    second_run = totals.build_session_totals(
        arrive(cancellation("a", 1, -(10**8))), output
    )
    second_run.start(ONE_FILE_PER_BATCH).awaitTermination()
    stored_rows = table(
        second_run.read(), "session_id", "user_id", "events", "confirmations"
    )
    assert stored_rows == [(1, "a", 2, 1), (2, "c", 1, 0)]
    assert spark.conf.getAll == original_conf


def test_label_stream_applies_late_cancellation_after_restart(spark, arrive, output):
    store = SessionStore(spark, output)
    with crash_after_commit("parts", 0):
        start_label_stream(
            arrive(action("a", 1), action("a", 3, 180)), store
        ).awaitTermination()
    start_label_stream(arrive(cancellation("a", 2, 60)), store).awaitTermination()
    stored_rows = table(store.read(), "session_id", "activity_recency", "churn")
    assert stored_rows == [(1, 0, 1), (2, 1, 1), (3, 2, 0)]


def test_stream_without_checkpoint_rejects_tables_with_existing_commits(
    spark, arrive, output
):
    StoredTable(spark, f"{output}/table").commit(0, make_key_value_df(spark, a=1))
    with pytest.raises(ValueError, match="no record of a stream's progress"):
        totals.build_session_totals(arrive(action("a", 1)), output).start()
