"""Query plans minimize I/O, stay distributed and run entirely in the JVM."""

import re

import pytest
from pyspark.sql.functions import col, expr, input_file_name, when

from holdfast.functions.times import WEEK_MS
from holdfast.operators.features import new_session_features, build_session_features
from holdfast.plans.scratch import materialize
from holdfast.queries import log, scores, sessions, vectors
from holdfast.sources.json_lines import read_lines
from holdfast.stores.event_log import EventLog
from holdfast.stores.sessions import SessionStore
from holdfast.streaming.cleaning import EventCleaningStream
from holdfast.streaming.ingest import AuditedIngest, DistinctIngest
from tests.builders import action, cancellation, json_line, make_log_df
from tests.compare import (
    assert_same_rows,
    measure_write_execution_memory,
    get_physical_plan,
    count_rows_read,
    count_shuffle_rows_reread,
    table,
)
from tests.session_settings import settings


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def make_large_log_df(spark, actions: int, sessions: int, users: int):
    """Build a log of `actions` home page events, one second apart. Only even user IDs are paid."""
    numbered_df = make_log_df(spark, [action("", 0)]).selectExpr(
        "*", f"explode(sequence(1, {actions})) n"
    )
    column_exprs = {
        "session_id": f"bigint(n % {sessions})",
        "user_id": f"string(n % {users})",
        "ts": "ts + 1000 * n",
        "level": "if(n % 2 = 0, 'paid', 'free')",
    }
    return materialize(
        numbered_df.withColumns({k: expr(v) for k, v in column_exprs.items()}).drop("n")
    )


@pytest.mark.parametrize(
    "query",
    [
        log.clean_events,
        sessions.labelled_sessions,
        sessions.cv_train_sets,
        vectors.assemble_features,
        scores.best_threshold_by_offer,
        scores.held_out_threshold_value,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_global_window(spark, messy_dir, query):
    plan = get_physical_plan(query(spark, messy_dir))
    assert not re.search("Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_cohort_filter_is_pushed_down_to_scan(spark, messy_dir):
    plan = get_physical_plan(log.paid_users(spark, messy_dir))
    assert "EqualTo(level,paid)" in plan
    assert get_scanned_columns(plan) == {"user_id", "registration", "level"}


def test_status_counts_avoids_sort_and_prunes_wide_columns(spark, messy_dir):
    plan = get_physical_plan(sessions.status_counts(spark, messy_dir))
    assert "Sort" not in plan
    assert not get_scanned_columns(plan) & {
        "page",
        "song",
        "user_agent",
        "artist",
        "location",
    }


def test_feature_windows_share_one_sort(spark, messy_dir):
    plan = get_physical_plan(sessions.labelled_sessions(spark, messy_dir))
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1


def test_features_scan_log_once_without_broadcast_joins(spark, as_if_large):
    history_df = make_large_log_df(spark, actions=50_000, sessions=40, users=10)
    feed_df = make_log_df(spark, [action("2", 99, 10**6), action("2", 39, 10**6)])
    assert (
        50_000
        <= count_rows_read(spark, lambda: build_session_features(history_df).collect())
        < 52_000
    )
    results = []
    rows_read = count_rows_read(
        spark,
        lambda: results.extend(new_session_features(history_df, feed_df).collect()),
    )
    assert 50_000 <= rows_read < 52_000
    assert [(row.session_id, row.total_sessions) for row in results] == [(99, 6)]


def test_single_row_batch_reads_small_fraction_of_large_stores(spark, tmp_path):
    history_df = make_large_log_df(
        spark, actions=100_000, sessions=100_000, users=50_000
    )
    first_paid_df = make_log_df(spark, [cancellation("1", 1, 10**6)])
    store = SessionStore(spark, f"{tmp_path}/s")
    stream = EventCleaningStream(spark, f"{tmp_path}/c")
    store.apply(0, history_df)
    stream.store(history_df, 0)
    assert 0 < count_rows_read(spark, lambda: store.apply(1, first_paid_df)) < 3_000
    assert 0 < count_rows_read(spark, lambda: stream.store(first_paid_df, 1)) < 3_000
    assert table(store.sessions.read_commit(1), "session_id", "churn") == [
        (1, 1),
        (50_001, 0),
    ]
    assert stream.events.read_commit(1).count() == 3


def test_log_with_few_weeks_is_written_without_sort(spark, tmp_path):
    history_df = make_log_df(
        spark, [action("a", n, ts=n % 9 * WEEK_MS or None) for n in range(90)] * 2
    )
    event_log = EventLog(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    assert measure_write_execution_memory(
        spark, lambda: event_log.add(0, history_df)
    ) == [0]
    assert_same_rows(event_log.read().drop("delivery_no"), history_df)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert spark.conf.get(conf_key) == original_conf.get(conf_key, "0")


def test_log_with_many_weeks_is_sorted_in_small_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("holdfast.stores.event_log.SORTED_ROWS", 50)
    rows = [action("a", n, ts=min(n, 40) * WEEK_MS or None) for n in range(150)]
    history_df = make_log_df(spark, rows * 2).coalesce(1)
    event_log = EventLog(spark, str(tmp_path))
    event_log.add(0, history_df)
    assert_same_rows(event_log.read().drop("delivery_no"), history_df)
    rows_per_file_df = event_log.read().groupBy(input_file_name()).count()
    assert max(row["count"] for row in rows_per_file_df.collect()) <= 60


def test_merge_into_empty_log_reads_batch_once(spark, tmp_path, either_size):
    batch_df = make_large_log_df(spark, actions=1_000, sessions=4, users=4)
    event_log = EventLog(spark, str(tmp_path))
    assert count_rows_read(spark, lambda: event_log.merge(0, batch_df)) == 1_000
    assert_same_rows(event_log.read().drop("delivery_no"), batch_df)


def test_large_batch_merge_rereads_only_week_with_duplicates(spark, tmp_path):
    events_df = make_large_log_df(spark, actions=40_000, sessions=4, users=4)
    history_df = events_df.withColumn("ts", col("ts") + col("session_id") * WEEK_MS)
    is_duplicate = (col("session_id") == 0) & (col("ts") % 4_000_000 == 0)
    batch_df = materialize(
        history_df.withColumn("page", when(is_duplicate, "Home").otherwise("Help"))
    )
    event_log = EventLog(spark, str(tmp_path))
    event_log.add(0, history_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        rows_read = count_rows_read(spark, lambda: event_log.merge(1, batch_df))
    # Three batch scans (weeks, fingerprints, rows), one full log scan and a rescan of one week.
    assert rows_read < 3 * 40_000 + 40_000 + 10_000 + 100
    assert event_log.table.read_commit(1).count() == 40_000 - 10


def test_merge_computes_rows_once_and_writes_without_sort(spark, tmp_path):
    batch_df = make_large_log_df(spark, actions=1_000, sessions=4, users=4)
    first_log = EventLog(spark, f"{tmp_path}/one")
    second_log = EventLog(spark, f"{tmp_path}/other")
    assert count_shuffle_rows_reread(spark, lambda: first_log.merge(0, batch_df)) == 0
    assert measure_write_execution_memory(
        spark, lambda: second_log.merge(0, batch_df)
    ) == [0]


def test_merge_splits_skewed_week_and_coalesces_late_rows(spark, tmp_path):
    events_df = make_large_log_df(spark, actions=20_000, sessions=500, users=4)
    delay_ms = when(col("session_id") == 0, WEEK_MS).otherwise(0)
    event_log = EventLog(spark, str(tmp_path))
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings(spark, {f"spark.sql.adaptive.{key}": "64k" for key in size_keys}):
        event_log.merge(0, events_df.withColumn("ts", col("ts") - delay_ms))
    late_files, skewed_files = (
        list(week_dir.glob("*.parquet"))
        for week_dir in sorted(tmp_path.glob("*/*/week=*"))
    )
    assert len(late_files) == 1 and len(skewed_files) >= 4


@pytest.fixture
def mixed_lines(spark, tmp_path):
    """Return the lines of a synthetic file: 100 valid, 3 malformed and 2 blank."""
    lines = [*(json_line(action("a", n)) for n in range(100)), *["noise"] * 3, "", " "]
    (tmp_path / "one.json").write_text("\n".join(lines))
    return read_lines(spark, str(tmp_path / "one.json"))


@pytest.mark.parametrize(
    ("job", "receipted"), [(AuditedIngest, 105), (DistinctIngest, 0)]
)
def test_ingest_scans_only_relevant_lines_per_table(
    spark, tmp_path, mixed_lines, job, receipted
):
    ingest = job(spark, f"{tmp_path}/output")
    assert (
        count_rows_read(spark, lambda: ingest.store(mixed_lines, 0))
        == 105 + 100 + 3 + receipted
    )
    assert (ingest.events.read().count(), ingest.quarantine.read().count()) == (100, 3)


def test_lines_are_partitioned_by_validity_without_sort(spark, tmp_path, mixed_lines):
    ingest = DistinctIngest(spark, f"{tmp_path}/output")
    assert measure_write_execution_memory(
        spark, lambda: ingest.store(mixed_lines, 0)
    ) == [0, 0, 0]
