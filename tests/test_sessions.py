"""Tests for cleaning, features, labels and splits on logs small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from holdfast.operators import cleaning, features, labels, splits
from holdfast.operators.counters import (
    LABEL_COUNTERS,
    PIVOT_LIMIT_SETTING,
    Counters,
    page_column_name,
)
from holdfast.operators.sessions import (
    BY_USER_AND_SESSION,
    rollup_with_discovered_counters,
    rollup_sessions,
)
from holdfast.operators.timelines import build_user_timelines
from holdfast.queries.sessions import session_features, session_features_discovered
from holdfast.sources.tables import activity_log
from tests.builders import DAY, BASE_TIMESTAMP_MS, action, cancellation, make_log_df
from tests.compare import assert_same_rows, collect_records, table
from tests.session_settings import settings


def make_play_action(user_id, session_id, offset_seconds, length, **fields):
    return action(
        user_id,
        session_id,
        offset_seconds,
        page="NextSong",
        song="x",
        length=length,
        **fields,
    )


SMALL_LOG = [
    make_play_action("a", 1, 0, 100.0, level="free"),
    action(
        "a", 1, 100, item_in_session=1, page="Submit Upgrade", status=307, level="free"
    ),
    make_play_action("a", 1, 110, 200.0, item_in_session=2),
    make_play_action("a", 2, 3_600, 100.0),
    action("a", 3, 10_800, page="Error", status=404),
    make_play_action("a", 4, 86_400, 100.0),
    action("a", 5, 172_800, page="Cancel", status=307),
    cancellation("a", 5, 172_801, item_in_session=1),
    action("b", 6, registration=BASE_TIMESTAMP_MS - DAY),
    make_play_action("c", 7, 0, 50.0, registration=BASE_TIMESTAMP_MS - 5 * DAY),
    make_play_action(
        "c", 8, 3_600, 150.0, level="free", registration=BASE_TIMESTAMP_MS - 5 * DAY
    ),
    action("d", 9, level="free"),
    action("e", 10, registration=None),
    action(None, 11),
]


def test_features_and_labels_match_expected_values(spark):
    labelled_df = labels.build_labelled_sessions(make_log_df(spark, SMALL_LOG))
    metric_columns = (
        "length",
        "number_of_songs",
        "deviation_from_avg_length",
        "normalized_length",
    )
    columns = (
        "session_id",
        "level",
        *metric_columns,
        "tenure",
        "activity_recency",
        "churn",
    )
    assert table(labelled_df, *columns) == [
        (1, "free", 300, 2, 200, 3, 10, 0, 0),
        (2, "paid", 100, 1, 0, 1, 10, 60, 1),
        (3, "paid", 0, 0, -100, 0, 10, 120, 1),
        (4, "paid", 100, 1, 0, 1, 11, 1_260, 1),
        (5, "paid", 0, 0, -100, 0, 12, 1_440, 1),
        (6, "paid", 0, 0, 0, 0, 1, 0, 0),
        (7, "paid", 50, 1, -50, 0.5, 5, 0, 0),
        (8, "free", 150, 1, 50, 1.5, 5, 60, 0),
    ]
    user_columns = (
        "user_id",
        "total_sessions",
        "avg_session_interval",
        "stddev_session_interval",
    )
    assert table(labelled_df.select(*user_columns).distinct(), *user_columns) == [
        ("a", 5, 720, pytest.approx(731.573646)),
        ("b", 1, 420, 0),
        ("c", 2, 60, 0),
    ]


def test_clean_events_is_idempotent(spark, messy_dir):
    cleaned_df = cleaning.clean_events(activity_log(spark, messy_dir))
    assert_same_rows(cleaning.clean_events(cleaned_df), cleaned_df)


def test_shared_session_is_assigned_to_first_paid_user(spark):
    log_df = make_log_df(
        spark,
        [action("free", 1, 0, level="free"), action("z", 1, 1), action("a", 1, 2)],
    )
    assert table(rollup_sessions(log_df), "user_id", "ts") == [
        ("z", BASE_TIMESTAMP_MS + 1_000)
    ]
    assert table(rollup_sessions(log_df, keys=BY_USER_AND_SESSION), "user_id") == [
        ("a",),
        ("z",),
    ]


def test_rollup_selects_first_event_with_extreme_sort_keys(spark):
    sort_keys = [
        (-(2**63), 2**63 - 1),
        (-1, None),
        (-1, -(2**63)),
        (-1, -1),
        (2**42 - 1, 2**20 - 1),
        (2**42 - 1, 2**20),
        (2**42, 0),
        (2**63 - 1, None),
    ]
    # Session n contains sort_keys[n:], and user IDs decrease as the sort keys increase.
    events = [
        action(str(9 - i), session_id, ts=ts, item_in_session=item)
        for i, (ts, item) in enumerate(sort_keys)
        for session_id in range(i + 1)
    ]
    first_events = table(
        rollup_sessions(make_log_df(spark, events)), "session_id", "user_id", "ts"
    )
    assert first_events == [(i, str(9 - i), ts) for i, (ts, _) in enumerate(sort_keys)]


def test_tenure_uses_calendar_days_and_single_session_has_zero_intervals(spark):
    log_df = make_log_df(
        spark, [action("a", 1, 1, registration=BASE_TIMESTAMP_MS - 1_000)]
    )
    columns = (
        "tenure",
        "avg_session_interval",
        "stddev_session_interval",
        "normalized_length",
    )
    assert table(features.build_session_features(log_df), *columns) == [(1, 0, 0, 0)]


def test_constant_session_intervals_have_zero_stddev(spark):
    periodic_events = [
        action("a", session_id, session_id * 98_765_431) for session_id in range(40)
    ]
    log_df = make_log_df(spark, [*periodic_events, action("a", 99, 0.5)])
    stats_df = features.interval_stats(build_user_timelines(rollup_sessions(log_df)))
    assert table(stats_df, "gaps", "stddev_session_interval") == [(39, 0.0)]


@pytest.mark.parametrize(
    "label, horizon, marked",
    [
        (labels.with_churn_ahead, 3, [1, 2, 3, 4, 7, 8, 9, 10]),
        (labels.with_churn_ahead, 0, [4, 10]),
        (labels.with_churn_trailing, 3, [4, 5, 6, 7]),
    ],
)
def test_churn_labels_cover_sessions_within_horizon(spark, label, horizon, marked):
    events = [action("a", session_id, session_id) for session_id in range(13)]
    cancellations = [
        cancellation("a", session_id, session_id) for session_id in (4, 10, 10)
    ]
    sessions_df = rollup_sessions(
        make_log_df(spark, events + cancellations), LABEL_COUNTERS
    )
    labelled_rows = table(
        label(build_user_timelines(sessions_df), horizon), "session_id", "churn"
    )
    assert labelled_rows == [
        (session_id, int(session_id in marked)) for session_id in range(13)
    ]


def test_discovered_columns_count_all_events_and_match_declared_columns(
    spark, messy_dir
):
    declared_df = session_features(spark, messy_dir)
    discovered_rows = collect_records(session_features_discovered(spark, messy_dir))
    assert_same_rows(
        [{name: row[name] for name in declared_df.columns} for row in discovered_rows],
        declared_df,
    )

    def sum_by_prefix(prefix: str) -> int:
        return sum(
            n
            for row in discovered_rows
            for name, n in row.items()
            if name.startswith(prefix)
        )

    cleaned_df = cleaning.clean_events(activity_log(spark, messy_dir))
    events_df = cleaned_df.dropna(subset=["session_id", "ts"])
    assert sum_by_prefix("status_") == events_df.count()
    assert (
        sum_by_prefix("page_")
        == events_df.where(~col("page").eqNullSafe("Cancel")).count()
    )
    assert (
        sum_by_prefix(page_column_name("Home "))
        == events_df.where("page = 'Home '").count()
        > 0
    )


def test_counter_discovery_ignores_free_users_and_enforces_pivot_limit(spark):
    log_df = make_log_df(
        spark, [action("a", 1), action("b", 2, page="Register", level="free")]
    )
    assert rollup_with_discovered_counters(log_df)[1].columns == [
        "page_home",
        "status_200",
    ]
    with settings(spark, {PIVOT_LIMIT_SETTING: "1"}):
        with pytest.raises(ValueError, match=PIVOT_LIMIT_SETTING):
            Counters.discover(log_df)


def test_split_sizes_are_exact_and_do_not_depend_on_partitioning(spark):
    users_df = spark.range(130).selectExpr(
        "string(id) AS user_id", "int(id < 30) AS churned"
    )
    config = splits.SplitConfig(train_fraction=0.57, folds=4)
    split_df = splits.split_users(users_df, config)
    assert table(
        split_df.groupBy("churned", "fold").count(), "churned", "fold", "count"
    ) == [
        *((0, None, 43), (0, 0, 15), (0, 1, 14), (0, 2, 14), (0, 3, 14)),
        *((1, None, 13), (1, 0, 5), (1, 1, 4), (1, 2, 4), (1, 3, 4)),
    ]
    assert_same_rows(splits.split_users(users_df.repartition(7), config), split_df)
    reseeded_df = splits.split_users(users_df, splits.SplitConfig(0.57, 4, seed=1))
    assert table(reseeded_df, "user_id", "side") != table(split_df, "user_id", "side")


@pytest.mark.parametrize("wrong", [{"train_fraction": 80}, {"folds": 1}])
def test_split_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        splits.SplitConfig(**wrong)
