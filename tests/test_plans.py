"""Test that the skew-handling utilities return exact results and distribute hot keys."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from holdfast.plans import ordered, scratch
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.ordered import (
    RANGE_ID_COLUMN,
    NextNonNull,
    GroupOrder,
    PreviousNonNull,
    RunningSum,
    GroupSum,
)
from holdfast.plans.sizing import can_broadcast, collect_bounded, create_local_df
from tests.compare import assert_same_rows, get_physical_plan, collect_records
from tests.session_settings import settings

BY_TIME = GroupOrder(keys=["key"], order=["time", "id"])


def make_skewed_rows(num_rows: int = 600) -> list[tuple]:
    """Generate rows where about half share a key, half share a time, and most values are null."""
    choice = random.Random(0).choice
    keys = [None, *(f"k{i}" for i in range(40)), *["hot"] * 40]
    times = [*range(99), *[5] * 99]
    return [
        (choice(keys), choice(times), i, choice([None] * 9 + [i]))
        for i in range(num_rows)
    ]


def make_skewed_df(spark, rows):
    return create_local_df(
        spark, rows, "key string, time bigint, id bigint, value bigint"
    )


def test_split_scans_match_brute_force(spark, as_if_large):
    rows = make_skewed_rows()
    scanned_df = BY_TIME.scan(
        BY_TIME.split(make_skewed_df(spark, rows)),
        total=GroupSum("value"),
        so_far=RunningSum("value"),
        before=PreviousNonNull("value"),
        after=NextNonNull("value"),
    )
    expected = []
    for key, time, row_id, value in rows:
        group = sorted(row[1:] for row in rows if row[0] == key and row[3] is not None)
        preceding = [v for *sort_key, v in group if sort_key < [time, row_id]]
        following = [v for *sort_key, v in group if sort_key > [time, row_id]]
        running_values = preceding + [value] * (value is not None)
        expected.append(
            {
                "id": row_id,
                "total": sum(running_values + following) if group else None,
                "so_far": sum(running_values) if running_values else None,
                "before": preceding[-1] if preceding else None,
                "after": following[0] if following else None,
            }
        )
    assert_same_rows(scanned_df.select(*expected[0]), expected)


def test_hot_key_is_split_despite_ties_in_first_sort_column(spark, as_if_large):
    range_counts_df = (
        BY_TIME.split(make_skewed_df(spark, make_skewed_rows()))
        .groupBy("key", RANGE_ID_COLUMN)
        .count()
    )
    assert max(row["count"] for row in collect_records(range_counts_df)) <= 8


def test_range_size_grows_to_limit_range_count(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_RANGES", 20)
    hot_key_df = spark.range(40_000).selectExpr("'hot' AS key", "id % 3 AS time", "id")
    sizes = [
        row["count"]
        for row in collect_records(
            BY_TIME.split(hot_key_df).groupBy(RANGE_ID_COLUMN).count()
        )
    ]
    assert 10 <= len(sizes) <= 30
    assert max(sizes) < 3 * 2_000


def test_scan_is_exact_with_tens_of_thousands_of_ranges(spark, as_if_large):
    hot_key_df = spark.range(150_000).selectExpr("'hot' AS key", "0 AS time", "id")
    numbered_df = BY_TIME.scan(BY_TIME.split(hot_key_df), position=RunningSum(lit(1)))
    result = numbered_df.selectExpr(
        "count_if(position = id + 1)", f"max({RANGE_ID_COLUMN})"
    ).first()
    assert tuple(result) == (150_000, 37_499)


def test_groups_that_fit_in_one_task_are_not_split(spark, as_if_large):
    uniform_df = spark.range(200).selectExpr(
        "string(id % 100) AS key", "id AS time", "id"
    )
    assert RANGE_ID_COLUMN not in BY_TIME.split(uniform_df).columns


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, make_skewed_rows())
    lookup_rows = [
        ("hot", "x"),
        ("hot", "y"),
        ("k1", "z"),
        ("absent", "w"),
        (None, "v"),
    ]
    lookup_df = create_local_df(spark, lookup_rows, "key string, label string")
    assert_same_rows(
        skew_safe_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = scratch.materialize(
        spark.range(0, 3_200, 1, 32).selectExpr("'hot' AS key")
    )
    lookup_df = create_local_df(spark, [("hot",)], "key string")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(duplicates_df, lookup_df, ["key"])
        partition_counts = collect_records(
            joined_df.groupBy(spark_partition_id()).count()
        )
    assert sum(row["count"] for row in partition_counts) == 3_200
    assert max(row["count"] for row in partition_counts) < 3_200


def test_salts_and_ranges_are_deterministic_after_shuffle_output_loss(
    spark, as_if_large
):
    skewed_df = make_skewed_df(spark, make_skewed_rows())
    numbered_df = BY_TIME.scan(BY_TIME.split(skewed_df), position=RunningSum(lit(1)))
    joined_df = skew_safe_join(numbered_df, skewed_df.groupBy("key").count(), ["key"])
    expected = [row.asDict() for row in joined_df.collect()]
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows([row.asDict() for row in joined_df.collect()], expected)


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    source_df = scratch.materialize(
        spark.range(200_000).selectExpr("id % 5 AS key", "hash(id) AS id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        small_df = source_df.select("key").distinct()
        large_df = source_df.select("id").distinct()
        assert not can_broadcast(small_df)
        assert "SortMergeJoin" not in get_physical_plan(
            skew_safe_join(source_df, small_df, ["key"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            skew_safe_join(source_df, large_df, ["id"])
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    def write_scratch_file(_=None) -> Path:
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *map_concurrently(spark, write_scratch_file, [0]),
        ]
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(fake_spark, "table")


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: n * n, range(30)) == [
        n * n for n in range(30)
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
