"""Compare Spark results with DuckDB results computed from the same tables."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from holdfast.filesystem import unique_name


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_records(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in frame.toArrow().to_pylist()
    ]


def table(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted in ascending order."""
    return [
        tuple(row.values())
        for row in collect_records(frame.select(*columns).orderBy(*columns))
    ]


def get_physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def count_rows_read(spark: SparkSession, func: Callable[[], object]) -> int:
    """Count the rows that Spark tasks read from files while `func` runs."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, func))


def count_shuffle_rows_reread(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return shuffle records read minus shuffle records written while `func` runs."""
    return sum(
        s.shuffleReadRecords() - s.shuffleWriteRecords()
        for s in _collect_stage_metrics(spark, func)
    )


def measure_write_execution_memory(
    spark: SparkSession, func: Callable[[], object]
) -> list[int]:
    """Return the peak execution memory, in bytes, of each stage of `func` that writes files."""
    return [
        s.peakExecutionMemory()
        for s in _collect_stage_metrics(spark, func)
        if s.outputRecords()
    ]


def _collect_stage_metrics(spark: SparkSession, func: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for job_id in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job_id).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, counting duplicates but ignoring row order and rounding."""
    actual, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    """Sort by exact values first, so that rounding differences cannot reorder keyed rows."""
    exact = [
        None if isinstance(value, float | list) else value for value in row.values()
    ]
    inexact = [
        value + 0.0 if isinstance(value, float) else value for value in row.values()
    ]
    return repr(exact), repr(inexact)
