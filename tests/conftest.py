import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.plans.sizing import TASK_ROWS_SETTING
from tests import builders
from tests.session_settings import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests read stage metrics. Above this limit, Spark evicts skipped stages immediately.
        .config("spark.ui.retainedStages", "100000")
        # The next three settings only reduce the overhead of running many tiny queries.
        .config("spark.broadcast.blockSize", "256k")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def messy_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the sf0.001 dataset plus many edge-case rows."""
    data_dir = tmp_path_factory.mktemp("messy")
    builders.write_messy_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    builders.write_empty_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory) -> str:
    """Return a directory of log, line and feed tables with a known churn signal and edge cases."""
    data_dir = tmp_path_factory.mktemp("planted")
    builders.write_synthetic_churn_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths by disabling auto-broadcast and splitting groups."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "8"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default settings and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
