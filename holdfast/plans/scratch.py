"""Store intermediate results in the cluster's shared checkpoint directory.

Nothing is stored on executors, so losing an executor only affects its running tasks. Each
application uses its own new subdirectory, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.filesystem import hadoop_path, unique_name
from holdfast.plans.sizing import is_tiny

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this application's scratch directory."""
    return f"{_application_scratch_dir(spark)}/{unique_name(prefix)}"


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `frame` to Parquet and read it back, enabling pruning and accurate size statistics.

    If given, the `partition_by` column moves to the end of the schema, and filters on it benefit
    from partition pruning.
    """
    return _materialize(_scoped_tables.get(), frame, partition_by)


def materialize_unless_tiny(frame: DataFrame) -> DataFrame:
    """Materialize `frame` unless it is small enough that recomputing it is cheaper."""
    return frame if is_tiny(frame) else materialize(frame)


def checkpoint_partitions(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame`, preserving its partitions and the row order within them."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(frame.sparkSession, "checkpoints"))
    checkpointed = frame.checkpoint()
    if (paths := _scoped_tables.get()) is not None:
        paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete all data materialized or checkpointed inside the block.

    Yields a function that materializes in the parent scope, for results that must outlive it.
    """
    materialize_in_parent = partial(_materialize, _scoped_tables.get())
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for table_path in paths:
            file_system, path = hadoop_path(spark, table_path)
            file_system.delete(path, True)


def frees_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Wrap `job` in a `scratch_scope`. It must return only durably stored or collected data."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with scratch_scope(SparkSession.active()):
            return job(*args, **kwargs)

    return wrapper


def _materialize(
    scope: list[str] | None, frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    if scope is not None:
        scope.append(path)
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def _scratch_root_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _application_scratch_dir(spark: SparkSession) -> str:
    app_dir = f"{_scratch_root_dir(spark)}/{_application_dir_name(spark.sparkContext.applicationId)}"
    file_system, path = hadoop_path(spark, app_dir)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return app_dir


@cache
def _application_dir_name(application_id: str) -> str:
    return unique_name(f"holdfast-{application_id}")
