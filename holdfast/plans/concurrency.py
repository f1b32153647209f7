"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.holdfast.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the configured job concurrency, used unless the caller overrides it."""
    return int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Fitting a model runs many short jobs in sequence, each waiting for its slowest task; running
    several fits concurrently keeps the executors busy. The threads inherit the caller's job group
    and tags, so cancelling the caller's jobs cancels theirs too.
    """
    pool = ThreadPoolExecutor(max_workers or concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
