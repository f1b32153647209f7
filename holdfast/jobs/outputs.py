"""Write a job's result tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.concurrency import map_concurrently
from holdfast.stores.table import StoredTable


def publish(
    spark: SparkSession, output: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write a new version of each table to `output/<name>` and return the stored tables by name."""

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").replace(tables[name])

    return dict(zip(tables, map_concurrently(spark, write_table, tables), strict=True))
