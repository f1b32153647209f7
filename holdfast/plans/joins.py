"""Join a large, possibly skewed table to a table that has few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import can_broadcast, create_local_df, max_rows_per_task

# Only the most frequent keys are salted; any other key has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 65_536
SAMPLES_PER_TASK = 16

_SALT, _SALTS = "_salt", "_salts"


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup` onto `df` without sending all rows of a hot key to a single task.

    A small lookup is broadcast. A larger one uses a salted shuffle join: each hot key in `df` gets
    a salt count proportional to its size, and its lookup rows are replicated for each salt.
    Hot keys are detected by sampling `df`, or `sample_from` if given, which should be cheaper to
    read and have at least as many rows per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    keys = list(keys)
    if not can_broadcast(lookup):
        lookup = materialize(lookup)
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    hot_keys = broadcast(
        _find_hot_keys(df if sample_from is None else sample_from, keys)
    )
    num_salts = coalesce(_SALTS, lit(1))
    # Salt by input partition ID: unlike a row hash, this also distributes exact duplicates.
    salted = df.join(hot_keys, keys, "left").withColumn(
        _SALT, spark_partition_id() % num_salts
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(_SALTS)
        .join(replicated.drop(_SALTS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the join keys estimated to need more than one task, with a salt count for each."""
    spark = df.sparkSession
    max_rows = max_rows_per_task(spark)
    fraction = min(1.0, SAMPLES_PER_TASK / max_rows)
    tasks_needed = ceil(count("*") / (fraction * max_rows))
    hot_keys = (
        df.select(keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(keys)
        .agg(least(tasks_needed, lit(MAX_SALTS)).cast("int").alias(_SALTS))
        .where(col(_SALTS) > 1)
        .orderBy(desc(_SALTS))
        .limit(MAX_HOT_KEYS)
    )
    # Collect to the driver so that both sides of the join use the same sample.
    return create_local_df(spark, hot_keys.collect(), hot_keys.schema)
