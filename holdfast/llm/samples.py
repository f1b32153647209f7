"""Bounded, deterministic sampling for fitting models and building indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64


def bounded_sample(df: DataFrame, key: str, max_rows: int, num_keys: int) -> DataFrame:
    """Return at most `max_rows` rows, selected and ordered by a hash of `key`.

    `num_keys` is the approximate number of distinct keys. The input is prefiltered to a small
    multiple of `max_rows` keys because the final stage of the sort runs in a single task.
    """
    key_hash = xxhash64(key)
    filtered_df = df.where(pmod(key_hash, max(1, num_keys // (4 * max_rows + 64))) == 0)
    return filtered_df.orderBy(key_hash, *df.columns).limit(max_rows)
