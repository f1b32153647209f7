"""Look up wide rows by join key, using a Bloom filter to avoid shuffling most unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# The Bloom filter uses one 64-bit word per KEYS_PER_WORD keys, capped so it can always be
# broadcast. Beyond the cap, more false positives reach the join.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 22

_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter on a materialized table's keys that filters other tables without a shuffle."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        num_words = min(1 + keys_df.count() // KEYS_PER_WORD, MAX_FILTER_WORDS)
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = expr(
            f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
        )
        bit_positions = [
            f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
        ]
        mask = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        keys_not_null = expr(" and ".join(f"{key} is not null" for key in keys))
        bitset = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = broadcast(bitset)
        self._hit = (
            (word_index == col("_word"))
            & (col("_bits").bitwiseAND(mask) == mask)
            & keys_not_null
        )

    def passing(self, frame: DataFrame) -> DataFrame:
        """Return all matching rows plus some false positives, excluding nulls in any key column."""
        return frame.join(self._words, self._hit, "left_semi")

    def failing(self, frame: DataFrame) -> DataFrame:
        """Return exactly the rows that `passing` excludes."""
        return frame.join(self._words, self._hit, "left_anti")


def bloom_filter_join(
    keys_df: DataFrame, wide_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join a narrow, materialized table to one whose rows are expensive to shuffle.

    `wide_df` is prefiltered with a Bloom filter built from `keys_df`. Both sides grow with the
    corpus, so the remaining rows use a sort-merge join regardless of size.
    """
    return keys_df.join(
        KeyBloomFilter(keys_df, keys).passing(wide_df).hint("merge"), list(keys)
    )
