"""Date arithmetic on epoch milliseconds, in UTC regardless of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    timestamp_seconds,
    weekday,
    when,
)

SECOND_MS = 1_000
DAY_MS = 86_400 * SECOND_MS
WEEK_MS = 7 * DAY_MS

# Spark stores timestamps as 64-bit microseconds.
_MAX_TIMESTAMP_MS = (2**63 // 1_000_000) * SECOND_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`. The result is exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_seconds(millis: Column) -> Column:
    return floor_div(millis, SECOND_MS)


def whole_second_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp floored to the second; null if out of range."""
    return timestamp_seconds(epoch_seconds(_valid_millis_or_null(millis)))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null if outside Spark's timestamp range."""
    return date_from_unix_date(
        floor_div(_valid_millis_or_null(millis), DAY_MS).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return date_sub(date, weekday(date))


def _valid_millis_or_null(millis: Column) -> Column:
    return when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), millis)
