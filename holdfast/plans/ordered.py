"""Window functions over ordered groups that may be too large for one task.

A regular window sends all rows of a group to one task, and here a group can be a shared account
with a third of all sessions, or every score of a model. `GroupOrder.split` partitions such groups
into consecutive ranges. `GroupOrder.scan` then evaluates the window within each range and merges
in one summary row per range, giving exactly the same result as a regular window::

    order = GroupOrder(keys=["user_id"], order=["start", "session_id"])
    order.scan(order.split(sessions), position=RunningSum(F.lit(1)), prev=PreviousNonNull("start"))
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.plans.sizing import is_tiny, create_local_df, max_rows_per_task

# The range index within a split group; null for groups that were not split.
RANGE_ID_COLUMN = "_range"

# Approximate cap on the range count, which bounds sample and broadcast sizes. Ranges grow to fit.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 16

_GROUP, _CUTS = "_group", "_cuts"


class WindowScan(ABC):
    """A window function over `value` that can be computed per range and then merged."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def over(self, column: str, window: WindowSpec) -> Column:
        """Return the regular window expression for `column`."""

    @abstractmethod
    def summary(self, column: str, sort_key: Column) -> Column:
        """Return the partial aggregate that summarizes a range for the rest of its group."""

    def carry(self, column: str, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a range from its group's range summaries."""
        return self.over(column, summary_window)

    def complete(self, local: Column, carried: Column) -> Column:
        """Merge the range-local result with the carried value to produce the final result."""
        return coalesce(local, carried)


class GroupSum(WindowScan):
    """The sum over the whole group."""

    def over(self, column: str, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(unbounded_window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def complete(self, local: Column, carried: Column) -> Column:
        return coalesce(carried, local)


class RunningSum(WindowScan):
    """The cumulative sum up to and including the current row."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def carry(self, column: str, summary_window: WindowSpec) -> Column:
        return F.sum(column).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def complete(self, local: Column, carried: Column) -> Column:
        return coalesce(local + carried, local, carried)


class PreviousNonNull(WindowScan):
    """The last non-null value before the current row."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return expr(f"lag({column}) IGNORE NULLS").over(window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return max_by(column, when(col(column).isNotNull(), sort_key))


class NextNonNull(WindowScan):
    """The first non-null value after the current row."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return expr(f"lead({column}) IGNORE NULLS").over(window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return min_by(column, when(col(column).isNotNull(), sort_key))


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by `keys` and sorted ascending by `order`, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, frame: DataFrame) -> DataFrame:
        """Add `RANGE_ID_COLUMN` if any group is too large for one task.

        A large `frame` is read several times, here and by `scan`, so materialize it first.
        """
        if is_tiny(frame):
            return frame
        return self.split_above(
            frame, max_rows_per_task(frame.sparkSession), frame.count()
        )

    def split_above(
        self, frame: DataFrame, max_rows: int, total_rows: int
    ) -> DataFrame:
        """Split groups larger than about `max_rows`, given that `frame` has `total_rows` rows."""
        if total_rows <= max_rows:
            return frame
        # Boundaries are estimated from a sample, so target half of `max_rows` to stay below it.
        boundaries = self._cut_points(
            frame, range_rows=max(1, max_rows // 2, total_rows // MAX_RANGES)
        )
        large_groups = boundaries.collect()
        if not large_groups:
            return frame
        boundaries = create_local_df(
            frame.sparkSession, large_groups, boundaries.schema
        )
        max_boundaries = max(len(group[_CUTS]) for group in large_groups)
        return self._locate(self._attach(frame, boundaries), max_boundaries)

    def scan(self, frame: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan. Successive scans of a DataFrame share a single shuffle."""
        inputs = frame.withColumns({name: scan.value for name, scan in scans.items()})
        if RANGE_ID_COLUMN not in frame.columns:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return inputs.withColumns(
                {name: s.over(name, window) for name, s in scans.items()}
            )

        range_window = Window.partitionBy(*self.keys, RANGE_ID_COLUMN).orderBy(
            *self.order
        )
        local = inputs.withColumns(
            {name: s.over(name, range_window) for name, s in scans.items()}
        )
        return (
            self._attach(local, self._carries(inputs, scans), RANGE_ID_COLUMN)
            .withColumns(
                {
                    name: s.complete(col(name), col(f"_{name}"))
                    for name, s in scans.items()
                }
            )
            .drop(*(f"_{name}" for name in scans))
        )

    @property
    def _place(self) -> Column:
        """The row's sort key. A single column is not wrapped in a struct, to aggregate faster."""
        return col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

    def _with_group(self, frame: DataFrame) -> DataFrame:
        """Add the group keys as a struct, which serves as a null-safe join key."""
        return frame.withColumn(_GROUP, struct(*self.keys))

    def _attach(
        self, frame: DataFrame, lookup: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Broadcast join a lookup table for the split groups, bounded in size by `MAX_RANGES`."""
        joined = self._with_group(frame).join(
            broadcast(lookup), [_GROUP, *extra_keys], "left"
        )
        return joined.drop(_GROUP)

    def _cut_points(self, frame: DataFrame, range_rows: int) -> DataFrame:
        """Return the sorted range boundaries for each group with more than two ranges."""
        # Sampling only affects the boundaries; every row is still assigned to a range.
        stride = min(SAMPLES_PER_RANGE, range_rows)
        sample = frame.where(
            xxhash64(*self.keys, *self.order) % (range_rows // stride) == 0
        )
        sort_keys = sort_array(collect_list(self._place))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index > 0) & (index % stride == 0)
        )
        per_group = (
            self._with_group(sample).groupBy(_GROUP).agg(boundaries.alias(_CUTS))
        )
        return per_group.where(size(_CUTS) > 1)

    def _locate(self, frame: DataFrame, max_boundaries: int) -> DataFrame:
        """Assign each row a range ID: the number of boundaries at or before its sort key.

        Uses a binary search with one projection per bit.
        """
        frame = frame.withColumn(RANGE_ID_COLUMN, when(col(_CUTS).isNotNull(), 0))
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_id = col(RANGE_ID_COLUMN) + (1 << bit)
            boundary_reached = get(_CUTS, candidate_id - 1) <= self._place
            frame = frame.withColumn(
                RANGE_ID_COLUMN,
                when(boundary_reached, candidate_id).otherwise(col(RANGE_ID_COLUMN)),
            )
        # `explode` blocks predicate pushdown, which would double a filter's size per search step.
        return frame.drop(_CUTS).withColumn(
            RANGE_ID_COLUMN, explode(array(RANGE_ID_COLUMN))
        )

    def _carries(self, inputs: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per range with each scan's value carried from the group's summaries."""
        summaries = (
            self._with_group(inputs.where(col(RANGE_ID_COLUMN).isNotNull()))
            .groupBy(_GROUP, RANGE_ID_COLUMN)
            .agg(
                *(
                    scan.summary(name, self._place).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        summary_window = Window.partitionBy(_GROUP).orderBy(RANGE_ID_COLUMN)
        carry_exprs = [
            scan.carry(name, summary_window).alias(f"_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(_GROUP, RANGE_ID_COLUMN, *carry_exprs)
