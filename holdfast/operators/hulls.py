"""Upper convex hulls of ROC curves: the thresholds not dominated by a mix of two others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    collect_list,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
)

# Compute partial hulls over buckets of 2**8 true positives, then merge 2**8 hulls at each level.
_BUCKET_SHIFT_BITS = (8, 16, 24)


def upper_convex_hulls(
    points: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's `hull`: an array of `fp` and `tp` vertices, ordered from the origin.

    The origin itself is excluded. `points` should contain only curve corners, to keep buckets
    small. Merging partial hulls gives the hull of all points, so no task processes a whole curve.
    """
    vertex = struct("fp", "tp", *extra_cols)
    for bits in _BUCKET_SHIFT_BITS:
        partial_hulls = points.groupBy(*keys, shiftright("tp", bits)).agg(
            _monotone_chain_hull(vertex)
        )
        points = partial_hulls.select(*keys, inline("hull"))
    return points.groupBy(*keys).agg(_monotone_chain_hull(vertex))


def _monotone_chain_hull(vertex: Column) -> Column:
    """Build a hull with the monotone chain algorithm, dropping vertices on or below a chord."""

    def add_point(hull: Column, point: Column) -> Column:
        def is_above_chord(middle: Column, index: Column) -> Column:
            def delta(end: Column, axis: str) -> Column:
                start = coalesce(get(hull, index - 1)[axis], lit(0))
                return (end[axis] - start).cast("decimal(18, 0)")

            return delta(middle, "tp") * delta(point, "fp") > delta(
                point, "tp"
            ) * delta(middle, "fp")

        return array_append(F.filter(hull, is_above_chord), point)

    sorted_points = sort_array(collect_list(vertex))
    empty_hull = F.slice(array(get(sorted_points, 0)), 1, 0)
    return aggregate(sorted_points, empty_hull, add_point).alias("hull")
