"""Compute connected components without collecting the graph to the driver.

Large-star and small-star steps alternate until every component is one star, as in Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and even a long
chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, label each `node` with the smallest node in its `component`.

    Isolated nodes and the smallest node of each component are omitted.
    """
    edges = materialize(_orient_edges(pairs, "left", "right"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _orient_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient edges from `high` to `low`, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return pairs.where(col(src) != col(dst)).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest`, the minimum of `endpoint` and its neighbours. High-degree nodes are salted."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_safe_join(edges, min_neighbours, [endpoint], "left")
    return joined.withColumn("lowest", coalesce("lowest", endpoint))


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "low").select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    endpoints = _with_min_neighbour(edges, "high").withColumn(
        "end", explode(array("high", "low"))
    )
    return _orient_edges(endpoints, "end", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return not degrees.where((col("is_high") == 1) & (col("n") > 1)).count()
