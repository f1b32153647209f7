"""Calibrate scores into churn probabilities using isotonic regression.

The optimal non-decreasing fit bins the scores along each edge of the ROC curve's convex hull and
assigns them that edge's churn rate (Fawcett and Niculescu-Mizil, "PAV and the ROC Convex Hull",
2007). This allows any number of groups to be fitted at once using the existing ROC operators.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, inline, lag, lead, lit, when

from holdfast.operators import roc
from holdfast.operators.hulls import upper_convex_hulls
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.ordered import NextNonNull
from holdfast.plans.scratch import materialize, materialize_unless_tiny


def with_calibrated_score(
    scored: DataFrame, keys: Sequence[str] = roc.BY_MODEL
) -> DataFrame:
    """Add to each row its `calibrated` score, learned from the known outcomes of other `fold`s.

    It is linear between learned scores and constant beyond them, and null for a row without a
    score or without other folds to learn from.
    """
    fold_keys, score = [*keys, "fold"], col("score")
    score_counts = materialize_unless_tiny(
        roc.count_by_score(roc.filter_valid_outcomes(scored), fold_keys)
    )
    bins = fit_isotonic_bins(
        roc.out_of_fold_counts(score_counts, scored, keys), fold_keys
    )
    lookup_score = coalesce(score, lit(0.0))
    in_bin = col("rate").isNull() | (
        (lookup_score > col("floor")) & (lookup_score <= col("ceiling"))
    )
    interp_weight = (score - col("floor")) / (col("lowest") - col("floor"))
    calibrated = (
        when(score.isNull(), None)
        .when((score >= col("lowest")) | col("rate_below").isNull(), col("rate"))
        .otherwise(
            col("rate_below") + interp_weight * (col("rate") - col("rate_below"))
        )
    )
    return (
        skew_safe_join(scored, materialize(bins), fold_keys, "left")
        .where(in_bin)
        .select(*scored.columns, calibrated.alias("calibrated"))
    )


def fit_isotonic_bins(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each score bin's churn `rate`, `lowest` score and next lower rate (`rate_below`).

    Every score falls in the (`floor`, `ceiling`] interval of exactly one bin.
    """
    points = roc.with_roc_points(score_counts, keys, next_score=NextNonNull("score"))
    corners = points.where(roc.is_roc_corner() | col("next_score").isNull())
    vertices = upper_convex_hulls(corners, keys, ["score", "next_score"]).select(
        *keys, inline("hull")
    )
    window = Window.partitionBy(*keys).orderBy(desc("score"))
    churned, retained = (
        col(name) - lag(name, 1, 0).over(window) for name in ("tp", "fp")
    )
    return vertices.withColumn("rate", churned / (churned + retained)).select(
        *keys,
        "rate",
        lead("rate").over(window).alias("rate_below"),
        col("score").alias("lowest"),
        coalesce("next_score", lit(-math.inf)).alias("floor"),
        lag("next_score", 1, math.inf).over(window).alias("ceiling"),
    )
