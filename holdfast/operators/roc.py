"""Exact ROC curves and derived metrics, computed for any number of groups at once.

The operators take `outcomes`: rows with a `churn` of 0 or 1, a non-null `score`, and the columns
named in `keys`. Rows are first aggregated to one per distinct score, and the cumulative sums along
each curve are distributed across as many tasks as the curve needs.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from holdfast.functions.scores import churn_score, valid_score_or_null
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.ordered import (
    NextNonNull,
    GroupOrder,
    RunningSum,
    WindowScan,
    GroupSum,
)
from holdfast.plans.scratch import materialize_unless_tiny

BY_MODEL = ("model_name",)

# Churn recall levels, in percent, that a campaign may target.
RECALL_TARGETS = (60, 70, 80, 90, 100)


def with_score(scored: DataFrame) -> DataFrame:
    """Extract `score` from the `probability` array or MLlib vector; invalid scores become null.

    Input without that column must already have a `score`, as this library's model outputs do.
    """
    if "probability" not in scored.columns:
        return scored.withColumn("score", valid_score_or_null(col("score")))
    probability = col("probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)
    return scored.withColumn("score", churn_score(probability))


def filter_valid_outcomes(scored: DataFrame) -> DataFrame:
    """Keep the rows valid for evaluation: those with a binary `churn` and a non-null `score`."""
    return scored.where(col("churn").isin(0, 1) & col("score").isNotNull())


def count_by_score(outcomes: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count the `churned` and `retained` rows for each group and distinct `score`."""
    return outcomes.groupBy(*keys, "score").agg(
        count_if(col("churn") == 1).alias("churned"),
        count_if(col("churn") == 0).alias("retained"),
    )


def out_of_fold_counts(
    score_counts: DataFrame, folds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each group and `fold` in `folds`, sum the `count_by_score` rows of all other folds."""
    fold_keys = [*keys, "fold"]
    source_counts = score_counts.withColumnRenamed("fold", "own_fold")
    return (
        skew_safe_join(source_counts, folds.select(fold_keys).distinct(), keys)
        .where(col("fold") != col("own_fold"))
        .groupBy(*fold_keys, "score")
        .agg(F.sum("churned").alias("churned"), F.sum("retained").alias("retained"))
    )


def with_roc_points(
    score_counts: DataFrame, keys: Sequence[str] = BY_MODEL, **extra_scans: WindowScan
) -> DataFrame:
    """Add ROC coordinates and any `extra_scans` along the curve to each row of `count_by_score`.

    `tp` and `fp` count the rows at or above the score, out of the group's `positives` and
    `negatives`. A point is a `candidate` threshold unless the steps before and after it are
    identical.
    """
    score_desc_order = GroupOrder(keys, ["negated_score"])
    score_counts = materialize_unless_tiny(score_counts).withColumn(
        "negated_score", -col("score")
    )
    points = score_desc_order.scan(
        score_desc_order.split(score_counts),
        tp=RunningSum("churned"),
        fp=RunningSum("retained"),
        positives=GroupSum("churned"),
        negatives=GroupSum("retained"),
        next_churned=NextNonNull("churned"),
        next_retained=NextNonNull("retained"),
        **extra_scans,
    )
    is_intermediate = expr("churned <=> next_churned AND retained <=> next_retained")
    return points.withColumn("candidate", is_highest_score() | ~is_intermediate)


def is_highest_score() -> Column:
    """Return whether a row of `with_roc_points` has the highest score in its group."""
    return expr("tp = churned AND fp = retained")


def is_roc_corner() -> Column:
    """Return whether `tp` increases at a `with_roc_points` row and the next step is not vertical.

    Other points have no more true positives than the previous one, or fewer than the next at the
    same `fp`.
    """
    return expr("churned > 0 AND NOT next_retained <=> 0")


def area_under_curve() -> Column:
    """Return the AUC as an aggregate over `with_roc_points`; it is null if a class is absent.

    Ties count as half. Pairs are summed as decimals to avoid overflow and order-dependent results.
    """
    doubled_u_statistic = expr(
        "sum(CAST(retained AS decimal(18, 0)) * (2 * tp - churned))"
    )
    num_pairs = F.sum("churned").cast("double") * F.sum("retained")
    return try_divide(doubled_u_statistic.cast("double"), 2 * num_pairs)


def roc_curve(outcomes: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return every point of each group's ROC curve, including an origin with a null threshold."""
    point = struct(col("score").alias("threshold"), "tp", "fp", "candidate")
    origin = expr(
        "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp, true AS candidate)"
    )
    output_points = when(is_highest_score(), array(origin, point)).otherwise(
        array(point)
    )
    return (
        with_roc_points(count_by_score(outcomes, keys), keys)
        .select(*keys, "positives", "negatives", inline(output_points))
        .select(
            *keys,
            "threshold",
            "tp",
            "fp",
            try_divide("tp", "positives").alias("tpr"),
            try_divide("fp", "negatives").alias("fpr"),
            "candidate",
        )
    )


def roc_auc(outcomes: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the class counts and exact ROC AUC for each group."""
    return (
        with_roc_points(count_by_score(outcomes, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("churned").alias("positives"),
            F.sum("retained").alias("negatives"),
            area_under_curve().alias("auc"),
        )
    )


def recall_thresholds(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    targets: Sequence[int] = RECALL_TARGETS,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Find each group's highest candidate `threshold` that reaches each `target_pct` recall.

    Each row also has the confusion counts at its threshold and the group's `auc`. Groups without
    churn are omitted. If `drop_intermediate` is false, every distinct score is a candidate.
    """
    points = with_roc_points(count_by_score(outcomes, keys), keys)
    if not drop_intermediate:
        points = points.withColumn("candidate", lit(True))
    return recall_thresholds_from_points(points, keys, targets)


def recall_thresholds_from_points(
    points: DataFrame, keys: Sequence[str], targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Compute `recall_thresholds` from the output of `with_roc_points`."""
    if not all(0 < target <= 100 for target in targets):
        raise ValueError(
            f"recall targets are percentages in (0, 100], got {list(targets)}"
        )

    def select_operating_point(target: int) -> Column:
        # `tp` and `fp` never decrease as the score falls, so all three aggregates pick one point.
        recall_filter = f"FILTER (WHERE candidate AND tp * 100 >= positives * {target})"
        return struct(
            lit(target).alias("target_pct"),
            expr(f"max(score) {recall_filter}").alias("threshold"),
            expr(f"min(tp) {recall_filter}").alias("tp"),
            expr(f"min(fp) {recall_filter}").alias("fp"),
        )

    group_stats = points.groupBy(*keys).agg(
        F.sum("churned").alias("all_churned"),
        F.sum("retained").alias("all_retained"),
        area_under_curve().alias("auc"),
        array(*map(select_operating_point, targets)).alias("choices"),
    )
    return (
        group_stats.where(col("all_churned") > 0)
        .select(*keys, "auc", "all_churned", "all_retained", inline("choices"))
        .withColumns({"tn": expr("all_retained - fp"), "fn": expr("all_churned - tp")})
        .select(*keys, "target_pct", "auc", "threshold", "tp", "fp", "tn", "fn")
    )
