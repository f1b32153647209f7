"""Model evaluation metrics at a fixed threshold and across folds.

The operators take the same `outcomes` as those in `holdfast.operators.roc`, and count sessions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    to_date,
    when,
)

from holdfast.functions import rates
from holdfast.functions.scores import DEFAULT_CUTOFF
from holdfast.functions.times import week_start
from holdfast.operators.roc import (
    BY_MODEL,
    area_under_curve,
    with_roc_points,
    count_by_score,
)
from holdfast.plans.scratch import materialize
from holdfast.schema import MISSING

# Round means over folds so that floating-point summation order cannot break ties between models.
MEAN_ROUNDING_DIGITS = 13


def confusion_count_exprs(
    predicted_churn: Column, churned: Column, retained: Column
) -> list[Column]:
    """Build the `tp`, `fp`, `tn` and `fn` aggregates from per-row counts of each class."""
    cells = {
        "tp": when(predicted_churn, churned),
        "fp": when(predicted_churn, retained),
        "tn": when(~predicted_churn, retained),
        "fn": when(~predicted_churn, churned),
    }
    return [coalesce(F.sum(count), lit(0)).alias(name) for name, count in cells.items()]


def confusion_counts(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute confusion counts per group, predicting churn above `threshold`. Works on streams."""
    churn = col("churn")
    return outcomes.groupBy(*keys).agg(
        *confusion_count_exprs(col("score") > threshold, churn, 1 - churn)
    )


def evaluate(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute confusion counts, weighted metrics and the exact `auc` per group in one pass."""
    count_exprs = confusion_count_exprs(
        col("score") > threshold, col("churned"), col("retained")
    )
    points = with_roc_points(count_by_score(outcomes, keys), keys)
    return with_weighted_metrics(
        points.groupBy(*keys).agg(*count_exprs, area_under_curve().alias("auc"))
    )


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add `sessions` and support-weighted precision, recall and F1 to confusion counts."""
    weighted = rates.weighted_metrics()
    return counts.withColumns(
        {
            "sessions": weighted.support,
            "weighted_precision": weighted.precision,
            "weighted_recall": weighted.recall,
            "weighted_f1": weighted.f1,
        }
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Reshape confusion counts into a matrix with one row per actual class."""
    rows = expr("stack(2, 0, tn, fp, 1, fn, tp) AS (churn, predicted_0, predicted_1)")
    return counts.select(*keys, rows)


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five metric rows per group: both classes, accuracy, and macro and weighted means."""
    entries = {
        "0": rates.retained_metrics(),
        "1": rates.churn_metrics(),
        "accuracy": rates.micro_metrics(),
        "macro avg": rates.macro_metrics(),
        "weighted avg": rates.weighted_metrics(),
    }
    rows = [
        struct(
            lit(entry).alias("entry"),
            metrics.precision.alias("precision_score"),
            metrics.recall.alias("recall_score"),
            metrics.f1.alias("f1_score"),
            metrics.support.alias("support"),
        )
        for entry, metrics in entries.items()
    ]
    return counts.select(*keys, inline(array(*rows)))


def constant_baseline(labelled: DataFrame) -> DataFrame:
    """Return one row of `evaluate` metrics for a baseline that scores every session 0."""
    counts = confusion_counts(labelled.withColumn("score", lit(0.0)), keys=())
    has_both_classes = (col("fn") > 0) & (col("tn") > 0)
    return with_weighted_metrics(counts).withColumn("auc", when(has_both_classes, 0.5))


def segment_metrics(outcomes: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute confusion counts and AUC by `activity_date` week and `level`."""
    segment_keys = [*keys, "week_start", "level"]
    segmented = outcomes.withColumn("week_start", week_start(to_date("activity_date")))
    metrics = evaluate(segmented.fillna({"level": MISSING}), segment_keys)
    return metrics.select(*segment_keys, *rates.CONFUSION_COLUMNS, "auc")


def summarize_folds(
    fold_metrics: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute each group's unweighted mean and population stddev of AUC and F1, ignoring nulls."""
    return fold_metrics.groupBy(*keys).agg(
        F.count("*").alias("folds"),
        F.round(avg("auc"), MEAN_ROUNDING_DIGITS).alias("mean_auc"),
        stddev_pop("auc").alias("sd_auc"),
        F.round(avg("weighted_f1"), MEAN_ROUNDING_DIGITS).alias("mean_f1"),
        stddev_pop("weighted_f1").alias("sd_f1"),
    )


def select_best_by_auc(summary: DataFrame, name_col: str) -> DataFrame:
    """Select the `summarize_folds` row with the highest mean AUC, then the lowest `name_col`."""
    return summary.orderBy(desc_nulls_last("mean_auc"), name_col).limit(1)


def rank_models(outcomes: DataFrame) -> DataFrame:
    """Summarize each model over its `fold`s and mark the `best`."""
    summary = materialize(summarize_folds(evaluate(outcomes, [*BY_MODEL, "fold"])))
    best_model_name = (
        select_best_by_auc(summary, "model_name").select("model_name").scalar()
    )
    return summary.withColumn("best", col("model_name") == best_model_name)
