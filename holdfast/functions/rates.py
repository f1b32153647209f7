"""Classification metrics from the confusion count columns `tp`, `fp`, `tn` and `fn`."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


class ClassificationMetrics(NamedTuple):
    """Precision, recall, F1 and support (the row count by true label)."""

    precision: Column
    recall: Column
    f1: Column
    support: Column


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def churn_metrics() -> ClassificationMetrics:
    """Return metrics for the churn class (label 1)."""
    return _class_metrics(right=col("tp"), wrongly_in=col("fp"), wrongly_out=col("fn"))


def retained_metrics() -> ClassificationMetrics:
    """Return metrics for the retained class (label 0)."""
    return _class_metrics(right=col("tn"), wrongly_in=col("fn"), wrongly_out=col("fp"))


def macro_metrics() -> ClassificationMetrics:
    """Return the unweighted averages of the per-class metrics."""
    return _average_metrics(lit(1), lit(1))


def weighted_metrics() -> ClassificationMetrics:
    """Return the support-weighted averages of the per-class metrics."""
    return _average_metrics(col("tn") + col("fp"), col("tp") + col("fn"))


def micro_metrics() -> ClassificationMetrics:
    """Return micro-averaged metrics, where precision, recall and F1 all equal accuracy."""
    accuracy = ratio_or_zero(col("tp") + col("tn"), total_support())
    return ClassificationMetrics(accuracy, accuracy, accuracy, total_support())


def total_support() -> Column:
    return expr(" + ".join(CONFUSION_COLUMNS))


def _class_metrics(
    right: Column, wrongly_in: Column, wrongly_out: Column
) -> ClassificationMetrics:
    predicted = right + wrongly_in
    actual = right + wrongly_out
    return ClassificationMetrics(
        precision=ratio_or_zero(right, predicted),
        recall=ratio_or_zero(right, actual),
        f1=ratio_or_zero(2 * right, predicted + actual),
        support=actual,
    )


def _average_metrics(
    retained_weight: Column, churn_weight: Column
) -> ClassificationMetrics:
    retained = retained_metrics()
    churn = churn_metrics()

    def weighted_mean(retained_metric: Column, churn_metric: Column) -> Column:
        weighted_sum = retained_metric * retained_weight + churn_metric * churn_weight
        return try_divide(weighted_sum, retained_weight + churn_weight)

    return ClassificationMetrics(
        precision=weighted_mean(retained.precision, churn.precision),
        recall=weighted_mean(retained.recall, churn.recall),
        f1=weighted_mean(retained.f1, churn.f1),
        support=total_support(),
    )
