"""Tune logistic regression hyperparameters by cross-validation and report feature importance."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.models.classifiers import DEFAULT_GRID, LogisticSetting
from holdfast.models.training import SessionModel, TrainingSet
from holdfast.models.validation import BY_CANDIDATE, Candidates, cross_validate
from holdfast.operators.evaluation import select_best_by_auc, summarize_folds
from holdfast.operators.splits import DEFAULT_SPLIT
from holdfast.plans.sizing import create_local_df

_SETTINGS_SCHEMA = "candidate string, grid_index int, reg_param double, elastic_net double, max_iter int"


@dataclass(frozen=True)
class TuningResult:
    """Grid search results returned by `tune`."""

    fold_metrics: DataFrame
    """The output of `cross_validate`, with the settings named 'grid_0', 'grid_1' and so on."""
    settings: DataFrame
    """One row per setting, with its `mean_auc`, `mean_f1` and a `best` flag."""
    best_index: int
    best: LogisticSetting


def tune(
    examples: TrainingSet,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
    num_folds: int = DEFAULT_SPLIT.folds,
    baselines: Candidates | None = None,
) -> TuningResult:
    """Cross-validate each setting and select the highest mean AUC, breaking ties by grid order.

    `baselines` are evaluated in the same run and on the same folds, but are never selected.
    """
    candidates = {**(baselines or {}), **grid_candidates(grid)}
    return select_best_setting(cross_validate(examples, candidates, num_folds), grid)


def grid_candidates(grid: Sequence[LogisticSetting]) -> Candidates:
    """Create a classifier for each setting, named 'grid_0', 'grid_1' and so on."""
    if not grid:
        raise ValueError("the grid has no settings")
    return {f"grid_{index}": setting.classifier() for index, setting in enumerate(grid)}


def select_best_setting(
    fold_metrics: DataFrame, grid: Sequence[LogisticSetting]
) -> TuningResult:
    """Select the best setting from already cross-validated `grid_candidates`. See `tune`."""
    names = list(grid_candidates(grid))
    rows = [
        (names[index], index, *astuple(setting)) for index, setting in enumerate(grid)
    ]
    settings = create_local_df(fold_metrics.sparkSession, rows, _SETTINGS_SCHEMA).join(
        summarize_folds(fold_metrics, BY_CANDIDATE), "candidate"
    )
    best_index = select_best_by_auc(settings, "grid_index").first().grid_index
    flagged_settings = settings.withColumn("best", col("grid_index") == best_index)
    return TuningResult(fold_metrics, flagged_settings, best_index, grid[best_index])


def feature_importance(spark: SparkSession, model: SessionModel) -> DataFrame:
    """Rank a logistic model's standardized features by absolute coefficient value."""
    weights = zip(
        model.layout.names, model.classifier.coefficients.toArray(), strict=True
    )
    ranked = sorted(weights, key=lambda pair: (-abs(pair[1]), pair[0]))
    rows = [(name, weight, rank) for rank, (name, weight) in enumerate(ranked, start=1)]
    importance = create_local_df(
        spark, rows, "feature string, coefficient double, importance_rank int"
    )
    return importance.withColumn("intercept", lit(model.classifier.intercept))
