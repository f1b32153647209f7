"""Evaluate a baseline, compare classifiers, tune logistic regression, and test the tuned model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.jobs.outputs import publish
from holdfast.jobs.retention import write_retention_report
from holdfast.models.classifiers import (
    DEFAULT_GRID,
    LogisticSetting,
    standard_classifiers,
)
from holdfast.models.selection import (
    TuningResult,
    select_best_setting,
    feature_importance,
    grid_candidates,
    tune,
)
from holdfast.models.training import TrainingSet
from holdfast.models.validation import (
    BY_CANDIDATE,
    HELD_OUT_COLUMNS,
    Candidates,
    fit_folds,
    judge_folds,
    score_folds,
)
from holdfast.operators.evaluation import (
    confusion_matrix,
    constant_baseline,
    evaluate,
    summarize_folds,
)
from holdfast.operators.splits import DEFAULT_SPLIT, TEST
from holdfast.plans.concurrency import run_concurrently
from holdfast.plans.scratch import frees_scratch
from holdfast.plans.sizing import collect_to_local_df

logger = logging.getLogger(__name__)

SCORE_COLUMNS = ("session_id", "user_id", "churn", "side", "score", "prediction")


@dataclass(frozen=True)
class FinalModel:
    """The tuning result and the tables published with the saved model, keyed by name."""

    tuning: TuningResult
    tables: dict[str, DataFrame]


@frees_scratch
def train_final_model(
    examples: TrainingSet,
    output: str,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
    folds: int = DEFAULT_SPLIT.folds,
    benchmarks: Candidates | None = None,
) -> FinalModel:
    """Tune and refit on the full training split, then evaluate on the test split.

    Saves the model at `output/model`, and publishes `fold_metrics`, `settings`, `scores`,
    `test_metrics`, `test_confusion` and `feature_importance`.
    """
    spark = examples.frame.sparkSession
    tuning = tune(examples, grid, folds, benchmarks)
    logger.info("the best of %d settings is %s", len(grid), tuning.best)
    model = examples.train.fit(tuning.best.classifier())
    scores = model.score(examples.frame).select(
        *SCORE_COLUMNS, "activity_date", "level"
    )
    metrics = collect_to_local_df(
        evaluate(scores.where(col("side") == TEST), ["side"]), 1, "test sides"
    )
    tables = {
        "fold_metrics": tuning.fold_metrics,
        "settings": tuning.settings,
        "scores": scores.withColumns(
            {"grid_index": lit(tuning.best_index), "model_name": lit("logistic")}
        ),
        "test_metrics": metrics,
        "test_confusion": confusion_matrix(metrics, keys=()),
        "feature_importance": feature_importance(spark, model),
    }
    published, _ = run_concurrently(
        spark,
        lambda: publish(spark, output, tables),
        lambda: model.save(spark, f"{output}/model"),
    )
    return FinalModel(tuning, published)


@frees_scratch
def select_model(
    examples: TrainingSet,
    output: str,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
    folds: int = DEFAULT_SPLIT.folds,
    benchmarks: Candidates | None = None,
) -> FinalModel:
    """Run `train_final_model` and publish a `summary` comparing it to a baseline and `benchmarks`.

    The benchmarks, by default the three standard classifiers, are evaluated on the same folds for
    reference only. The final model is always the tuned logistic regression.
    """
    spark = examples.frame.sparkSession
    benchmarks = standard_classifiers() if benchmarks is None else benchmarks
    final = train_final_model(examples, output, grid, folds, benchmarks)
    cv_metrics = summarize_folds(final.tuning.fold_metrics, BY_CANDIDATE)
    test_metrics = final.tables["test_metrics"].selectExpr(
        "max(auc) auc", "max(weighted_f1) weighted_f1"
    )
    stages = [
        constant_baseline(examples.test.frame).selectExpr(
            "'baseline' stage",
            "'constant' candidate",
            "auc",
            "weighted_f1",
            "false chosen",
        ),
        cv_metrics.where(col("candidate").isin(list(benchmarks))).selectExpr(
            "'compare'", "candidate", "mean_auc", "mean_f1", "false"
        ),
        final.tables["settings"].selectExpr(
            "'tune'", "candidate", "mean_auc", "mean_f1", "best"
        ),
        test_metrics.selectExpr("'final'", "'best'", "auc", "weighted_f1", "false"),
    ]
    summary = publish(spark, output, {"summary": reduce(DataFrame.union, stages)})
    return FinalModel(final.tuning, final.tables | summary)


@frees_scratch
def write_held_out_scores(
    examples: TrainingSet,
    output: str,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
    folds: int = DEFAULT_SPLIT.folds,
) -> DataFrame:
    """Write each model's scores for held-out users to `held_out_scores`.

    The three standard classifiers score every training session out of fold, and the tuned model,
    named 'final', scores the test sessions. The table is then passed to `write_retention_report`.
    """
    benchmarks = standard_classifiers()
    grid_models = grid_candidates(grid)
    # Fit all candidates together so each fold is scaled once and identical models share a fit.
    fitted_folds = fit_folds(examples, {**benchmarks, **grid_models}, folds)
    tuning = select_best_setting(
        judge_folds([fold.only(grid_models) for fold in fitted_folds]), grid
    )
    model = examples.train.fit(tuning.best.classifier())
    test_scores = model.score(examples.test.frame).select(
        lit("final"), *HELD_OUT_COLUMNS, "score"
    )
    scores = score_folds([fold.only(benchmarks) for fold in fitted_folds]).union(
        test_scores
    )
    published = publish(scores.sparkSession, output, {"held_out_scores": scores})[
        "held_out_scores"
    ]
    write_retention_report(published, output)
    return published
