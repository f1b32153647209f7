"""Queries that train, compare, tune and inspect churn models."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.rates import CONFUSION_COLUMNS
from holdfast.jobs import scoring
from holdfast.jobs.campaign import run_campaign_study
from holdfast.jobs.model_selection import (
    SCORE_COLUMNS,
    select_model,
    train_final_model,
    write_held_out_scores,
)
from holdfast.jobs.refresh import refresh_model
from holdfast.models import classifiers, diagnostics, selection, validation
from holdfast.models.backtest import backtest
from holdfast.models.examples import build_examples
from holdfast.models.training import UNSCALED_COLUMN, TrainingSet
from holdfast.plans.scratch import frees_scratch, new_scratch_path
from holdfast.sources.tables import activity_feed, activity_lines, activity_log
from holdfast.streaming.replay import restore_archived_files


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with a logistic regression fitted on the training users."""
    return _fit_and_score(
        _load_training_set(spark, data_dir), classifiers.logistic_regression()
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with a random forest fitted on the training users."""
    return _fit_and_score(
        _load_training_set(spark, data_dir), classifiers.random_forest()
    )


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with gradient-boosted trees fitted on the training users."""
    return _fit_and_score(
        _load_training_set(spark, data_dir), classifiers.boosted_trees()
    )


@frees_scratch
def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic regression and return per-fold and mean metrics."""
    candidates = {"logistic": classifiers.logistic_regression()}
    fold_metrics = validation.cross_validate(
        _load_training_set(spark, data_dir), candidates
    )
    return validation.with_cv_summary(fold_metrics).select(
        "fold",
        "fit_sessions",
        *CONFUSION_COLUMNS,
        "auc",
        "weighted_f1",
        "mean_auc",
        "mean_f1"
    )


@frees_scratch
def cross_validate_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a custom pipeline with custom metrics on the standard folds.

    This example evaluates a ridge model on min-max scaled features by area under the PR curve
    and log loss. `validation.cross_validate_estimator` accepts any pipeline and evaluators.
    """
    ridge = LogisticRegression(regParam=0.001, standardization=False)
    pipeline = Pipeline(
        stages=[MinMaxScaler(inputCol=UNSCALED_COLUMN, outputCol="features"), ridge]
    )
    evaluators = {
        "area_under_pr": BinaryClassificationEvaluator(metricName="areaUnderPR"),
        "log_loss": MulticlassClassificationEvaluator(metricName="logLoss"),
    }
    examples = _load_training_set(spark, data_dir)
    return validation.cross_validate_estimator(examples.frame, pipeline, evaluators)


@frees_scratch
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and gradient-boosted trees on the same folds."""
    examples = _load_training_set(spark, data_dir)
    fold_metrics = validation.cross_validate(
        examples, classifiers.standard_classifiers()
    )
    metric_columns = ("auc", "weighted_f1", "mean_auc", "sd_auc", "mean_f1", "sd_f1")
    return validation.with_cv_summary(fold_metrics).selectExpr(
        "candidate model_name", "fold", *metric_columns
    )


@frees_scratch
def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 18 logistic regression hyperparameter combinations and flag the best."""
    return selection.tune(_load_training_set(spark, data_dir)).settings.select(
        "grid_index",
        "reg_param",
        "elastic_net",
        "max_iter",
        "mean_auc",
        "mean_f1",
        "best",
    )


@frees_scratch
def final_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all training sessions with the best hyperparameters and score every session."""
    result = train_final_model(
        _load_training_set(spark, data_dir), new_scratch_path(spark, "final-model")
    )
    return result.tables["scores"].select(*SCORE_COLUMNS, "grid_index")


@frees_scratch
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the final model's coefficients by magnitude."""
    examples = _load_training_set(spark, data_dir)
    model = examples.train.fit(selection.tune(examples).best.classifier())
    return selection.feature_importance(spark, model)


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each session's score in the final model."""
    examples = _load_training_set(spark, data_dir)
    model = examples.train.fit(selection.tune(examples).best.classifier())
    return diagnostics.explain_scores(model, examples.frame)


@frees_scratch
def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all sessions and report which coefficients stay nonzero as regularization increases."""
    examples = build_examples(activity_log(spark, data_dir), split=None)
    return diagnostics.regularization_path(TrainingSet.of(examples))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test metrics after each boosting round."""
    examples = _load_training_set(spark, data_dir)
    return diagnostics.boosting_curve(
        examples.train.fit(classifiers.boosted_trees()), examples
    )


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics with and without features that leak the label or future sessions."""
    return diagnostics.run_ablation(_load_training_set(spark, data_dir))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC for each of the last three weeks, training only on earlier data."""
    return backtest(activity_log(spark, data_dir), classifiers.logistic_regression())


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the log, save and reload it, then score the feed's new sessions."""
    log = activity_log(spark, data_dir)
    path = new_scratch_path(spark, "model")
    scoring.train_model(log, path, classifiers.logistic_regression())
    scores = scoring.write_new_scores(log, activity_feed(spark, data_dir), path, path)
    return scores.select("session_id", "user_id", "score", "prediction")


@frees_scratch
def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baseline, three classifiers, 18 grid search candidates and the final model."""
    result = select_model(
        _load_training_set(spark, data_dir), new_scratch_path(spark, "model-selection")
    )
    return result.tables["summary"]


@frees_scratch
def held_out_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, evaluate and return four models' scores for held-out users."""
    return write_held_out_scores(
        _load_training_set(spark, data_dir), new_scratch_path(spark, "held-out")
    )


def new_session_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session score and offer decision for each user with a new session."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    return scoring.offer_to_new_sessions(
        log, feed, new_scratch_path(spark, "new-offers")
    ).select("user_id", "session_id", "activity_date", "score", "threshold", "offered")


def discovered_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session feature vectors and scores using every page and status in the log and feed."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    events = log.unionByName(feed.select(log.columns))
    return scoring.train_discovered_model(
        events, new_scratch_path(spark, "discovered-model")
    )


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model trained on the log with one retrained with the feed; pick one to serve."""
    log = activity_log(spark, data_dir)
    feed = activity_feed(spark, data_dir)
    return refresh_model(log, feed, new_scratch_path(spark, "refresh"))


def churn_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end, from raw activity files to offer value at five recall targets."""
    files = restore_archived_files(activity_lines(spark, data_dir).select("line_text"))
    return run_campaign_study(spark, files, new_scratch_path(spark, "campaign"))


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(build_examples(activity_log(spark, data_dir)))


def _fit_and_score(examples: TrainingSet, classifier: Estimator) -> DataFrame:
    return examples.train.fit(classifier).score(examples.frame).select(*SCORE_COLUMNS)
