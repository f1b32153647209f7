"""Train models on the event log and use the saved models to score sessions from later feeds."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.jobs.model_selection import train_final_model
from holdfast.jobs.outputs import publish
from holdfast.jobs.retention import write_offer_list
from holdfast.models.classifiers import (
    DEFAULT_GRID,
    LogisticSetting,
    get_model_family,
    logistic_regression,
)
from holdfast.models.encoding import LIVE_LAYOUT
from holdfast.models.examples import Examples, build_examples
from holdfast.models.selection import feature_importance
from holdfast.models.training import UNSCALED_COLUMN, SessionModel, TrainingSet
from holdfast.models.validation import held_out_scores
from holdfast.operators.counters import FEATURE_COUNTERS
from holdfast.operators.features import new_session_features
from holdfast.operators.labels import DEFAULT_HORIZON, with_churn_ahead
from holdfast.operators.retention import RECOMMENDED_RECALL_TARGET
from holdfast.operators.sessions import rollup_sessions
from holdfast.operators.splits import SplitConfig
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.concurrency import run_concurrently
from holdfast.plans.scratch import frees_scratch, materialize


@frees_scratch
def train_model(
    log: DataFrame,
    path: str,
    classifier: Estimator | None,
    left_out: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    discover: bool = False,
    folds: int | None = None,
) -> None:
    """Fit a model on all sessions and save it. Without a classifier, it only encodes and scales.

    If `folds` is set, also write out-of-fold scores, with folds grouped by user, to
    `path/held_out_scores` for threshold selection.
    """
    spark = log.sparkSession
    split = SplitConfig(train_fraction=1, folds=folds) if folds else None
    training_set = TrainingSet.of(
        build_examples(log, split, horizon, discover).without(left_out)
    )
    model = training_set.fit(classifier)
    if folds:
        scores = held_out_scores(
            training_set, {get_model_family(model.classifier): classifier}, folds
        )
        publish(spark, path, {"held_out_scores": scores})
    model.save(spark, path)


@frees_scratch
def train_live_model(
    log: DataFrame, path: str, horizon: int = DEFAULT_HORIZON
) -> SessionModel:
    """Fit and save a logistic regression that can score in-progress sessions."""
    timelines = build_user_timelines(
        rollup_sessions(log, FEATURE_COUNTERS, attributes=())
    )
    examples = Examples(
        with_churn_ahead(timelines, horizon), LIVE_LAYOUT, timelines.count()
    )
    model = TrainingSet.of(examples).fit(logistic_regression())
    model.save(log.sparkSession, path)
    return model


@frees_scratch
def train_discovered_model(log: DataFrame, output: str) -> DataFrame:
    """Fit a logistic regression with a feature for every page and status in the log.

    Saves the `model`, publishes its `slots` and `feature_importance`, and returns the saved
    model's `scores` for every session, including the unscaled `features`.
    """
    spark = log.sparkSession
    examples = build_examples(log, discover=True)
    TrainingSet.of(examples).train.fit(logistic_regression()).save(
        spark, f"{output}/model"
    )
    model = SessionModel.load(spark, f"{output}/model")
    features = vector_to_array(UNSCALED_COLUMN).alias("features")
    tables = {
        "scores": model.score(model.with_vectors(examples.sessions)).select(
            "session_id", "user_id", "churn", "side", features, "score"
        ),
        "slots": model.layout.slot_table(spark),
        "feature_importance": feature_importance(spark, model),
    }
    return publish(spark, output, tables)["scores"]


def prepare_new_sessions(log: DataFrame, feed: DataFrame, model_path: str) -> DataFrame:
    """Return each new session's standardized `features` and its number of unseen categories."""
    model = SessionModel.load(log.sparkSession, model_path)
    prepared = model.standardize(new_session_features(log, feed, model.layout.counters))
    return prepared.select(
        "session_id", "features", model.layout.unseen().alias("unseen")
    )


@frees_scratch
def write_new_scores(
    log: DataFrame, feed: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score the sessions found only in `feed` with a saved model and publish them as `scores`."""
    model = SessionModel.load(log.sparkSession, model_path)
    return _write_scores(
        model, new_session_features(log, feed, model.layout.counters), output
    )


@frees_scratch
def offer_to_new_sessions(
    log: DataFrame,
    feed: DataFrame,
    output: str,
    target: int = RECOMMENDED_RECALL_TARGET,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
) -> DataFrame:
    """Tune a model on `log` and decide which users with new sessions get a retention offer.

    Writes the `train_final_model` outputs to `output/training` and selects the threshold from its
    test scores. Publishes the new `scores` and returns the `offer_decisions` used to build
    `offer_list`. The result is empty if the training data contains only one class.
    """
    spark = log.sparkSession
    training_set = TrainingSet.of(build_examples(log))
    # Features don't depend on the model, so build them on cores left idle between fit iterations.
    training_result, sessions = run_concurrently(
        spark,
        lambda: train_final_model(training_set, f"{output}/training", grid),
        lambda: materialize(
            new_session_features(log, feed, training_set.layout.counters)
        ),
    )
    scores = _write_scores(
        SessionModel.load(spark, f"{output}/training/model"), sessions, output
    )
    valid_scores = scores.where(lit(training_set.train.has_both_classes()))
    return write_offer_list(
        valid_scores, output, target, training_result.tables["scores"]
    )["offer_decisions"]


def _write_scores(model: SessionModel, sessions: DataFrame, output: str) -> DataFrame:
    scores = model.score(sessions).select(
        lit(get_model_family(model.classifier)).alias("model_name"),
        *("session_id", "user_id", "activity_date", "level", "score", "prediction"),
    )
    return publish(sessions.sparkSession, output, {"scores": scores})["scores"]
