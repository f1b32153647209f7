"""Queries that encode, scale and summarize the model's features."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import scoring
from holdfast.jobs.preparation import write_training_examples
from holdfast.models.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureLayout,
    index_categories,
)
from holdfast.models.examples import build_examples
from holdfast.models.training import TrainingSet
from holdfast.operators import feature_stats, sketches
from holdfast.operators.counters import LABEL_COUNTERS
from holdfast.operators.features import (
    build_features_with_feed,
    build_session_features,
    with_dates,
    with_recency,
)
from holdfast.operators.labels import build_labelled_sessions, with_churn_ahead
from holdfast.operators.sessions import rollup_sessions
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.scratch import materialize, new_scratch_path
from holdfast.sources.tables import activity_feed, activity_log


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the gender, tier and operating system categories by descending session count."""
    return index_categories(
        rollup_sessions(activity_log(spark, data_dir), listening=False)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each session's gender, tier and operating system as arrays."""
    rollup = rollup_sessions(activity_log(spark, data_dir), listening=False)
    sessions = materialize(rollup.select("session_id", *CATEGORICAL_FEATURES))
    layout = FeatureLayout.learn(sessions)
    vectors = [
        layout.one_hot(name).alias(f"{name}_vec") for name in CATEGORICAL_FEATURES
    ]
    return layout.with_indexes(sessions).select("session_id", *vectors)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's unscaled feature vector. See `feature_slots` for the slot names."""
    examples = build_examples(activity_log(spark, data_dir), split=None)
    return examples.vectors().select("session_id", "features")


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and name of each slot in the feature vector."""
    rollup = rollup_sessions(activity_log(spark, data_dir), listening=False)
    return FeatureLayout.learn(rollup).slot_table(spark).select("slot", "feature")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each session's feature vector using statistics from the training split only."""
    examples = TrainingSet.of(build_examples(activity_log(spark, data_dir)))
    scaled = examples.train.fit().standardize(examples.frame)
    return scaled.select("session_id", "user_id", "side", "features")


def training_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each session's feature vector, label, train/test split and fold."""
    return write_training_examples(
        activity_log(spark, data_dir), new_scratch_path(spark, "examples")
    )


def prepare_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder and scaler on the log, save them and transform the feed's new sessions."""
    log = activity_log(spark, data_dir)
    path = new_scratch_path(spark, "scaling")
    scoring.train_model(log, path, classifier=None)
    return scoring.prepare_new_sessions(log, activity_feed(spark, data_dir), path)


def feature_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature between churn and non-churn sessions."""
    labelled = build_labelled_sessions(activity_log(spark, data_dir))
    return feature_stats.summarize_features_by_class(labelled, NUMERIC_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the numeric features."""
    sessions = build_session_features(activity_log(spark, data_dir))
    return feature_stats.compute_correlations(sessions, NUMERIC_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift between the log and the feed's new sessions."""
    sessions = build_features_with_feed(
        activity_log(spark, data_dir), activity_feed(spark, data_dir)
    )
    return feature_stats.compute_feature_drift(sessions, NUMERIC_FEATURES)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quantiles of listening time, song count, tenure and recency."""
    sessions = rollup_sessions(
        activity_log(spark, data_dir), LABEL_COUNTERS, ["registration"]
    )
    labelled = with_dates(
        with_recency(with_churn_ahead(build_user_timelines(sessions)))
    )
    features = ("length", "number_of_songs", "tenure", "activity_recency")
    return sketches.approx_class_quantiles(labelled, features)
