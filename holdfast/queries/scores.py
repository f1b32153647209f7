"""Queries that evaluate stored scores and use them to estimate retention campaign value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.money import Offer
from holdfast.functions.scores import predict
from holdfast.jobs.retention import (
    write_offer_list,
    write_predictions,
    write_retention_report,
)
from holdfast.operators import (
    calibration,
    evaluation,
    retention,
    roc,
    sketches,
    uncertainty,
)
from holdfast.plans.scratch import new_scratch_path
from holdfast.sources.tables import offer_terms, scored_sessions

_BY_TARGET = ("model_name", "target_pct")


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's churn probability and its prediction at the default threshold."""
    return roc.with_score(scored_sessions(spark, data_dir)).select(
        "session_id", "model_name", "score", predict(col("score")).alias("prediction")
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each score to its model's out-of-fold churn rate for similar scores."""
    scored = roc.with_score(scored_sessions(spark, data_dir))
    return calibration.with_calibrated_score(
        scored.select("session_id", "model_name", "fold", "churn", "score")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of actual versus predicted churn."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(_load_outcomes(spark, data_dir))
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1, weighted by class support."""
    counts = evaluation.confusion_counts(_load_outcomes(spark, data_dir))
    return evaluation.with_weighted_metrics(counts).select(
        "model_name", "sessions", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC curve."""
    return roc.roc_curve(_load_outcomes(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC."""
    return roc.roc_auc(_load_outcomes(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC from a ROC curve of about 1,000 points."""
    return sketches.approx_auc(_load_outcomes(spark, data_dir))


def rank_models_by_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of fold metrics per model; flag the best mean AUC."""
    return evaluation.rank_models(_load_outcomes(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by week and subscription tier."""
    return evaluation.segment_metrics(_load_outcomes(spark, data_dir))


def threshold_for_tpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds at which each model reaches 60, 70, 80, 90 and 100 percent recall."""
    return roc.recall_thresholds(_load_outcomes(spark, data_dir)).selectExpr(
        *_BY_TARGET,
        "threshold",
        "tp / (tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr"
    )


def approx_threshold_for_tpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the threshold for each model and recall target in a single pass."""
    return sketches.approx_recall_thresholds(_load_outcomes(spark, data_dir))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each row's prediction at each recall target."""
    return write_predictions(
        scored_sessions(spark, data_dir), new_scratch_path(spark, "predictions")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 at each recall target."""
    counts = roc.recall_thresholds(_load_outcomes(spark, data_dir))
    return evaluation.classification_report(counts, _BY_TARGET)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next month's revenue with and without the standard offer at each recall target."""
    return retention.with_revenue(
        roc.recall_thresholds(_load_outcomes(spark, data_dir))
    ).select(
        *_BY_TARGET, "offers", "offer_spend", "revenue", "no_action_revenue", "gain"
    )


def campaign_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and benefit, with standard errors due to user sampling."""
    return uncertainty.campaign_standard_errors(_load_outcomes(spark, data_dir))


def offer_value_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short-term and lifetime benefit of every offer at each recall target."""
    thresholds = roc.recall_thresholds(_load_outcomes(spark, data_dir))
    offer_scenarios = retention.cross_join_offers(
        thresholds, offer_terms(spark, data_dir)
    )
    benefit_columns = ("short_term_benefit", "ltv_benefit")
    return retention.with_benefits(offer_scenarios, Offer.from_columns()).select(
        "model_name",
        "offer_id",
        "target_pct",
        "threshold",
        "tp",
        "fp",
        *benefit_columns
    )


def best_threshold_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most profitable threshold for each model and offer."""
    return retention.select_best_thresholds(
        _load_outcomes(spark, data_dir), offer_terms(spark, data_dir)
    )


def held_out_threshold_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recall target's benefit on a fold held out from threshold selection."""
    return retention.with_benefits(
        retention.cross_validate_thresholds(_load_outcomes(spark, data_dir))
    )


def user_level_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recall target's benefit, counting each user once."""
    thresholds = retention.user_recall_thresholds(_load_outcomes(spark, data_dir))
    return retention.with_benefits(thresholds).drop("auc")


def retention_offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users who should receive the offer."""
    tables = write_offer_list(
        scored_sessions(spark, data_dir), new_scratch_path(spark, "offers")
    )
    return tables["offer_list"]


def retention_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's full evaluation and return the offer's value per recall target."""
    return write_retention_report(
        _load_outcomes(spark, data_dir), new_scratch_path(spark, "retention")
    )


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.filter_valid_outcomes(roc.with_score(scored_sessions(spark, data_dir)))
