"""Build retention campaign reports and offer recipient lists from scored sessions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.money import Offer
from holdfast.functions.rates import total_support
from holdfast.jobs.outputs import publish
from holdfast.operators import evaluation, retention
from holdfast.operators.retention import RECOMMENDED_RECALL_TARGET, DEFAULT_OFFER
from holdfast.operators.roc import (
    BY_MODEL,
    RECALL_TARGETS,
    filter_valid_outcomes,
    recall_thresholds,
    with_score,
)
from holdfast.operators.splits import held_out
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.scratch import frees_scratch
from holdfast.plans.sizing import create_local_df

logger = logging.getLogger(__name__)


@frees_scratch
def write_retention_report(
    outcomes: DataFrame,
    output: str,
    offer: Offer = DEFAULT_OFFER,
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Write each model's metrics and the value of `offer` at each recall target to `campaign`.

    Also publishes `cutoff_metrics` and `cutoff_confusion` for the default cutoff, `class_metrics`
    for each target, and `row_counts` to reconcile each model's row count with its confusion counts.
    """
    spark = outcomes.sparkSession
    campaign = (
        recall_thresholds(outcomes, BY_MODEL, targets)
        .transform(retention.with_churn_metrics)
        .transform(retention.with_benefits, offer)
    )
    cutoff_metrics = evaluation.with_weighted_metrics(
        evaluation.confusion_counts(outcomes)
    )
    published = publish(
        spark, output, {"campaign": campaign, "cutoff_metrics": cutoff_metrics}
    )
    campaign = published["campaign"]
    cutoff_metrics = published["cutoff_metrics"]

    group_keys = [*BY_MODEL, "target_pct"]
    counts_before = cutoff_metrics.select(
        *BY_MODEL, col("sessions").alias("rows_before")
    )
    counts_after = campaign.select(*group_keys, total_support().alias("rows_after"))
    detail_tables = {
        "cutoff_confusion": evaluation.confusion_matrix(cutoff_metrics),
        "class_metrics": evaluation.classification_report(campaign, group_keys),
        "row_counts": counts_before.join(counts_after, list(BY_MODEL)),
    }
    publish(spark, output, detail_tables)
    return campaign


@frees_scratch
def write_predictions(
    scores: DataFrame, output: str, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Write a prediction for every scored session at each recall target to `predictions`.

    Row counts before and after thresholding are logged and published as `prediction_counts`.
    """
    spark = scores.sparkSession
    session_scores = with_score(scores).select(
        "session_id", *BY_MODEL, "churn", "score"
    )
    thresholds = recall_thresholds(
        filter_valid_outcomes(session_scores), BY_MODEL, targets
    )
    predictions = retention.apply_thresholds(
        session_scores, thresholds, BY_MODEL, targets
    )
    published = publish(spark, output, {"predictions": predictions})["predictions"]
    counts = map_concurrently(spark, lambda df: df.count(), [scores, published])
    logger.info("%d rows before thresholding, %d after", *counts)
    report = create_local_df(spark, [counts], "rows_before bigint, rows_after bigint")
    publish(spark, output, {"prediction_counts": report})
    return published


@frees_scratch
def write_offer_list(
    scores: DataFrame,
    output: str,
    target: int = RECOMMENDED_RECALL_TARGET,
    labelled_scores: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write `offer_decisions` from each user's latest session, and the recipients to `offer_list`.

    Thresholds come from held-out rows with known outcomes in `labelled_scores` (default `scores`).
    """
    spark = scores.sparkSession
    labelled_scores = scores if labelled_scores is None else labelled_scores
    if "churn" not in labelled_scores.columns:
        raise ValueError(
            "thresholds need scores with known outcomes, such as held-out ones"
        )
    outcomes = filter_valid_outcomes(with_score(held_out(labelled_scores)))
    thresholds = recall_thresholds(outcomes, BY_MODEL, [target])
    decisions = retention.offer_decisions(
        with_score(scores), thresholds, BY_MODEL, target
    )
    published = publish(spark, output, {"offer_decisions": decisions})
    recipients = (
        published["offer_decisions"].where("offered").drop("offered", "activity_date")
    )
    return published | publish(spark, output, {"offer_list": recipients})
