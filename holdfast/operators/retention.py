"""Plan a retention campaign from churn scores: select offer recipients and estimate the benefit."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from holdfast.functions.money import Offer
from holdfast.functions.rates import churn_metrics
from holdfast.operators.evaluation import confusion_count_exprs
from holdfast.operators.hulls import upper_convex_hulls
from holdfast.operators.roc import (
    BY_MODEL,
    RECALL_TARGETS,
    with_roc_points,
    is_roc_corner,
    is_highest_score,
    recall_thresholds,
    out_of_fold_counts,
    count_by_score,
    recall_thresholds_from_points,
)
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize_unless_tiny
from holdfast.plans.sizing import can_broadcast, is_tiny

DEFAULT_OFFER = Offer()

# Above this recall, offers to false positives usually cost more than the true positives bring in.
RECOMMENDED_RECALL_TARGET = 60

# Approximate block size for joining an offers table that is too large to broadcast.
OFFERS_PER_BLOCK = 1_000


def with_churn_metrics(counts: DataFrame) -> DataFrame:
    """Add the precision, recall and F1 of the churn class to confusion counts."""
    metrics = churn_metrics()
    return counts.withColumns(
        {
            "churn_precision": metrics.precision,
            "churn_recall": metrics.recall,
            "churn_f1": metrics.f1,
        }
    )


def with_benefits(counts: DataFrame, offer: Offer = DEFAULT_OFFER) -> DataFrame:
    """Add the offer's next-month benefit and its lifetime value benefit from retained users."""
    return counts.withColumns(
        {
            "short_term_benefit": offer.short_term_benefit(),
            "ltv_benefit": offer.ltv_benefit(),
        }
    )


def with_revenue(counts: DataFrame, offer: Offer = DEFAULT_OFFER) -> DataFrame:
    """Add offer spend and next-month revenue with and without the campaign to confusion counts."""
    return counts.withColumns(
        {
            "offers": offer.offers(),
            "offer_spend": offer.spend(),
            "revenue": offer.revenue(),
            "no_action_revenue": offer.no_action_revenue(),
            "gain": offer.short_term_benefit(),
        }
    )


def apply_thresholds(
    scored: DataFrame,
    thresholds: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Add `predicted_<target>` to every row: 1 if its score is at or above that threshold.

    No rows are dropped or duplicated. Rows without a score or a threshold get null predictions.
    """
    threshold_map = map_from_entries(collect_list(struct("target_pct", "threshold")))
    group_thresholds = thresholds.groupBy(*keys).agg(threshold_map.alias("cutoffs"))
    predictions = [
        (col("score") >= col("cutoffs")[target])
        .cast("int")
        .alias(f"predicted_{target}")
        for target in targets
    ]
    return skew_safe_join(scored, group_thresholds, keys, "left").select(
        *scored.columns, *predictions
    )


def cross_validate_thresholds(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Compute confusion counts for each held-out `fold`, using thresholds from the other folds."""
    fold_keys = [*keys, "fold"]
    score_counts = materialize_unless_tiny(count_by_score(outcomes, fold_keys))
    train_counts = out_of_fold_counts(score_counts, score_counts, keys)
    threshold_cols = [*fold_keys, "target_pct", "threshold"]
    thresholds = recall_thresholds_from_points(
        with_roc_points(train_counts, fold_keys), fold_keys, targets
    )
    predicted_churn = col("score") >= col("threshold")
    return (
        skew_safe_join(score_counts, thresholds.select(threshold_cols), fold_keys)
        .groupBy(threshold_cols)
        .agg(*confusion_count_exprs(predicted_churn, col("churned"), col("retained")))
    )


def user_recall_thresholds(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Compute user-level `recall_thresholds` from each user's maximum score and churn label."""
    user_outcomes = outcomes.groupBy(*keys, "user_id").agg(
        F.max("score").alias("score"), F.max("churn").alias("churn")
    )
    return recall_thresholds(user_outcomes, keys, targets)


def select_best_thresholds(
    outcomes: DataFrame, offers: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Select the threshold that maximizes short-term benefit for each group and `offer_id`.

    `offers` has the columns of `Offer`. Ties are broken by fewest offers, so if no threshold has a
    positive benefit, the threshold is null and no offers are made.
    """
    offer = Offer.from_columns()
    points = with_roc_points(count_by_score(outcomes, keys), keys)
    if offers.where(offer.retention_cost < 0).isEmpty():
        # With non-negative costs, only convex hull vertices can be optimal, and even a long curve
        # has few. Include the highest-score point so that groups without churn are not dropped.
        points = points.where(is_roc_corner() | is_highest_score())
        if not is_tiny(outcomes):
            points = upper_convex_hulls(points, keys, ["score"]).select(
                *keys, inline("hull")
            )
    # Rank by benefit, then by fewest offers, using one numeric key to allow hash aggregation.
    rank_key = (
        offer.short_term_benefit().cast("decimal(19, 0)") * Decimal(10**16)
        - offer.offers()
    )
    source_cols = {"threshold": "score", "tp": "tp", "fp": "fp"}
    best_thresholds = (
        cross_join_offers(points.select(*keys, *source_cols.values()), offers)
        .withColumn("merit", when(offer.short_term_benefit() > 0, rank_key))
        .groupBy(*keys, *offers.columns)
        .agg(
            *(
                max_by(source, "merit").alias(name)
                for name, source in source_cols.items()
            )
        )
        .fillna(0, subset=["tp", "fp"])
    )
    return with_benefits(best_thresholds, offer).select(
        *keys, "offer_id", "threshold", "tp", "fp", "short_term_benefit", "ltv_benefit"
    )


def cross_join_offers(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Cross join `df` with `offers`, returning each row once per offer with the offer's columns.

    A small offers table is broadcast as a single block. Otherwise each row is replicated to every
    block of offers, which distributes the join across many tasks.
    """
    num_blocks = 1 if can_broadcast(offers) else 1 + offers.count() // OFFERS_PER_BLOCK
    offer_blocks = offers.withColumn("block", pmod(F.hash(*offers.columns), num_blocks))
    replicated = df.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    return skew_safe_join(replicated, offer_blocks, ["block"]).drop("block")


def offer_decisions(
    scored: DataFrame,
    thresholds: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    target: int = RECOMMENDED_RECALL_TARGET,
) -> DataFrame:
    """Return each user's latest scored session, with `offered` set if it meets the threshold.

    Uses the threshold for the `target` recall. Groups without a threshold get no offers.
    """
    latest_sessions = (
        scored.where(col("score").isNotNull())
        .groupBy(*keys, "user_id")
        .agg(F.max(struct("activity_date", "session_id", "score")).alias("latest"))
    )
    target_thresholds = thresholds.where(col("target_pct") == target).select(
        *keys, "threshold"
    )
    return (
        skew_safe_join(
            latest_sessions, target_thresholds, keys, "left", sample_from=scored
        )
        .select(*keys, "user_id", "latest.*", "threshold")
        .withColumn("offered", coalesce(col("score") >= col("threshold"), lit(False)))
    )
