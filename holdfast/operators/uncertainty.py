"""Standard errors of campaign metrics under a cluster bootstrap that resamples whole users."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    var_pop,
    when,
    xxhash64,
)

from holdfast.functions.money import Offer
from holdfast.operators import roc
from holdfast.operators.evaluation import confusion_count_exprs
from holdfast.operators.retention import DEFAULT_OFFER
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize

# Users with more than this share of a class are explicitly resampled BOOTSTRAP_RESAMPLES times.
HEAVY_USER_SHARE = 0.01
BOOTSTRAP_RESAMPLES = 1_000


def campaign_standard_errors(
    outcomes: DataFrame,
    keys: Sequence[str] = roc.BY_MODEL,
    targets: Sequence[int] = roc.RECALL_TARGETS,
    offer: Offer = DEFAULT_OFFER,
) -> DataFrame:
    """Compute the AUC, the benefit and their standard errors per group and recall target.

    Groups with only one class are excluded. The benefit is a sum over users, so its standard error
    at a fixed threshold has a closed form.
    """
    target_keys = [*keys, "target_pct"]
    churn = col("churn")
    curves = roc.with_roc_points(roc.count_by_score(outcomes, keys), keys)
    roc_points = materialize(curves.where("positives > 0 AND negatives > 0"))
    thresholds = materialize(
        roc.recall_thresholds_from_points(roc_points, keys, targets)
    )
    benefit_errors = (
        skew_safe_join(outcomes, thresholds.select(*target_keys, "threshold"), keys)
        .groupBy(*target_keys, "user_id")
        .agg(*confusion_count_exprs(col("score") >= col("threshold"), churn, 1 - churn))
        .groupBy(target_keys)
        .agg(
            count("*").alias("users"),
            sqrt(count("*") * var_pop(offer.short_term_benefit())).alias(
                "benefit_error"
            ),
        )
    )
    aucs = thresholds.select(*keys, "auc").distinct()
    auc_errors = _auc_standard_errors(
        _user_influence(outcomes, skew_safe_join(roc_points, aucs, keys), keys), keys
    )
    return (
        thresholds.join(benefit_errors, target_keys)
        .join(auc_errors, list(keys))
        .select(
            *(*target_keys, "users", "auc", "auc_error", "threshold"),
            offer.short_term_benefit().alias("short_term_benefit"),
            "benefit_error",
        )
    )


def _user_influence(
    outcomes: DataFrame, roc_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each user's fraction of rows (`share`) and influence on the AUC (`pull`) per class.

    A row's influence is the fraction of the other class it is ranked correctly against, minus the
    AUC, scaled by the inverse of its own class size.
    """
    influence_by_score = roc_points.selectExpr(
        *(*keys, "score", "positives", "negatives"),
        "1 - (fp - retained / 2) / negatives - auc AS edge_1",
        "(tp - churned / 2) / positives - auc AS edge_0",
    )
    agg_exprs = [
        expr(f"sum(if(churn = {label}, {value} / {size_col}, 0D)) AS {name}_{label}")
        for label, size_col in ((0, "negatives"), (1, "positives"))
        for name, value in (("share", 1), ("pull", f"edge_{label}"))
    ]
    joined = skew_safe_join(outcomes, influence_by_score, [*keys, "score"])
    return joined.groupBy(*keys, "user_id").agg(*agg_exprs)


def _auc_standard_errors(influence: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the standard error of each group's AUC from per-user influence values.

    A resample shifts the AUC by its total `pull` divided by its total `share`, summed over both
    classes. The shift is linear for light users, so they are pooled and their variance is computed
    analytically. Only the few heavy users, whose absence changes everyone's share, are resampled.
    """
    is_heavy = greatest("share_0", "share_1") > HEAVY_USER_SHARE
    sum_cols = ("share_0", "share_1", "pull_0", "pull_1")
    products = {f"square_{a}{b}": f"pull_{a} * pull_{b}" for a, b in ("00", "01", "11")}
    pooled = influence.groupBy(
        *keys, when(is_heavy, xxhash64("user_id")).alias("heavy")
    ).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.sum(expr(product)).alias(name) for name, product in products.items()),
    )
    is_pooled = col("heavy").isNull()
    weight = when(is_pooled, 1).otherwise(
        _poisson_weight(xxhash64("heavy", "resample"))
    )
    auc_shift = "pull_0 / share_0 + pull_1 / share_1"
    pooled_var = "square_00 / pow(share_0, 2) + 2 * square_01 / share_0 / share_1"
    pooled_var += " + square_11 / pow(share_1, 2)"
    return (
        pooled.withColumn(
            "resample", explode(sequence(lit(1), lit(BOOTSTRAP_RESAMPLES)))
        )
        .withColumn("draws", weight)
        .groupBy(*keys, "resample")
        .agg(
            *(F.sum(col("draws") * col(name)).alias(name) for name in sum_cols),
            *(
                F.sum(when(is_pooled, col(name)).otherwise(0)).alias(name)
                for name in products
            ),
        )
        .where("share_0 > 0 AND share_1 > 0")
        .groupBy(*keys)
        .agg(
            expr(
                f"sqrt(greatest(var_pop({auc_shift}) + avg({pooled_var}), 0)) AS auc_error"
            )
        )
    )


def _poisson_weight(random_long: Column) -> Column:
    """Convert a random long to an approximately Poisson(1) bootstrap weight."""
    uniform = random_long / 2.0**64 + 0.5
    cdf = accumulate(exp(-1) / factorial(k) for k in range(10))
    return sum((uniform > cumulative_prob).cast("int") for cumulative_prob in cdf)
