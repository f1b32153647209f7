"""Single-pass estimates for monitoring. Only fixed-size sketches are shuffled, never rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.times import utc_date
from holdfast.operators.roc import (
    BY_MODEL,
    RECALL_TARGETS,
    area_under_curve,
    count_by_score,
)

# The relative rank error of a quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 registers keep the standard error of a distinct count below 1%.
HLL_REGISTER_BITS = 14

ALL_DAYS, UNDATED = "all", "undated"


def approx_auc(
    outcomes: DataFrame, keys: Sequence[str] = BY_MODEL, num_points: int = 1_000
) -> DataFrame:
    """Estimate the AUC from about `num_points` ROC points, to within 0.0025 with the default.

    Each class is approximated by evenly spaced quantiles of its scores. The error is rank-based,
    so it does not grow when scores are clustered or tied.
    """
    per_class = num_points // 2
    probs = expr(
        f"array({', '.join(f'{(i + 0.5) / per_class}D' for i in range(per_class))})"
    )
    class_quantiles = outcomes.groupBy(*keys, "churn").agg(
        count("*").alias("size"),
        percentile_approx("score", probs, QUANTILE_ACCURACY).alias("quantiles"),
    )
    quantile_scores = class_quantiles.withColumn("score", explode("quantiles"))
    # Each group has at most `num_points` rows here, so a regular window is safe from skew.
    window = Window.partitionBy(*keys)
    with_class_sizes = quantile_scores.withColumns(
        {
            "positives": F.max(col("size") * col("churn")).over(window),
            "negatives": F.max(col("size") * (1 - col("churn"))).over(window),
        }
    )
    group_cols = [*keys, "positives", "negatives"]
    return (
        count_by_score(with_class_sizes, group_cols)
        .withColumn("tp", F.sum("churned").over(window.orderBy(desc("score"))))
        .groupBy(group_cols)
        .agg(area_under_curve().alias("auc"))
    )


def approx_recall_thresholds(
    outcomes: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Estimate the score threshold that achieves each recall target (`target_pct`) per group."""
    probs = [(100 - target) / 100 for target in targets]
    return (
        outcomes.where(col("churn") == 1)
        .groupBy(*keys)
        .agg(
            count("*").alias("positives"),
            percentile_approx("score", probs, QUANTILE_ACCURACY).alias("threshold"),
        )
        .withColumn("target_pct", lit(list(targets)))
        .select(*keys, "positives", inline(arrays_zip("target_pct", "threshold")))
        .select(*keys, "target_pct", "positives", "threshold")
    )


def approx_class_quantiles(
    labelled: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate feature quantiles and the exact row count for each `churn` class."""
    probs = [percentile / 100 for percentile in percentiles]
    return (
        labelled.select("churn", *(col(name).cast("double") for name in features))
        .unpivot("churn", list(features), "feature", "value")
        .groupBy("churn", "feature")
        .agg(
            count("*").alias("sessions"),
            percentile_approx("value", probs, QUANTILE_ACCURACY).alias("estimate"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("churn", "feature", "sessions", inline(arrays_zip("pct", "estimate")))
        .select("churn", "feature", "pct", "sessions", "estimate")
    )


def approx_cardinalities(log: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column, by UTC day of `ts` and overall.

    The overall ('all') counts are computed by merging the daily sketches, avoiding a second scan.
    """
    # Hash values first because the HLL sketch does not support doubles and ignores empty strings.
    hashed = log.select(
        utc_date(col("ts")).alias("day"),
        *(
            when(log[name].isNotNull(), xxhash64(log[name])).alias(f"hash_{i}")
            for i, name in enumerate(log.columns)
        ),
    )
    indices = range(len(log.columns))
    daily = hashed.groupBy("day").agg(
        *(expr(f"count(hash_{i}) AS count_{i}") for i in indices),
        *(
            expr(f"hll_sketch_agg(hash_{i}, {HLL_REGISTER_BITS}) AS sketch_{i}")
            for i in indices
        ),
    )
    overall = daily.agg(
        lit(ALL_DAYS).alias("period"),
        *(expr(f"coalesce(sum(count_{i}), 0) AS count_{i}") for i in indices),
        *(expr(f"hll_union_agg(sketch_{i}) AS sketch_{i}") for i in indices),
    )
    by_day = daily.withColumn(
        "period", coalesce(col("day").cast("string"), lit(UNDATED))
    )
    stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count_{i} AS non_nulls"),
            expr(
                f"least(hll_sketch_estimate(sketch_{i}), count_{i}) AS distinct_estimate"
            ),
        )
        for i, name in enumerate(log.columns)
    ]
    return (
        by_day.drop("day").unionByName(overall).select("period", inline(array(*stats)))
    )
