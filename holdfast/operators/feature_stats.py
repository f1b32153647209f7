"""Statistics for numeric features: per-class summaries, pairwise correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_samp,
    posexplode,
    stddev,
    try_divide,
    when,
)

from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import create_local_df


def summarize_features_by_class(
    labelled: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's class means, overall standard deviation and `churn` correlation."""
    value, churn = col("value"), col("churn")
    correlation = try_divide(
        covar_samp(value, churn), _stable_stddev(value) * _stable_stddev(churn)
    )
    return _aggregate_per_feature(
        labelled,
        features,
        "churn",
        mean_churn=avg(when(churn == 1, value)),
        mean_retained=avg(when(churn == 0, value)),
        std_dev=_stable_stddev(value),
        label_correlation=correlation,
    )


def compute_feature_drift(sessions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean shift in `is_new` sessions, scaled by the old sessions' stddev."""
    old = when(~col("is_new"), col("value"))
    new = when(col("is_new"), col("value"))
    return _aggregate_per_feature(
        sessions,
        features,
        "is_new",
        old_mean=avg(old),
        old_std_dev=_stable_stddev(old),
        new_mean=avg(new),
        mean_shift=try_divide(avg(new) - avg(old), _stable_stddev(old)),
    )


def compute_correlations(sessions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either is constant."""
    names = sorted(features)
    features_df = materialize(sessions.select(names))
    has_variance = features_df.selectExpr(
        *(
            f"min(coalesce({name}, 0)) < max(coalesce({name}, 0)) AS {name}"
            for name in names
        )
    ).first()
    non_constant = [name for name in names if has_variance[name]]
    correlations = {}
    if non_constant:
        vectors = features_df.select(
            array_to_vector(to_double_array(non_constant)).alias("vector")
        )
        matrix = Correlation.corr(vectors, "vector").first()[0]
        correlations = {
            (a, b): matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
        }
    pairs = [(a, b, correlations.get((a, b))) for a, b in combinations(names, 2)]
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_df(sessions.sparkSession, pairs, schema).replace(
        float("nan"), None
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({name}), 0D)" for name in columns)
    return F.expr(f"CAST(array({values}) AS array<double>)")


def _stable_stddev(value: Column) -> Column:
    """Return the sample standard deviation, forced to 0 for constants to avoid rounding error."""
    return stddev(value) * (F.min(value) < F.max(value)).cast("double")


def _aggregate_per_feature(
    sessions: DataFrame,
    features: Sequence[str],
    indicator_col: str,
    **agg_exprs: Column,
) -> DataFrame:
    """Apply `agg_exprs` over `value` and `indicator_col`, always returning one row per feature."""
    stats = (
        sessions.select(
            indicator_col, posexplode(to_double_array(features)).alias("slot", "value")
        )
        .groupBy("slot")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    names_df = create_local_df(
        sessions.sparkSession, enumerate(features), "slot int, feature string"
    )
    return names_df.join(stats, "slot", "left").drop("slot")
