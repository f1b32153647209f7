"""Walk-forward backtesting: train on historical data and evaluate on the following week."""

from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from holdfast.functions.times import WEEK_MS
from holdfast.models.encoding import FeatureLayout
from holdfast.models.examples import Examples
from holdfast.models.training import TrainingSet
from holdfast.operators.cleaning import apply_row_cleaning
from holdfast.operators.counters import FEATURE_COUNTERS
from holdfast.operators.labels import LABELLED_COLUMNS, with_features_and_churn
from holdfast.operators.roc import roc_auc
from holdfast.operators.sessions import (
    SESSION_ATTRIBUTES,
    has_paid,
    build_paid_user_sessions,
    aggregate_partial_sessions,
)
from holdfast.operators.timelines import build_user_timelines
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import create_local_df

_SPLIT_SIZES_SCHEMA = (
    "weeks_back int, cutoff_ts bigint, train_sessions bigint, train_churn bigint, "
    "test_sessions bigint, test_churn bigint"
)


def backtest(events: DataFrame, classifier: Estimator, weeks: int = 3) -> DataFrame:
    """Backtest the last `weeks` weeks up to the latest event, returning one row per week.

    Features, labels and the paying cohort are recomputed as of each cutoff.
    `auc` is null unless the training and test sets each contain both classes.
    """
    spark = events.sparkSession
    max_ts = events.agg(F.max("ts")).first()[0]
    end_ts = 0 if max_ts is None else max_ts + 1
    cutoffs = [end_ts - weeks_back * WEEK_MS for weeks_back in range(weeks + 1)]
    partials = _split_sessions_at_cutoffs(events, cutoffs)
    snapshots = map_concurrently(
        spark, lambda cutoff: _sessions_as_of(partials, cutoff), cutoffs
    )

    def backtest_week(weeks_back: int) -> tuple[tuple, DataFrame]:
        train = snapshots[weeks_back]
        test = snapshots[weeks_back - 1].where(col("ts") >= cutoffs[weeks_back])
        train_sessions, train_churn = _class_counts(train)
        examples = Examples(train, FeatureLayout.learn(train), train_sessions)
        model = TrainingSet.of(examples).fit(classifier.copy())
        cutoff = None if max_ts is None else cutoffs[weeks_back]
        scores = model.score(test).select(
            lit(weeks_back).alias("weeks_back"), "churn", "score"
        )
        return (
            weeks_back,
            cutoff,
            train_sessions,
            train_churn,
            *_class_counts(test),
        ), scores

    split_sizes, scores = zip(
        *map_concurrently(spark, backtest_week, range(1, weeks + 1)), strict=True
    )
    aucs = roc_auc(reduce(DataFrame.union, scores), ["weeks_back"]).select(
        "weeks_back", "auc"
    )
    train_has_both_classes = expr("0 < train_churn AND train_churn < train_sessions")
    return (
        create_local_df(spark, split_sizes, _SPLIT_SIZES_SCHEMA)
        .join(aucs, "weeks_back", "left")
        .withColumn("auc", when(train_has_both_classes, col("auc")))
    )


def _split_sessions_at_cutoffs(events: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Aggregate partial sessions, split at each cutoff so that all snapshots share one scan."""
    period = sum((col("ts") < cutoff).cast("int") for cutoff in cutoffs)
    cleaned = (
        apply_row_cleaning(events)
        .where(col("ts").isNotNull())
        .withColumn("period", period)
    )
    partials = aggregate_partial_sessions(
        cleaned, FEATURE_COUNTERS, [*SESSION_ATTRIBUTES, "period"], [has_paid()]
    )
    return materialize(partials.drop("period"))


def _sessions_as_of(partials: DataFrame, cutoff: int) -> DataFrame:
    """Build the point-in-time labelled feature table, with `ts`, from events before `cutoff`."""
    timelines = build_user_timelines(
        build_paid_user_sessions(partials.where(col("ts") < cutoff))
    )
    return materialize(
        with_features_and_churn(timelines).select("ts", *LABELLED_COLUMNS)
    )


def _class_counts(sessions: DataFrame) -> tuple[int, int]:
    return tuple(sessions.selectExpr("count(*)", "count_if(churn = 1)").first())
