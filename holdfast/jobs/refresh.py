"""Retrain with new deliveries and promote the new model only if it outperforms the current one."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from holdfast.jobs.outputs import publish
from holdfast.models.classifiers import logistic_regression
from holdfast.models.examples import build_examples, build_examples_from_sessions
from holdfast.models.training import SessionModel, TrainingSet
from holdfast.operators.counters import FEATURE_COUNTERS
from holdfast.operators.labels import DEFAULT_HORIZON
from holdfast.operators.roc import roc_auc
from holdfast.operators.sessions import rollup_with_feed
from holdfast.operators.splits import DEFAULT_SPLIT, SplitConfig
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import frees_scratch, materialize
from holdfast.plans.sizing import create_local_df, collect_to_local_df

CURRENT, RETRAINED = "current", "retrained"

_FIT_SUMMARY_SCHEMA = (
    "candidate string, slots int, train_sessions bigint, learned boolean"
)


@frees_scratch
def refresh_model(
    log: DataFrame,
    feed: DataFrame,
    output: str,
    split: SplitConfig = DEFAULT_SPLIT,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Publish a `comparison` of a model trained on `log` and one trained on `log` plus `feed`.

    Both are evaluated on new sessions from the log's test users, who are held out from both. They
    are saved as `current` and `retrained`, and the one with the higher AUC becomes the latest
    version of `output/model`, which scoring jobs should load. Ties keep the current model.
    """
    spark = log.sparkSession
    current_examples = TrainingSet.of(build_examples(log, split, horizon))
    updated_examples = build_examples_from_sessions(
        rollup_with_feed(log, feed, FEATURE_COUNTERS), None, horizon
    )
    test_users = current_examples.test.frame.select("user_id", "side").distinct()
    sessions = materialize(
        skew_safe_join(updated_examples.sessions, test_users, ["user_id"], "left")
    )
    retrain_examples = replace(
        updated_examples, sessions=sessions.where(col("side").isNull())
    )
    training_sets = {
        CURRENT: current_examples.train,
        RETRAINED: TrainingSet.of(retrain_examples),
    }

    def fit_and_save(name: str) -> tuple:
        examples = training_sets[name]
        examples.fit(logistic_regression()).save(spark, f"{output}/{name}")
        return (
            name,
            examples.layout.width,
            examples.frame.count(),
            examples.has_both_classes(),
        )

    fit_summary = create_local_df(
        spark, map_concurrently(spark, fit_and_save, training_sets), _FIT_SUMMARY_SCHEMA
    )
    models = {
        name: SessionModel.load(spark, f"{output}/{name}") for name in training_sets
    }
    test_sessions = sessions.where(col("side").isNotNull() & col("is_new"))
    scores = [
        model.score(test_sessions).select(
            lit(name).alias("model_name"), "churn", "score"
        )
        for name, model in models.items()
    ]
    aucs = roc_auc(reduce(DataFrame.union, scores)).withColumnRenamed(
        "model_name", "candidate"
    )
    comparison = collect_to_local_df(
        fit_summary.join(aucs, "candidate", "left").selectExpr(
            *("candidate", "slots", "train_sessions"),
            "coalesce(positives + negatives, 0) AS test_sessions",
            "coalesce(positives, 0) AS test_churn",
            "if(learned, auc, NULL) AS auc",
        ),
        len(models),
        "candidates",
    )
    best_candidate = (
        comparison.orderBy(desc_nulls_last("auc"), "candidate").first().candidate
    )
    models[best_candidate].save(spark, f"{output}/model")
    report = comparison.withColumn("serving", col("candidate") == best_candidate)
    return publish(spark, output, {"comparison": report})["comparison"]
