"""K-fold cross-validation with folds grouped by user. Test sessions are excluded."""

import math
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, ProbabilisticClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from holdfast.functions.rates import CONFUSION_COLUMNS
from holdfast.models.training import TrainingSet, extract_churn_score
from holdfast.operators.evaluation import evaluate, summarize_folds
from holdfast.operators.splits import DEFAULT_SPLIT
from holdfast.plans.concurrency import concurrent_jobs, map_concurrently
from holdfast.plans.scratch import frees_scratch, checkpoint_partitions
from holdfast.plans.sizing import (
    create_local_df,
    collect_to_local_df,
    storage_memory_bytes,
)

Candidates = Mapping[str, ProbabilisticClassifier]

BY_CANDIDATE = ("candidate",)

HELD_OUT_COLUMNS = ("session_id", "user_id", "fold", "activity_date", "level", "churn")

# The fraction of executor storage memory that concurrent fits may use to cache their input.
CACHE_FRACTION = 0.5

# Task launch overhead dominates a logistic regression iteration over one partition, so concurrent
# fits coalesce to this many rows per task. Tree models are excluded as they sample per partition.
LOGISTIC_TASK_ROWS = 500_000

_BYTES_PER_SLOT = 8


class FittedFold(NamedTuple):
    """The `models` fitted on the other folds, and the held-out `sessions` with the same scaling."""

    models: dict[str, Model]
    sessions: DataFrame

    def only(self, names: Iterable[str]) -> "FittedFold":
        return self._replace(models={name: self.models[name] for name in names})


def cross_validate(
    examples: TrainingSet, candidates: Candidates, folds: int = DEFAULT_SPLIT.folds
) -> DataFrame:
    """Return validation metrics per `candidate` and `fold`, training on the other folds.

    Each fold is standardized once for all candidates, candidates that would produce identical
    models share one fit, and all models are evaluated in a single query.
    """
    return judge_folds(fit_folds(examples, candidates, folds))


@frees_scratch
def judge_folds(fitted_folds: Sequence[FittedFold]) -> DataFrame:
    """Compute the `cross_validate` metrics from the output of `fit_folds`."""
    spark = fitted_folds[0].sessions.sparkSession
    scores, lookup_rows = [], []
    for fold, (models, sessions) in enumerate(fitted_folds):
        unique_models = list(dict.fromkeys(models.values()))
        scores.append(
            _score_with_models(
                dict(enumerate(unique_models)), sessions, ["fold", "churn"]
            )
        )
        lookup_rows += [
            (name, fold, unique_models.index(model)) for name, model in models.items()
        ]
    model_lookup = create_local_df(
        spark, lookup_rows, "candidate string, fold int, model int"
    )
    train_count = F.sum("sessions").over(Window.partitionBy("candidate")) - col(
        "sessions"
    )
    model_metrics = evaluate(reduce(DataFrame.union, scores), ["fold", "model"])
    metrics = (
        model_lookup.join(model_metrics, ["fold", "model"], "left")
        .fillna(0, subset=["sessions", *CONFUSION_COLUMNS])
        .withColumn("fit_sessions", train_count)
        .select(
            "candidate",
            "fold",
            "fit_sessions",
            *CONFUSION_COLUMNS,
            "auc",
            "weighted_f1",
        )
    )
    return collect_to_local_df(metrics, len(lookup_rows), "fold results")


def held_out_scores(
    examples: TrainingSet, candidates: Candidates, folds: int = DEFAULT_SPLIT.folds
) -> DataFrame:
    """Return the out-of-fold `score` for each `model_name` and training session."""
    return score_folds(fit_folds(examples, candidates, folds))


def score_folds(fitted_folds: Sequence[FittedFold]) -> DataFrame:
    """Compute `held_out_scores` from the output of `fit_folds`."""
    scores = [
        _score_with_models(models, sessions, HELD_OUT_COLUMNS)
        for models, sessions in fitted_folds
    ]
    return reduce(DataFrame.union, scores).select(
        col("model").alias("model_name"), *HELD_OUT_COLUMNS, "score"
    )


def concurrent_fits(examples: TrainingSet) -> int:
    """Return how many fits can run concurrently when each caches its own copy of the vectors."""
    spark = examples.frame.sparkSession
    bytes_per_fit = max(1, examples.size * examples.layout.width * _BYTES_PER_SLOT)
    return max(
        1,
        min(
            concurrent_jobs(spark),
            int(CACHE_FRACTION * storage_memory_bytes(spark) / bytes_per_fit),
        ),
    )


def with_cv_summary(fold_metrics: DataFrame) -> DataFrame:
    """Join each candidate's metric means and standard deviations to its `cross_validate` rows."""
    return fold_metrics.join(
        summarize_folds(fold_metrics, BY_CANDIDATE), list(BY_CANDIDATE)
    )


def cross_validate_estimator(
    sessions: DataFrame,
    estimator: Estimator,
    evaluators: Mapping[str, Evaluator],
    folds: int = DEFAULT_SPLIT.folds,
    label_col: str = "label",
) -> DataFrame:
    """Cross-validate any MLlib estimator, such as a pipeline with its own feature stages.

    `sessions` needs a `fold` column and is read many times, so it should be materialized. Returns
    one row per `fold` and `metric`, with its `value` and the metric's `mean_value` over the folds.
    Values are null if a fold is empty or its training data has fewer than two `label_col` classes.
    """

    def evaluate_fold(fold: int) -> list[tuple]:
        train_df, validation_df = (
            sessions.where(f"fold {op} {fold}") for op in ("!=", "=")
        )
        train_count, num_classes = train_df.agg(
            count("*"), count_distinct(label_col)
        ).first()
        row_counts = train_count, validation_df.count()
        if num_classes < 2 or not all(row_counts):
            return [(fold, name, *row_counts, None) for name in evaluators]
        predictions = estimator.copy().fit(train_df).transform(validation_df)
        return [
            (fold, name, *row_counts, evaluator.copy().evaluate(predictions))
            for name, evaluator in evaluators.items()
        ]

    spark = sessions.sparkSession
    rows = [
        row
        for fold_rows in map_concurrently(spark, evaluate_fold, range(folds))
        for row in fold_rows
    ]
    schema = "fold int, metric string, fit_sessions bigint, validate_sessions bigint, value double"
    mean = avg("value").over(Window.partitionBy("metric"))
    return create_local_df(spark, rows, schema).withColumn("mean_value", mean)


def fit_folds(
    examples: TrainingSet, candidates: Candidates, folds: int
) -> list[FittedFold]:
    """For each fold, fit every candidate on the other folds.

    Folds run sequentially unless the available parallelism exceeds what a single fold can use.
    """
    spark = examples.frame.sparkSession
    groups = sorted(_group_candidates(candidates), key=_fit_cost_sort_key)
    parallelism = concurrent_fits(
        replace(examples, size=examples.size * (folds - 1) // folds)
    )

    def prepare_fold(fold: int) -> tuple[DataFrame, DataFrame]:
        train_set = examples.where(col("fold") != fold).or_blank()
        scaler = train_set.fit()
        # Truncate the lineage: each fit reads this twice and serializes it on every iteration.
        train_df = checkpoint_partitions(
            scaler.transform(train_set.frame).select("features", "label")
        )
        return train_df, scaler.transform(examples.where(col("fold") == fold).frame)

    def fit_group(job: tuple[Candidates, DataFrame]) -> dict[str, Model]:
        group, train_df = job
        if parallelism > 1 and all(
            isinstance(c, LogisticRegression) for c in group.values()
        ):
            train_df = train_df.coalesce(
                max(1, math.ceil(examples.size / LOGISTIC_TASK_ROWS))
            )
        return _fit_candidate_group(group, train_df)

    @frees_scratch
    def fit_fold_batch(fold_ids: Sequence[int]) -> list[FittedFold]:
        train_dfs, validation_dfs = zip(
            *map_concurrently(spark, prepare_fold, fold_ids)
        )
        group_models = map_concurrently(
            spark, fit_group, product(groups, train_dfs), parallelism
        )
        return [
            FittedFold(dict(ChainMap(*group_models[index :: len(fold_ids)])), sessions)
            for index, sessions in enumerate(validation_dfs)
        ]

    if parallelism > max(len(groups), folds - 1):
        return fit_fold_batch(range(folds))
    return [
        fitted_fold for fold in range(folds) for fitted_fold in fit_fold_batch([fold])
    ]


def _fit_cost_sort_key(group: Candidates) -> tuple:
    """Return a sort key that schedules slow fits first to avoid stragglers."""
    classifier = next(iter(group.values()))
    if not isinstance(classifier, LogisticRegression):
        return ()
    return classifier.getRegParam() > 0, -classifier.getMaxIter()


def _group_candidates(candidates: Candidates) -> list[Candidates]:
    """Group the logistic regressions that are likely to produce the same model.

    Regularized models converge early, so they are grouped regardless of `maxIter`.
    Unregularized models tend to run until `maxIter`, so they are better fitted concurrently.
    """
    groups: dict[object, dict] = defaultdict(dict)
    for name, classifier in candidates.items():
        group_key: object = name
        if isinstance(classifier, LogisticRegression):
            params = {
                p.name: repr(value) for p, value in classifier.extractParamMap().items()
            }
            if classifier.getRegParam() > 0:
                del params["maxIter"]
            group_key = frozenset(params.items())
        groups[group_key][name] = classifier
    return list(groups.values())


def _fit_candidate_group(group: Candidates, train_df: DataFrame) -> dict[str, Model]:
    """Fit in ascending `maxIter` order, refitting only if the previous fit reached its limit."""
    if len(group) == 1:
        return {
            name: classifier.copy().fit(train_df) for name, classifier in group.items()
        }
    models, model = {}, None
    for name, classifier in sorted(
        group.items(), key=lambda item: item[1].getMaxIter()
    ):
        max_iter = classifier.getMaxIter()
        if (
            model is None
            or model.getMaxIter() <= model.summary.totalIterations < max_iter
        ):
            model = classifier.copy().fit(train_df)
        models[name] = model
    return models


def _score_with_models(
    models: Mapping[int | str, Model], sessions: DataFrame, kept: Sequence[str]
) -> DataFrame:
    """Score sessions with all models in a single scan, returning a row per session and `model`."""
    scores = []
    for index, (name, model) in enumerate(models.items()):
        column = f"probability_{index}"
        model.setProbabilityCol(column).setRawPredictionCol("").setPredictionCol("")
        sessions = model.transform(sessions)
        scores.append(
            struct(lit(name).alias("model"), extract_churn_score(column).alias("score"))
        )
    return sessions.select(*kept, inline(array(*scores)))
