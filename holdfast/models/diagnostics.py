"""Model diagnostics: regularization paths, boosting curves, leakage ablations and explanations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    expr,
    lit,
    negative,
    posexplode,
    sort_array,
    transform,
    zip_with,
)

from holdfast.models.classifiers import logistic_regression
from holdfast.models.encoding import STATUS_FEATURES
from holdfast.models.training import (
    UNSCALED_COLUMN,
    SessionModel,
    TrainingSet,
    extract_churn_score,
)
from holdfast.operators.evaluation import evaluate
from holdfast.operators.roc import area_under_curve, with_roc_points, count_by_score
from holdfast.operators.splits import TEST, TRAIN
from holdfast.plans.concurrency import map_concurrently
from holdfast.plans.sizing import create_local_df

# Features that leak the label by counting all session events, including cancellation pages.
LEAKING_FEATURES = (*STATUS_FEATURES, "item_in_session")

# Features that depend on sessions later than the one they describe.
LOOKAHEAD_FEATURES = (
    "avg_session_length",
    "total_sessions",
    "avg_songs_per_session",
    "deviation_from_avg_length",
    "deviation_from_avg_songs",
    "normalized_length",
    "avg_session_interval",
    "stddev_session_interval",
)

# Maps each feature set name to the features it excludes.
ABLATIONS = {
    "all": (),
    "no_totals": LEAKING_FEATURES,
    "no_future": (*LEAKING_FEATURES, *LOOKAHEAD_FEATURES),
}

_REGULARIZATION_PATH_SCHEMA = "reg_param double, elastic_net double, feature string, coefficient double, objective double"


def regularization_path(
    examples: TrainingSet,
    reg_params: Sequence[float] = (0.01, 0.1),
    elastic_nets: Sequence[float] = (0.0, 0.5),
) -> DataFrame:
    """Return the converged coefficients and objective for each regularization setting.

    The result is empty unless both classes are present.
    """
    spark = examples.frame.sparkSession
    if not examples.has_both_classes():
        return create_local_df(spark, [], _REGULARIZATION_PATH_SCHEMA)
    scaled = examples.fit().transform(examples.frame)
    names = [*examples.layout.names, "intercept"]

    def fit_coefficients(params: tuple[float, float]) -> list[tuple]:
        reg_param, l1_ratio = params
        estimator = LogisticRegression(
            regParam=reg_param, elasticNetParam=l1_ratio, maxIter=1_000, tol=1e-9
        )
        model = estimator.fit(scaled)
        weights = [*model.coefficients.toArray(), model.intercept]
        objective = model.summary.objectiveHistory[-1]
        return [
            (*params, *pair, objective) for pair in zip(names, weights, strict=True)
        ]

    results = map_concurrently(
        spark, fit_coefficients, product(reg_params, elastic_nets)
    )
    return create_local_df(
        spark, [row for rows in results for row in rows], _REGULARIZATION_PATH_SCHEMA
    )


def boosting_curve(model: SessionModel, examples: TrainingSet) -> DataFrame:
    """Compute log loss and AUC on the train and test splits after each boosting round."""
    group_keys = ["side", "rounds"]
    log_loss_sql = (
        "-sum(churned * ln(score) + retained * log1p(-score)) / sum(churned + retained)"
    )
    curve = (
        with_roc_points(
            count_by_score(_staged_scores(model, examples), group_keys), group_keys
        )
        .groupBy(group_keys)
        .agg(expr(log_loss_sql).alias("log_loss"), area_under_curve().alias("auc"))
    )
    stages = product((TRAIN, TEST), range(1, len(model.classifier.treeWeights) + 1))
    all_stages = create_local_df(curve.sparkSession, stages, "side string, rounds int")
    return all_stages.join(curve, group_keys, "left")


def run_ablation(
    examples: TrainingSet, ablations: Mapping[str, Sequence[str]] = ABLATIONS
) -> DataFrame:
    """Train a logistic regression on each `feature_set` and return its test metrics."""
    spark = examples.frame.sparkSession
    subsets = {name: examples.without(excluded) for name, excluded in ablations.items()}

    def fit_and_score(name: str) -> DataFrame:
        model = subsets[name].train.fit(logistic_regression())
        scored = model.score(subsets[name].test.frame)
        return scored.select(lit(name).alias("feature_set"), "churn", "score")

    scores = reduce(DataFrame.union, map_concurrently(spark, fit_and_score, subsets))
    vector_sizes = [(name, subset.layout.width) for name, subset in subsets.items()]
    return (
        create_local_df(spark, vector_sizes, "feature_set string, slots int")
        .join(evaluate(scores, ["feature_set"]), "feature_set", "left")
        .select("feature_set", "slots", "auc", "weighted_f1")
    )


def explain_scores(
    model: SessionModel, sessions: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the `top_k` features that most increase each session's logistic score, one per row.

    A feature's `contribution` is its coefficient times its standardized value. Ties are broken by
    name. A session's contributions, `other_contributions` and the intercept sum to the log odds of
    its `score`.
    """
    weights = lit(model.classifier.coefficients.toArray())
    contributions = zip_with(
        weights, vector_to_array("features"), lambda w, value: w * value
    )
    slots = arrays_zip(
        transform(contributions, negative).alias("negated"),
        lit(model.layout.names).alias("feature"),
        vector_to_array(UNSCALED_COLUMN).alias("feature_value"),
    )
    ranked = model.transform(sessions).select(
        "session_id",
        "user_id",
        extract_churn_score("probability").alias("score"),
        sort_array(slots).alias("slots"),
    )
    remaining = F.slice("slots.negated", top_k + 1, model.layout.width)
    return (
        ranked.withColumn(
            "rest", aggregate(remaining, lit(0.0), lambda acc, x: acc - x)
        )
        .select("*", posexplode(F.slice("slots", 1, top_k)).alias("place", "slot"))
        .select(
            "session_id",
            "user_id",
            "score",
            (col("place") + 1).alias("reason_rank"),
            "slot.feature",
            "slot.feature_value",
            (0.0 - col("slot.negated")).alias("contribution"),
            col("rest").alias("other_contributions"),
        )
    )


def _staged_scores(model: SessionModel, examples: TrainingSet) -> DataFrame:
    """Compute each session's `score` after every boosting round in a single scan."""
    gbt_model = model.classifier
    sessions = model.transform(examples.frame).select(
        "side", "churn", "features", "probability"
    )
    margin, scores = lit(0.0), []
    for tree_index, (tree, weight) in enumerate(
        zip(gbt_model.trees[:-1], gbt_model.treeWeights)
    ):
        column = f"margin_{tree_index}"
        predictions = tree.setPredictionCol(column).transform(sessions)
        sessions = predictions.withColumn(column, margin + col(column) * weight)
        margin = col(column)
        scores.append(expr(f"1 / (1 + exp(-2 * {column}))"))
    # Use the model's own output for the last stage so that near-ties are ranked identically.
    stages = posexplode(array(*scores, extract_churn_score("probability"))).alias(
        "index", "score"
    )
    return sessions.select("side", "churn", stages).withColumn(
        "rounds", col("index") + 1
    )
