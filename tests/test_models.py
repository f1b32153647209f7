"""Test the models against brute-force fits on the same examples, and on degenerate datasets."""

from dataclasses import replace
from threading import Barrier, Lock
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler

from holdfast.functions.times import WEEK_MS
from holdfast.jobs.model_selection import write_held_out_scores
from holdfast.models import classifiers, diagnostics, selection, validation
from holdfast.models.backtest import backtest
from holdfast.models.classifiers import LogisticSetting
from holdfast.models.encoding import FeatureLayout
from holdfast.models.examples import build_examples
from holdfast.models.training import UNSCALED_COLUMN, SessionModel, TrainingSet
from holdfast.plans.sizing import create_local_df, storage_memory_bytes
from holdfast.queries import log_sql, sessions_sql, vectors_sql
from holdfast.sources.tables import activity_log
from tests import brute_force
from tests.builders import action, make_log_df
from tests.compare import collect_records, run_sql, table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def examples(spark, folder):
    return TrainingSet.of(build_examples(activity_log(spark, folder)))


@pytest.fixture(scope="module")
def known(folder):
    """Return the examples built by the reference SQL as arrays ordered by session ID."""
    rows = run_sql(folder, f"{vectors_sql.TRAINING_EXAMPLES} ORDER BY session_id")
    return SimpleNamespace(
        **{name: np.array([row[name] for row in rows]) for name in rows[0]}
    )


@pytest.fixture(scope="module")
def boosted(examples):
    return examples.train.fit(classifiers.boosted_trees())


def index_by_key(df, *keys: str) -> dict[tuple, dict]:
    return {tuple(row[key] for key in keys): row for row in collect_records(df)}


def predict_scores(model, examples) -> np.ndarray:
    sorted_rows = table(model.score(examples.frame), "session_id", "score")
    return np.array([score for _, score in sorted_rows])


def brute_force_auc(
    reference, train_mask, eval_mask, feature_indices=slice(None), ridge=1e-7
) -> float:
    vectors = reference.features[:, feature_indices]
    scores = brute_force.fit_predict_logistic(
        vectors[train_mask], reference.churn[train_mask], vectors[eval_mask], ridge
    )
    return brute_force.auc(reference.churn[eval_mask], scores)


def brute_force_fold_aucs(reference, ridge) -> list[float]:
    train_mask = reference.side == "train"
    fold_masks = [reference.fold == fold for fold in range(3)]
    return [
        brute_force_auc(reference, train_mask & ~fold_mask, fold_mask, ridge=ridge)
        for fold_mask in fold_masks
    ]


def test_logistic_scores_match_brute_force_fit(examples, known):
    train_mask = known.side == "train"
    vectors = known.features
    expected = brute_force.fit_predict_logistic(
        vectors[train_mask], known.churn[train_mask], vectors
    )
    converged_scores = predict_scores(
        examples.train.fit(LogisticRegression(maxIter=1_000, tol=1e-8)), examples
    )
    assert np.abs(converged_scores - expected).mean() < 0.002

    # The standard model stops at 100 iterations, before converging, but must reach a similar AUC.
    scores = predict_scores(
        examples.train.fit(classifiers.logistic_regression()), examples
    )
    assert scores[train_mask].mean() == pytest.approx(
        known.churn[train_mask].mean(), abs=0.001
    )
    for split_mask in (train_mask, ~train_mask):
        expected_auc = brute_force.auc(known.churn[split_mask], expected[split_mask])
        assert brute_force.auc(
            known.churn[split_mask], scores[split_mask]
        ) == pytest.approx(expected_auc, abs=0.01)


def test_tree_models_rank_held_out_users_well(examples, known, boosted):
    test_mask = known.side == "test"
    for model in (examples.train.fit(classifiers.random_forest()), boosted):
        assert (
            brute_force.auc(
                known.churn[test_mask], predict_scores(model, examples)[test_mask]
            )
            > 0.7
        )


def test_random_forest_is_independent_of_input_partitioning(spark, folder, examples):
    repartitioned = TrainingSet.of(
        build_examples(activity_log(spark, folder).repartition(5))
    )
    first, second = (
        e.train.fit(classifiers.random_forest()) for e in (examples, repartitioned)
    )
    assert predict_scores(first, examples) == pytest.approx(
        predict_scores(second, examples)
    )


def test_multi_partition_fits_are_correct_and_deterministic(
    spark, folder, examples, monkeypatch
):
    monkeypatch.setattr(
        "holdfast.models.training.SMALL_PARTITION_ROWS", examples.size // 3 + 1
    )
    log_df = activity_log(spark, folder)
    partitioned_sets = [
        TrainingSet.of(build_examples(df)) for df in (log_df, log_df.repartition(5))
    ]
    assert (
        partitioned_sets[0].frame.selectExpr("spark_partition_id()").distinct().count()
        == 3
    )
    forest_scores = [
        predict_scores(e.train.fit(classifiers.random_forest()), examples)
        for e in partitioned_sets
    ]
    assert forest_scores[0] == pytest.approx(forest_scores[1])
    ridge = LogisticSetting(reg_param=0.1).classifier()
    expected, actual = (
        predict_scores(e.train.fit(ridge), examples)
        for e in (examples, partitioned_sets[0])
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_only_concurrent_logistic_fits_coalesce_partitions(examples, monkeypatch):
    partition_counts = {LogisticRegression: [], DecisionTreeClassifier: []}
    for classifier_cls in partition_counts:

        def fit_and_count_partitions(self, df, original_fit=classifier_cls._fit):
            partition_counts[type(self)].append(df.rdd.getNumPartitions())
            return original_fit(self, df)

        monkeypatch.setattr(classifier_cls, "_fit", fit_and_count_partitions)
    repartitioned = replace(
        examples, frame=examples.frame.repartition(10, "session_id"), size=600_000
    )
    logistic = LogisticRegression(maxIter=1)
    tree = DecisionTreeClassifier(maxDepth=1)
    validation.held_out_scores(repartitioned, {"logistic": logistic, "tree": tree})
    repartitioned.train.fit(logistic)
    assert partition_counts == {
        LogisticRegression: [2, 2, 2, 10],
        DecisionTreeClassifier: [10] * 3,
    }


def test_fit_concurrency_is_limited_by_storage_memory(spark, examples, monkeypatch):
    max_cached_rows = (
        validation.CACHE_FRACTION
        * storage_memory_bytes(spark)
        / (8 * examples.layout.width)
    )
    training_sets = [
        replace(examples, size=int(num_rows))
        for num_rows in (examples.size, max_cached_rows / 4.5, max_cached_rows * 9)
    ]
    assert list(map(validation.concurrent_fits, training_sets)) == [16, 4, 1]

    lock = Lock()
    original_fit = LogisticRegression._fit

    def fit_exclusively(self, df):
        assert lock.acquire(blocking=False)
        try:
            return original_fit(self, df)
        finally:
            lock.release()

    monkeypatch.setattr(LogisticRegression, "_fit", fit_exclusively)
    grid = classifiers.logistic_grid([9.0, 0.1], elastic_nets=[0.5], max_iters=[3])
    assert selection.tune(training_sets[-1], grid).best_index == 1


def test_folds_share_concurrency_limit_and_start_longest_fits_first(
    examples, monkeypatch
):
    started_max_iters = []
    barrier = Barrier(4, timeout=20)

    def fake_fit(self, df):
        started_max_iters.append(self.getMaxIter())
        if len(started_max_iters) <= barrier.parties:
            barrier.wait()
        return self.getMaxIter(), df.count()

    monkeypatch.setattr(LogisticRegression, "_fit", fake_fit)
    monkeypatch.setattr(validation, "concurrent_jobs", lambda spark: barrier.parties)
    candidates = {
        "short": LogisticRegression(maxIter=2),
        "long": LogisticRegression(maxIter=9),
    }
    fitted_folds = validation.fit_folds(examples, candidates, 3)
    assert sorted(started_max_iters[:4]) == [2, 9, 9, 9]
    for fold, (models, _) in enumerate(fitted_folds):
        train_count = examples.frame.where(f"fold != {fold}").count()
        assert models == {"short": (2, train_count), "long": (9, train_count)}


def test_tuning_matches_brute_force_and_reuses_equivalent_fits(
    examples, known, monkeypatch
):
    fit_calls = []
    original_fit = LogisticRegression._fit
    monkeypatch.setattr(
        LogisticRegression,
        "_fit",
        lambda self, df: fit_calls.append(self) or original_fit(self, df),
    )
    grid = classifiers.logistic_grid(
        [10.0, 0.01], elastic_nets=[0], max_iters=[1, 99, 200]
    )
    tuning = selection.tune(examples, grid)

    assert (
        sorted(classifier.getMaxIter() for classifier in fit_calls)
        == [1] * 6 + [99] * 6
    )
    mean_aucs = dict(table(tuning.settings, "grid_index", "mean_auc"))
    strong_reg_aucs, weak_reg_aucs = (
        brute_force_fold_aucs(known, ridge) for ridge in (10.0, 0.01)
    )
    assert (
        mean_aucs[1]
        == mean_aucs[2]
        == pytest.approx(np.mean(strong_reg_aucs), abs=1e-3)
    )
    assert mean_aucs[4] == mean_aucs[5] == max(mean_aucs.values())
    assert (tuning.best_index, tuning.best) == (4, grid[4])
    fold_metrics = collect_records(
        tuning.fold_metrics.where("candidate = 'grid_4'").orderBy("fold")
    )
    assert [row["auc"] for row in fold_metrics] == pytest.approx(
        weak_reg_aucs, abs=1e-3
    )
    for row in fold_metrics:
        eval_count = row["tp"] + row["fp"] + row["tn"] + row["fn"]
        assert eval_count == np.sum(known.fold == row["fold"])
        assert eval_count + row["fit_sessions"] == np.sum(known.side == "train")


def test_held_out_scores_share_fits_with_tuning(examples, tmp_path, monkeypatch):
    setting = LogisticSetting(max_iter=3)
    candidates = {"logistic": setting.classifier()}
    monkeypatch.setattr(
        "holdfast.jobs.model_selection.standard_classifiers", lambda: candidates
    )
    expected = table(
        validation.held_out_scores(examples, candidates), "session_id", "score"
    )
    fit_calls = []
    original_fit = LogisticRegression._fit
    monkeypatch.setattr(
        LogisticRegression,
        "_fit",
        lambda self, df: fit_calls.append(self) or original_fit(self, df),
    )
    stored_df = write_held_out_scores(examples, str(tmp_path), [setting])
    assert len(fit_calls) == 3 + 1
    assert (
        table(stored_df.where("model_name = 'logistic'"), "session_id", "score")
        == expected
    )


def test_classifier_copies_are_evaluated_independently(examples):
    classifier = LogisticSetting(reg_param=0.1, elastic_net=0.5).classifier()
    candidates = {
        "mild": classifier,
        "crushing": classifier.copy({classifier.regParam: 100.0}),
    }
    aucs = table(validation.cross_validate(examples, candidates), "candidate", "auc")
    assert [name for name, auc in aucs if auc == 0.5] == ["crushing"] * 3


def test_invalid_setting_is_rejected_before_fitting():
    with pytest.raises(ValueError, match="not a valid"):
        classifiers.logistic_grid(elastic_nets=[0, 50])


def test_cross_validation_supports_custom_pipeline_and_metrics(spark):
    # Fold 2 inverts the labels of the larger folds, so the model fails only when it is held out.
    rows = [
        (fold, x, float((x > 4) ^ (fold == 2)))
        for fold in (0, 0, 1, 1, 2)
        for x in range(10)
    ]
    sessions_df = create_local_df(
        spark, [*rows, (None, 0, 1.0)], "fold int, x int, label double"
    )
    stages = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    evaluators = {
        "accuracy": MulticlassClassificationEvaluator(metricName="accuracy"),
        "auc": BinaryClassificationEvaluator(),
    }
    result_df = validation.cross_validate_estimator(
        sessions_df, Pipeline(stages=stages), evaluators
    )
    assert table(
        result_df, "metric", "fold", "fit_sessions", "value", "mean_value"
    ) == [
        (metric, *fold, pytest.approx(2 / 3))
        for metric in evaluators
        for fold in [(0, 30, 1.0), (1, 30, 1.0), (2, 40, 0.0)]
    ]


def test_feature_importance_coefficients_reproduce_scores(spark, examples, known):
    model = examples.train.fit(LogisticSetting(0.01, 0.5).classifier())
    importances = collect_records(
        selection.feature_importance(spark, model).orderBy("importance_rank")
    )
    assert importances == sorted(
        importances, key=lambda row: (-abs(row["coefficient"]), row["feature"])
    )
    coefficients = {row["feature"]: row["coefficient"] for row in importances}
    weights = np.array(
        [
            *(coefficients[name] for name in examples.layout.names),
            importances[0]["intercept"],
        ]
    )
    scaled = brute_force.standardize(
        known.features, known.features[known.side == "train"]
    )
    assert brute_force.predict_probabilities(scaled, weights) == pytest.approx(
        predict_scores(model, examples)
    )


def test_regularization_path_satisfies_optimality_conditions(examples, known):
    path = index_by_key(
        diagnostics.regularization_path(examples), "reg_param", "elastic_net", "feature"
    )
    scaled = brute_force.standardize(known.features, known.features)
    for reg_param, elastic_net in [(0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]:
        rows = [
            path[reg_param, elastic_net, name]
            for name in [*examples.layout.names, "intercept"]
        ]
        weights = np.array([row["coefficient"] for row in rows])
        coefficients = weights[:-1]
        l1 = reg_param * elastic_net
        l2 = reg_param * (1 - elastic_net)
        *gradient, intercept_gradient = brute_force.loss_gradient(
            scaled, known.churn, weights
        )
        residual = np.abs(
            gradient + l2 * coefficients + l1 * np.sign(coefficients)
        ) - l1 * (coefficients == 0)
        assert max(*residual, abs(intercept_gradient)) < 1e-5
        loss = brute_force.log_loss(
            known.churn, brute_force.predict_probabilities(scaled, weights)
        )
        penalty = (
            l1 * np.abs(coefficients).sum() + l2 * (coefficients @ coefficients) / 2
        )
        assert rows[0]["objective"] == pytest.approx(loss + penalty)


def test_boosting_curve_final_round_matches_full_model(examples, known, boosted):
    curve = index_by_key(
        diagnostics.boosting_curve(boosted, examples), "side", "rounds"
    )
    assert len(curve) == 40
    assert curve["train", 20]["log_loss"] < curve["train", 1]["log_loss"]
    scores = predict_scores(boosted, examples)
    for split in ("train", "test"):
        labels_and_scores = (
            known.churn[known.side == split],
            scores[known.side == split],
        )
        assert curve[split, 20]["log_loss"] == pytest.approx(
            brute_force.log_loss(*labels_and_scores)
        )
        assert curve[split, 20]["auc"] == pytest.approx(
            brute_force.auc(*labels_and_scores)
        )


def test_ablation_matches_brute_force_with_same_features_excluded(examples, known):
    for row in collect_records(diagnostics.run_ablation(examples)):
        excluded = diagnostics.ABLATIONS[row["feature_set"]]
        feature_indices = [
            i for i, name in enumerate(examples.layout.names) if name not in excluded
        ]
        expected = brute_force_auc(
            known, known.side == "train", known.side == "test", feature_indices
        )
        assert row["slots"] == known.features.shape[1] - len(excluded)
        assert row["auc"] == pytest.approx(expected, abs=0.01)


def test_backtest_is_point_in_time_correct_at_each_cutoff(spark, folder):
    def get_labelled_sessions_before(end_ts: int) -> list[dict]:
        start_times_sql = f"SELECT session_id, ts FROM ({sessions_sql.SESSION_ROLLUP})"
        query = f"FROM ({sessions_sql.LABELLED_SESSIONS}) JOIN ({start_times_sql}) USING (session_id)"
        return run_sql(
            folder,
            log_sql.substitute_activity_log(
                f"FROM activity_log WHERE ts < {end_ts}", query
            ),
        )

    def build_features_and_labels(rows: list[dict], fit_rows: list[dict]) -> tuple:
        categories = {
            (c, row[c]) for row in fit_rows for c in ("gender", "level", "user_agent")
        }
        vectors = [
            [row[name] or 0 for name in FeatureLayout().numeric]
            + [row[c] == v for c, v in categories]
            for row in rows
        ]
        return np.array(vectors, dtype=float), np.array([row["churn"] for row in rows])

    max_ts = run_sql(folder, "SELECT max(ts) AS ts FROM activity_log")[0]["ts"]
    # Regularization makes the optimum unique, so both solvers converge to it.
    ridge = LogisticSetting(reg_param=0.01).classifier()
    for weeks_back, row in enumerate(
        collect_records(backtest(activity_log(spark, folder), ridge, 2)), start=1
    ):
        cutoff = max_ts + 1 - weeks_back * WEEK_MS
        train_rows = get_labelled_sessions_before(cutoff)
        test_rows = [
            session
            for session in get_labelled_sessions_before(cutoff + WEEK_MS)
            if session["ts"] >= cutoff
        ]
        (train, train_labels), (test, test_labels) = build_features_and_labels(
            train_rows, train_rows
        ), build_features_and_labels(test_rows, train_rows)
        scores = brute_force.fit_predict_logistic(train, train_labels, test, ridge=0.01)
        auc = brute_force.auc(test_labels, scores)
        counts = (
            len(train_rows),
            train_labels.sum(),
            len(test_rows),
            test_labels.sum(),
        )
        assert tuple(row.values()) == (
            weeks_back,
            cutoff,
            *counts,
            pytest.approx(auc, abs=0.001),
        )


def test_latest_saved_model_loads_with_identical_scores(
    spark, examples, boosted, tmp_path
):
    examples.train.fit().save(spark, str(tmp_path))
    boosted.save(spark, str(tmp_path))
    loaded = SessionModel.load(spark, str(tmp_path))
    assert loaded.layout == boosted.layout
    assert list(predict_scores(loaded, examples)) == list(
        predict_scores(boosted, examples)
    )


@pytest.mark.parametrize("users", [1, 5], ids=["no training user", "one class"])
def test_degenerate_datasets_still_produce_scores_and_fold_rows(spark, users):
    log_df = make_log_df(spark, [action(str(user), user) for user in range(users)])
    examples = TrainingSet.of(build_examples(log_df))
    candidates = classifiers.standard_classifiers()
    candidates["boosted"].setMaxIter(2)
    for classifier in candidates.values():
        scores = predict_scores(examples.train.fit(classifier), examples)
        assert len(scores) == users and all(scores < 0.5)
    assert (
        table(validation.cross_validate(examples, candidates), "auc") == [(None,)] * 9
    )
    assert diagnostics.regularization_path(examples).isEmpty()
    custom_metrics_df = validation.cross_validate_estimator(
        examples.frame,
        LogisticRegression(featuresCol=UNSCALED_COLUMN),
        {"auc": BinaryClassificationEvaluator()},
    )
    assert table(custom_metrics_df, "value") == [(None,)] * 3
