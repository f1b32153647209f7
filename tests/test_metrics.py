"""Worked examples for ROC curves, thresholds and revenue, plus error bounds of approximations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector

from holdfast.functions.money import Offer
from holdfast.operators import evaluation, retention, roc, sketches, uncertainty
from holdfast.operators.calibration import fit_isotonic_bins
from holdfast.plans.sizing import create_local_df
from holdfast.queries import log, log_sql, scores, scores_sql, sessions_sql, vectors
from tests import brute_force
from tests.builders import make_outcomes_df
from tests.compare import collect_records, run_sql, table


def make_confusion_counts_df(spark, *rows):
    return create_local_df(spark, rows, "tp bigint, fp bigint, tn bigint, fn bigint")


def test_extracts_score_from_arrays_and_mllib_vectors(spark):
    array_df = create_local_df(
        spark, [([0.25, 0.75],), ([1.0],)], "probability array<double>"
    )
    vector_df = array_df.withColumn("probability", array_to_vector("probability"))
    for scored_df in (array_df, vector_df):
        assert table(roc.with_score(scored_df), "score") == [(None,), (0.75,)]


def test_thresholds_and_benefits_with_tied_scores(spark):
    outcomes_df = make_outcomes_df(
        spark, [0.9, 0.8, 0.6, 0.3, 0.1], [0.7, 0.6, 0.4, 0.2, 0.05]
    )
    benefits_df = retention.with_benefits(
        roc.recall_thresholds(outcomes_df, targets=[60, 70, 100])
    )
    columns = (
        "target_pct",
        "auc",
        "threshold",
        "tp",
        "fp",
        "short_term_benefit",
        "ltv_benefit",
    )
    assert table(benefits_df, *columns) == [
        (60, 0.66, 0.6, 3, 2, -5, pytest.approx(517.81, abs=0.005)),
        (70, 0.66, 0.3, 4, 3, -10, pytest.approx(687.08, abs=0.005)),
        (100, 0.66, 0.1, 5, 4, -15, pytest.approx(856.35, abs=0.005)),
    ]


def test_intermediate_roc_points_are_dropped_by_default(spark):
    outcomes_df = make_outcomes_df(spark, [0.9, 0.8, 0.7, 0.6], [0.1])
    assert table(roc.recall_thresholds(outcomes_df, targets=[70]), "threshold") == [
        (0.6,)
    ]
    full_curve_thresholds_df = roc.recall_thresholds(
        outcomes_df, targets=[70], drop_intermediate=False
    )
    assert table(full_curve_thresholds_df, "threshold") == [(0.7,)]


def test_rejects_out_of_range_recall_target(spark):
    with pytest.raises(ValueError, match="percentages"):
        roc.recall_thresholds(make_outcomes_df(spark, [0.9], []), targets=[120])


def test_weighted_metrics_from_confusion_counts(spark):
    metrics = collect_records(
        evaluation.with_weighted_metrics(
            make_confusion_counts_df(spark, (9, 3, 336, 5))
        )
    )[0]
    actual = [metrics[f"weighted_{name}"] for name in ("f1", "precision", "recall")]
    assert actual == pytest.approx([0.9765, 0.9760, 0.9773], abs=5e-5)


def test_revenue_from_confusion_counts(spark):
    counts_df = make_confusion_counts_df(
        spark, (9, 0, 339, 5), (10, 27, 312, 4), (14, 226, 113, 0)
    )
    revenue_columns = ("offer_spend", "revenue", "no_action_revenue", "gain")
    assert table(retention.with_revenue(counts_df), *revenue_columns) == [
        (90, 5_130, 5_085, 45),
        (370, 4_865, 5_085, -220),
        (2_400, 2_895, 5_085, -2_190),
    ]


def test_benefits_use_custom_offer_terms(spark):
    offer = Offer(
        monthly_price=20, retention_cost=1, lifetime_months=6, annual_rate=0.0
    )
    benefits_df = retention.with_benefits(
        make_confusion_counts_df(spark, (2, 3, 0, 0)), offer
    )
    assert table(benefits_df, "short_term_benefit", "ltv_benefit") == [(35, 237.0)]


def test_auc_handles_pair_counts_exceeding_int64(spark):
    rows = [("m", 0.9, 3 * 10**12, 10**12), ("m", 0.1, 10**12, 3 * 10**12)]
    schema = "model_name string, score double, churned bigint, retained bigint"
    roc_df = roc.with_roc_points(create_local_df(spark, rows, schema))
    assert roc_df.agg(roc.area_under_curve()).first()[0] == 0.75


def test_metrics_match_mllib(spark):
    rng = np.random.default_rng(0)
    outcomes_df = make_outcomes_df(
        spark, rng.beta(3, 2, 300).round(2), rng.beta(2, 3, 900).round(2)
    )
    actual = collect_records(evaluation.evaluate(outcomes_df))[0]
    predictions_df = outcomes_df.selectExpr(
        "double(churn) AS label",
        "score AS rawPrediction",
        "double(score > 0.5) AS prediction",
    )
    assert actual["auc"] == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(predictions_df)
    )
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions_df)
    assert actual["weighted_f1"] == pytest.approx(f1)


@pytest.mark.parametrize(
    "shape",
    [
        lambda x: x,
        lambda x: 0.5 + x * 1e-9,
        lambda x: x.round(1),
        lambda x: np.maximum(x, 0.6),
    ],
    ids=["spread", "crowded", "few values", "one heavy tie"],
)
def test_approx_auc_is_within_error_bound(spark, shape):
    rng = np.random.default_rng(1)
    churned = shape(rng.beta(3, 2, 1_500))
    retained = shape(rng.beta(2, 3, 20_000))
    labels = np.repeat([1, 0], [len(churned), len(retained)])
    exact_auc = brute_force.auc(labels, np.concatenate([churned, retained]))
    estimate_df = sketches.approx_auc(make_outcomes_df(spark, churned, retained))
    assert table(estimate_df, "positives", "negatives", "auc") == [
        (1_500, 20_000, pytest.approx(exact_auc, abs=0.0025))
    ]


def test_approx_auc_handles_edge_case_models(spark, messy_dir):
    exact = {row["model_name"]: row for row in run_sql(messy_dir, scores_sql.ROC_AUC)}
    estimates = {
        row["model_name"]: row
        for row in collect_records(scores.approx_roc_auc(spark, messy_dir))
    }
    assert estimates == {
        name: pytest.approx(row, abs=0.0025) for name, row in exact.items()
    }


def assert_quantile(values: list[float], estimate: float, quantile: float) -> None:
    rank_tolerance = 0.001 * len(values) + 1
    assert any(value == pytest.approx(estimate) for value in values)
    assert (
        sum(value <= estimate for value in values)
        >= quantile * len(values) - rank_tolerance
    )
    assert (
        sum(value < estimate for value in values)
        <= quantile * len(values) + rank_tolerance
    )


def test_approx_thresholds_meet_recall_targets(spark, messy_dir):
    churned = run_sql(messy_dir, f"{scores_sql.OUTCOMES} AND churn = 1")
    estimates = collect_records(scores.approx_threshold_for_tpr(spark, messy_dir))
    assert len(estimates) == 5 * len({row["model_name"] for row in churned})
    for row in estimates:
        values = [
            outcome["score"]
            for outcome in churned
            if outcome["model_name"] == row["model_name"]
        ]
        assert row["positives"] == len(values)
        assert_quantile(values, row["threshold"], 1 - row["target_pct"] / 100)


def test_approx_quantiles_are_within_rank_tolerance(spark, messy_dir):
    labelled_rows = run_sql(messy_dir, sessions_sql.LABELLED_SESSIONS)
    estimates = collect_records(vectors.approx_session_quantiles(spark, messy_dir))
    assert len(estimates) == 2 * 4 * 5
    for row in estimates:
        values = [
            session[row["feature"]]
            for session in labelled_rows
            if session["churn"] == row["churn"]
        ]
        assert row["sessions"] == len(values)
        assert_quantile(values, row["estimate"], row["pct"] / 100)


def test_approx_cardinalities_are_within_tolerance(
    spark, messy_dir, empty_dir, data_root
):
    for data_dir in (messy_dir, empty_dir, str(data_root / "sf0.1")):
        exact = sorted(
            tuple(row.values())
            for row in run_sql(data_dir, log_sql.EXACT_CARDINALITIES)
        )
        estimates_df = log.approx_column_cardinality(spark, data_dir)
        assert table(estimates_df, *estimates_df.columns) == [
            (*fields, pytest.approx(distinct_count, rel=0.04))
            for *fields, distinct_count in exact
        ]


def test_calibration_matches_out_of_fold_isotonic_regression(
    spark, messy_dir, either_size
):
    rows = collect_records(scores.calibrate_scores(spark, messy_dir))
    assert len(rows) == len(run_sql(messy_dir, "SELECT fold FROM scored_sessions"))
    valid_rows = [
        row for row in rows if row["churn"] in (0, 1) and row["score"] is not None
    ]
    for model, fold in {(row["model_name"], row["fold"]) for row in rows}:
        train_rows = [
            r for r in valid_rows if r["model_name"] == model and r["fold"] != fold
        ]
        train_data = np.array([(row["churn"], row["score"]) for row in train_rows])
        fit = brute_force.fit_isotonic(*train_data.T) if train_rows else None
        for row in rows:
            if (row["model_name"], row["fold"]) == (model, fold):
                expected = (
                    None
                    if None in (fit, row["score"])
                    else np.interp(row["score"], *fit)
                )
                assert row["calibrated"] == pytest.approx(expected)


def test_convex_hull_of_multi_segment_curve_matches_isotonic_fit(spark):
    rng = np.random.default_rng(0)
    probabilities = rng.random(4_000)
    labels = (rng.random(4_000) < probabilities).astype(int)
    outcomes_df = make_outcomes_df(
        spark, probabilities[labels == 1], probabilities[labels == 0]
    )
    bins_df = fit_isotonic_bins(roc.count_by_score(outcomes_df), roc.BY_MODEL)
    distinct_scores, fitted_rates = brute_force.fit_isotonic(labels, probabilities)
    rates, first_indices = np.unique(fitted_rates, return_index=True)
    assert table(bins_df, "lowest", "rate") == list(
        zip(distinct_scores[first_indices], rates)
    )


def test_standard_errors_match_bootstrap_even_with_user_skew(spark):
    rng = np.random.default_rng(0)
    users_by_model = {
        "even": rng.integers(1_000, size=6_000),
        "shared": rng.integers(1_500, size=6_000),
    }
    users_by_model["shared"][users_by_model["shared"] >= 1_000] = 0
    labels = rng.integers(2, size=6_000)
    noise = rng.random(6_000)
    scores_by_model = {
        name: (noise + 0.4 * labels * (users > 0)) / 2
        for name, users in users_by_model.items()
    }
    rows = [
        ("constant", "a", 0, 0.5),
        ("constant", "b", 1, 0.5),
        ("one class", "a", 1, 0.5),
    ]
    for name, users in users_by_model.items():
        rows += zip([name] * 6_000, map(str, users), labels, scores_by_model[name])
    schema = "model_name string, user_id string, churn int, score double"
    errors_df = uncertainty.campaign_standard_errors(
        create_local_df(spark, rows, schema), targets=[60]
    )
    constant_row, *model_rows = collect_records(errors_df.orderBy("model_name"))
    assert constant_row["auc_error"] == 0
    for row, (name, users) in zip(model_rows, users_by_model.items(), strict=True):
        distinct_users, user_indices = np.unique(users, return_inverse=True)
        bootstrap_weights = rng.multinomial(
            len(distinct_users), [1 / len(distinct_users)] * len(distinct_users), 600
        )[:, user_indices]
        gains = (scores_by_model[name] >= row["threshold"]) * (15 * labels - 10)
        aucs = [
            brute_force.weighted_auc(labels, scores_by_model[name], weights)
            for weights in bootstrap_weights
        ]
        assert (row["users"], row["short_term_benefit"]) == (
            len(distinct_users),
            gains.sum(),
        )
        assert row["auc_error"] == pytest.approx(np.std(aucs), rel=0.12)
        assert row["benefit_error"] == pytest.approx(
            np.std(bootstrap_weights @ gains), rel=0.12
        )
