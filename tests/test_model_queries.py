"""End-to-end tests of the model queries on a log with an injected churn signal and edge cases."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pytest

from holdfast.functions.times import WEEK_MS
from holdfast.queries import models, sessions_sql, vectors, vectors_sql
from holdfast.queries.log_sql import CLEAN_EVENTS, LOG_AND_FEED, substitute_activity_log
from holdfast.schema import CANCEL_PAGE, CONFIRMATION_PAGE
from tests import brute_force
from tests.compare import assert_same_rows, collect_records, run_sql

# Minimum AUC on held-out users for any model that learns the injected churn signal.
GOOD_AUC = 0.7

# Each query runs a full grid search without saturating the cores, so they run concurrently.
TUNING_QUERIES = (
    models.final_model_scores,
    models.grid_search,
    models.feature_importance,
    models.model_selection_job,
    models.score_reasons,
    models.held_out_scores_job,
    models.churn_campaign_job,
    models.new_session_offers_job,
)


@pytest.fixture(scope="module")
def folder(planted_dir):
    return planted_dir


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a function that returns a query's rows, sorted by the first column and cached."""

    def run_query(query) -> list[dict]:
        df = query(spark, folder)
        return collect_records(df.orderBy(df.columns[0]))

    pool = ThreadPoolExecutor(3)
    submit_once = cache(lambda query: pool.submit(run_query, query))

    def get_rows(query) -> list[dict]:
        future = submit_once(query)
        if query in TUNING_QUERIES:
            for tuning_query in TUNING_QUERIES:
                submit_once(tuning_query)
        return future.result()

    yield get_rows
    pool.shutdown(cancel_futures=True)


def get_column_values(rows: list[dict], column: str, **filters) -> np.ndarray:
    return np.array([row[column] for row in rows if filters.items() <= row.items()])


def compute_holdout_auc(scored: list[dict]) -> float:
    return brute_force.auc(
        *(get_column_values(scored, name, side="test") for name in ("churn", "score"))
    )


@pytest.mark.parametrize(
    "query",
    [
        models.logistic_regression,
        models.random_forest,
        models.gradient_boosted_trees,
        models.final_model_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_model_scores_every_session_and_learns_churn_signal(result, folder, query):
    scored = result(query)
    expected = run_sql(
        folder, f"SELECT * EXCLUDE (fold) FROM ({sessions_sql.SESSION_SPLITS})"
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert all(row["prediction"] == (row["score"] > 0.5) for row in scored)
    assert compute_holdout_auc(scored) > GOOD_AUC


def test_model_comparison_matches_cross_validation_and_aggregates_folds(result):
    comparison_rows = result(models.compare_models)
    cv_rows = result(models.cross_validate)
    logistic_aucs = get_column_values(comparison_rows, "auc", model_name="logistic")
    assert sorted(logistic_aucs) == pytest.approx(
        sorted(get_column_values(cv_rows, "auc"))
    )
    assert len(comparison_rows) == 9
    for row in comparison_rows:
        aucs = get_column_values(comparison_rows, "auc", model_name=row["model_name"])
        assert (row["mean_auc"], row["sd_auc"]) == pytest.approx(
            (aucs.mean(), aucs.std())
        )
        assert row["mean_auc"] > GOOD_AUC


def test_final_model_uses_first_setting_with_highest_mean_auc(result):
    grid = result(models.grid_search)
    best_index = int(np.argmax(get_column_values(grid, "mean_auc")))
    assert [row["best"] for row in grid] == [index == best_index for index in range(18)]
    assert set(get_column_values(result(models.final_model_scores), "grid_index")) == {
        best_index
    }


def test_feature_importance_coefficients_match_final_model(result, folder):
    importances = result(models.feature_importance)
    feature_names = get_column_values(result(vectors.feature_slots), "feature")
    coefficients = [
        get_column_values(importances, "coefficient", feature=name).item()
        for name in feature_names
    ]
    scaled = run_sql(folder, f"{vectors_sql.STANDARDIZED_VECTORS} ORDER BY session_id")
    weights = np.array([*coefficients, importances[0]["intercept"]])
    expected = brute_force.predict_probabilities(
        get_column_values(scaled, "features"), weights
    )
    assert get_column_values(
        result(models.final_model_scores), "score"
    ) == pytest.approx(expected)


def test_model_selection_job_matches_individual_steps(result):
    summary = result(models.model_selection_job)
    expected = {
        "constant": 0.5,
        **{row["model_name"]: row["mean_auc"] for row in result(models.compare_models)},
        **{
            f"grid_{row['grid_index']}": row["mean_auc"]
            for row in result(models.grid_search)
        },
        "best": compute_holdout_auc(result(models.final_model_scores)),
    }
    assert {row["candidate"]: row["auc"] for row in summary} == pytest.approx(expected)
    assert len(summary) == 23


def test_custom_pipeline_beats_churn_rate_baseline(result):
    churn_rate = get_column_values(
        result(models.logistic_regression), "churn", side="train"
    ).mean()
    fold_metrics = result(models.cross_validate_custom_model)
    assert len(fold_metrics) == 6
    assert all(
        get_column_values(fold_metrics, "value", metric="area_under_pr")
        > 2 * churn_rate
    )


def test_ablation_with_all_features_matches_logistic_regression(result):
    full_auc = get_column_values(
        result(models.leakage_ablation), "auc", feature_set="all"
    ).item()
    assert full_auc == pytest.approx(
        compute_holdout_auc(result(models.logistic_regression))
    )


def test_new_sessions_are_ranked_well_despite_unseen_category(result, folder):
    labels = run_sql(
        folder, substitute_activity_log(LOG_AND_FEED, sessions_sql.LOOKAHEAD_LABELS)
    )
    churn_by_session = {row["session_id"]: row["churn"] for row in labels}
    scored = result(models.score_new_sessions)
    new_sessions = run_sql(
        folder, f"{vectors_sql.PREPARED_NEW_SESSIONS} ORDER BY session_id"
    )
    assert list(get_column_values(scored, "session_id")) == list(
        get_column_values(new_sessions, "session_id")
    )
    outcomes = np.array([churn_by_session[row["session_id"]] for row in scored])
    assert brute_force.auc(outcomes, get_column_values(scored, "score")) > GOOD_AUC


def test_score_reasons_are_top_feature_contributions_of_final_model(result, folder):
    feature_names = get_column_values(result(vectors.feature_slots), "feature")
    importances = result(models.feature_importance)
    coefficients = np.array(
        [
            get_column_values(importances, "coefficient", feature=name).item()
            for name in feature_names
        ]
    )
    raw, scaled = (
        get_column_values(
            run_sql(folder, f"FROM ({sql}) ORDER BY session_id"), "features"
        )
        for sql in (vectors_sql.FEATURE_VECTORS, vectors_sql.STANDARDIZED_VECTORS)
    )
    reasons = {
        (row["session_id"], row["reason_rank"]): row
        for row in result(models.score_reasons)
    }
    assert len(reasons) == 3 * len(raw)
    for session, values, contributions in zip(
        result(models.final_model_scores), raw, scaled * coefficients
    ):
        order = np.lexsort((feature_names, -contributions))
        for rank, feature_index in enumerate(order[:3], start=1):
            row = reasons[session["session_id"], rank]
            feature_mask = feature_names == row["feature"]
            actual = [row["score"], row["other_contributions"], row["feature_value"]]
            assert actual == pytest.approx(
                [
                    session["score"],
                    contributions[order[3:]].sum(),
                    values[feature_mask].item(),
                ]
            )
            assert [row["contribution"]] * 2 == pytest.approx(
                [contributions[feature_index], contributions[feature_mask].item()]
            )


def test_held_out_scores_match_model_comparison_and_final_model(result):
    stored_rows = result(models.held_out_scores_job)
    final_rows = result(models.final_model_scores)
    for row in result(models.compare_models):
        filters = {name: row[name] for name in ("model_name", "fold")}
        fold_auc = brute_force.auc(
            get_column_values(stored_rows, "churn", **filters),
            get_column_values(stored_rows, "score", **filters),
        )
        assert fold_auc == pytest.approx(row["auc"])
    test_scores = {
        r["session_id"]: r["score"] for r in stored_rows if r["model_name"] == "final"
    }
    expected = {
        row["session_id"]: row["score"] for row in final_rows if row["side"] == "test"
    }
    assert test_scores == pytest.approx(expected)
    assert len(stored_rows) == len(test_scores) + 3 * (
        len(final_rows) - len(test_scores)
    )


def test_churn_campaign_job_computes_benefit_from_final_model_scores(result):
    final_rows = result(models.final_model_scores)
    campaign_rows = result(models.churn_campaign_job)
    labels, scores = (
        get_column_values(final_rows, name, side="test") for name in ("churn", "score")
    )
    assert list(get_column_values(campaign_rows, "target_pct")) == [60, 70, 80, 90, 100]
    for row in campaign_rows:
        offered_labels = labels[scores >= row["threshold"] - 1e-9]
        assert row["auc"] == pytest.approx(compute_holdout_auc(final_rows))
        assert 100 * offered_labels.sum() >= row["target_pct"] * labels.sum()
        assert row["short_term_benefit"] == 15 * offered_labels.sum() - 10 * len(
            offered_labels
        )


def test_offers_use_latest_new_session_and_held_out_threshold(result, folder):
    new_sessions_sql = f"""
        SELECT user_id, session_id, activity_date, churn
        FROM ({substitute_activity_log(LOG_AND_FEED, sessions_sql.LABELLED_SESSIONS)})
        ANTI JOIN activity_log USING (session_id) ORDER BY activity_date, session_id"""
    expected = {row["user_id"]: row for row in run_sql(folder, new_sessions_sql)}
    decisions = result(models.new_session_offers_job)
    assert sorted(get_column_values(decisions, "user_id")) == sorted(expected)
    for row in decisions:
        assert list(row.items())[:3] == list(expected[row["user_id"]].items())[:3]
        assert row["threshold"] == pytest.approx(
            result(models.churn_campaign_job)[0]["threshold"]
        )
        assert row["offered"] == (row["score"] >= row["threshold"])
    outcomes = np.array([expected[row["user_id"]]["churn"] for row in decisions])
    assert brute_force.auc(outcomes, get_column_values(decisions, "score")) > GOOD_AUC


def test_discovered_vectors_count_every_page_and_status_in_order(result, folder):
    events = run_sql(folder, substitute_activity_log(LOG_AND_FEED, CLEAN_EVENTS))
    valid_events = [row for row in events if None not in (row["session_id"], row["ts"])]
    counts = Counter(
        (r["session_id"], c, r[c]) for r in valid_events for c in ("page", "status")
    )
    categories = {
        (c, value)
        for _, c, value in counts
        if value not in (CANCEL_PAGE, CONFIRMATION_PAGE)
    }
    slots = sorted(categories, key=lambda slot: (slot[0], slot[1] is not None, slot[1]))
    expected = run_sql(
        folder, substitute_activity_log(LOG_AND_FEED, vectors_sql.TRAINING_EXAMPLES)
    )
    for row in expected:
        row["features"][8:28] = [
            float(counts[row["session_id"], *slot]) for slot in slots
        ]
        del row["fold"]
    scored = result(models.discovered_model_job)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert ("page", "Share Song") in slots and compute_holdout_auc(scored) > GOOD_AUC


def test_model_refresh_evaluates_both_models_on_new_sessions_of_held_out_users(
    result, folder
):
    old_examples = run_sql(folder, vectors_sql.TRAINING_EXAMPLES)
    all_examples = run_sql(
        folder, substitute_activity_log(LOG_AND_FEED, vectors_sql.TRAINING_EXAMPLES)
    )
    held_out_mask = np.isin(
        get_column_values(all_examples, "user_id"),
        get_column_values(old_examples, "user_id", side="test"),
    )
    old_session_ids = {
        row["session_id"]
        for row in run_sql(folder, "SELECT session_id FROM activity_log")
    }
    test_mask = held_out_mask & [
        row["session_id"] not in old_session_ids for row in all_examples
    ]
    features = get_column_values(all_examples, "features")
    labels = get_column_values(all_examples, "churn")
    train_data = features[~held_out_mask], labels[~held_out_mask]
    scores = brute_force.fit_predict_logistic(
        *train_data, features[test_mask], ridge=1e-4
    )

    current, retrained = result(models.model_refresh_job)
    count_columns = ("slots", "train_sessions", "test_sessions", "test_churn")
    assert [[row[name] for name in count_columns] for row in (current, retrained)] == [
        [
            *get_column_values(old_examples, "features", side="train").shape[::-1],
            len(scores),
            labels[test_mask].sum(),
        ],
        [*features[~held_out_mask].shape[::-1], len(scores), labels[test_mask].sum()],
    ]
    # Newton's method needs regularization here and the model has none, so the tolerance is loose.
    assert retrained["auc"] == pytest.approx(
        brute_force.auc(labels[test_mask], scores), abs=0.05
    )
    assert (
        retrained["serving"]
        == (retrained["auc"] > current["auc"])
        != current["serving"]
    )


def test_boosting_curve_final_round_matches_boosted_model(result):
    final_auc = get_column_values(
        result(models.boosting_round_curve), "auc", side="test", rounds=20
    ).item()
    assert final_auc == pytest.approx(
        compute_holdout_auc(result(models.gradient_boosted_trees))
    )


def test_strongest_regularization_retains_churn_signal(result):
    path = [
        row
        for row in result(models.regularization_path)
        if row["feature"] != "intercept"
    ]
    sparse_params = {"reg_param": 0.1, "elastic_net": 0.5}
    coefficients = get_column_values(path, "coefficient", **sparse_params)
    assert (
        get_column_values(path, "feature", **sparse_params)[coefficients.argmax()]
        == "page_thumbs_down"
    )
    assert np.count_nonzero(coefficients) < 5 < len(coefficients) == len(path) / 4


def test_backtest_trains_on_data_before_each_weekly_cutoff(result, folder):
    end_ts = run_sql(folder, "SELECT max(ts) + 1 AS ts FROM activity_log")[0]["ts"]
    weekly_results = result(models.out_of_time_backtest)
    assert list(get_column_values(weekly_results, "cutoff_ts")) == [
        end_ts - weeks_back * WEEK_MS for weeks_back in (1, 2, 3)
    ]
    for row in weekly_results:
        history_sql = f"FROM activity_log WHERE ts < {row['cutoff_ts']}"
        labels = get_column_values(
            run_sql(
                folder,
                substitute_activity_log(history_sql, sessions_sql.LOOKAHEAD_LABELS),
            ),
            "churn",
        )
        assert (row["train_sessions"], row["train_churn"]) == (
            len(labels),
            labels.sum(),
        )
    assert weekly_results[0]["auc"] > GOOD_AUC
