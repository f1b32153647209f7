"""Test every SQL-expressible query against its reference SQL, including messy and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.queries import (
    log,
    log_sql,
    scores,
    scores_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.compare import assert_same_rows, collect_records, run_sql

REFERENCE_SQL = {
    log.read_activity_json: log_sql.PARSED_LINES,
    log.infer_activity_schema: log_sql.INFERRED_FIELDS,
    log.ingest_activity_files: log_sql.FILE_AUDIT,
    log.merge_activity_feed: log_sql.MERGED_LOG,
    log.activity_column_profile: log_sql.COLUMN_PROFILE,
    log.user_agent_os: log_sql.USER_AGENT_OS_COUNTS,
    log.session_integrity_audit: log_sql.ANOMALOUS_SESSIONS,
    log.unseen_categories: log_sql.UNSEEN_CATEGORIES,
    log.paid_users: log_sql.PAID_USERS,
    log.clean_events: log_sql.CLEAN_EVENTS,
    log.cleaning_audit: log_sql.CLEANING_AUDIT,
    sessions.session_rollup: sessions_sql.SESSION_ROLLUP,
    sessions.session_rollup_per_user: sessions_sql.ROLLUP_PER_USER,
    sessions.page_counts: sessions_sql.PAGE_COUNTS,
    sessions.status_counts: sessions_sql.STATUS_COUNTS,
    sessions.user_session_stats: sessions_sql.USER_SESSION_STATS,
    sessions.session_deviations: sessions_sql.SESSION_DEVIATIONS,
    sessions.session_tenure_recency: sessions_sql.TENURE_AND_RECENCY,
    sessions.session_interval_stats: sessions_sql.INTERVAL_STATS,
    sessions.impute_interval_stats: sessions_sql.IMPUTED_INTERVAL_STATS,
    sessions.point_in_time_features: sessions_sql.POINT_IN_TIME_FEATURES,
    sessions.session_features: sessions_sql.SESSION_FEATURES,
    sessions.churn_labels_ahead: sessions_sql.LOOKAHEAD_LABELS,
    sessions.churn_labels_trailing: sessions_sql.TRAILING_LABELS,
    sessions.labelled_sessions: sessions_sql.LABELLED_SESSIONS,
    sessions.labelled_sessions_job: sessions_sql.LABELLED_SESSIONS_FROM_LINES,
    sessions.upsert_labelled_sessions: sessions_sql.CURRENT_SESSIONS,
    sessions.user_churn_status: sessions_sql.USER_CHURN_STATUS,
    sessions.label_horizon_balance: sessions_sql.CLASS_BALANCE_BY_HORIZON,
    sessions.label_leakage_audit: sessions_sql.LEAKAGE_AUDIT,
    sessions.churn_rate_by_segment: sessions_sql.CHURN_RATE_BY_SEGMENT,
    sessions.engagement_before_cancellation: sessions_sql.ENGAGEMENT_BEFORE_CANCELLATION,
    sessions.subscriber_survival: sessions_sql.SURVIVAL_CURVE,
    sessions.page_transitions: sessions_sql.PAGE_TRANSITIONS,
    sessions.stratified_user_split: sessions_sql.USER_SPLITS,
    sessions.stratified_user_folds: sessions_sql.USER_FOLDS,
    sessions.split_sessions: sessions_sql.SESSION_SPLITS,
    sessions.cv_train_sets: sessions_sql.CV_ROUND_ASSIGNMENTS,
    sessions.baseline_classifier: sessions_sql.CONSTANT_BASELINE,
    vectors.string_index: vectors_sql.CATEGORY_INDEX,
    vectors.one_hot_encode: vectors_sql.ONE_HOT_VECTORS,
    vectors.assemble_features: vectors_sql.FEATURE_VECTORS,
    vectors.feature_slots: vectors_sql.FEATURE_SLOTS,
    vectors.standard_scale: vectors_sql.STANDARDIZED_VECTORS,
    vectors.training_examples_job: vectors_sql.TRAINING_EXAMPLES,
    vectors.prepare_new_sessions: vectors_sql.PREPARED_NEW_SESSIONS,
    vectors.feature_class_summary: vectors_sql.CLASS_SUMMARY,
    vectors.feature_correlations: vectors_sql.FEATURE_CORRELATIONS,
    vectors.feature_drift: vectors_sql.FEATURE_DRIFT,
    scores.positive_probability: scores_sql.SCORES_AND_PREDICTIONS,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.weighted_metrics: scores_sql.WEIGHTED_METRICS,
    scores.roc_curve: scores_sql.ROC_CURVE,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.rank_models_by_folds: scores_sql.MODEL_RANKING,
    scores.segment_metrics: scores_sql.SEGMENT_METRICS,
    scores.threshold_for_tpr: scores_sql.RECALL_THRESHOLDS,
    scores.apply_threshold: scores_sql.TARGET_PREDICTIONS,
    scores.classification_report: scores_sql.CLASSIFICATION_REPORT,
    scores.campaign_revenue: scores_sql.CAMPAIGN_REVENUE,
    scores.offer_value_by_target: scores_sql.OFFER_BENEFITS_BY_TARGET,
    scores.best_threshold_by_offer: scores_sql.BEST_THRESHOLDS,
    scores.held_out_threshold_value: scores_sql.HELD_OUT_BENEFITS,
    scores.user_level_campaign: scores_sql.USER_CAMPAIGN,
    scores.retention_offer_list: scores_sql.OFFER_LIST,
    scores.retention_report_job: scores_sql.RETENTION_REPORT,
    streams.stream_json_ingest: streams_sql.DEDUPLICATED_EVENTS,
    streams.stream_clean_events: streams_sql.CLEAN_FEED,
    streams.stream_session_rollup: streams_sql.SESSION_TOTALS,
    streams.stream_churn_labels: streams_sql.FEED_LABELS,
    streams.stream_confusion_monitor: streams_sql.DAILY_CONFUSION,
}

# Together, these queries cover every salted join and every type of split window.
LARGE_INPUT_QUERIES = [
    log.clean_events,
    sessions.labelled_sessions,
    sessions.point_in_time_features,
    sessions.churn_labels_trailing,
    sessions.split_sessions,
    sessions.page_transitions,
    vectors.one_hot_encode,
    scores.roc_curve,
    scores.best_threshold_by_offer,
    scores.apply_threshold,
    scores.held_out_threshold_value,
    streams.stream_json_ingest,
]

# These queries return rows even for empty input, or read a table that was never written to.
EMPTY_INPUT_QUERIES = [
    log.ingest_activity_files,
    log.merge_activity_feed,
    log.activity_column_profile,
    log.cleaning_audit,
    sessions.labelled_sessions_job,
    sessions.label_horizon_balance,
    sessions.baseline_classifier,
    vectors.standard_scale,
    vectors.feature_class_summary,
    vectors.feature_correlations,
    scores.retention_report_job,
    streams.stream_session_rollup,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def runs(request, spark, messy_dir):
    """Run the selected queries concurrently, since no single query saturates the cores."""
    tests = [item for item in request.session.items if "runs" in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: collect_records(query_fn(spark, messy_dir)), query
            )
            for query in (test.callspec.params["query"] for test in tests)
        }


@parametrize_queries(REFERENCE_SQL)
def test_query_matches_reference_sql(runs, messy_dir, query):
    expected = run_sql(messy_dir, REFERENCE_SQL[query])
    assert expected
    assert_same_rows(runs[query].result(), expected)


@parametrize_queries(LARGE_INPUT_QUERIES)
def test_query_matches_reference_sql_with_hot_key_splitting(
    spark, messy_dir, as_if_large, query
):
    assert_same_rows(query(spark, messy_dir), run_sql(messy_dir, REFERENCE_SQL[query]))


@parametrize_queries(EMPTY_INPUT_QUERIES)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, REFERENCE_SQL[query]))
