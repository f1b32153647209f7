"""Queries handle high-cardinality inputs: thousands of categories, pages or offers."""

import numpy as np
import pytest

from holdfast.operators.counters import page_column_name
from holdfast.plans.sizing import create_local_df
from holdfast.queries import models, scores, scores_sql, sessions, vectors
from holdfast.sources.tables import OFFER_SCHEMA, SCORED_SCHEMA
from tests.builders import action, cancellation, make_log_df, make_messy_scores
from tests.compare import assert_same_rows, collect_records, run_sql

HIGH_CARDINALITY = 3_000


@pytest.fixture(scope="module")
def many_genders(spark, tmp_path_factory) -> str:
    """Write a log where session n has the nth gender in sort order and every tenth user cancels."""
    data_dir = tmp_path_factory.mktemp("genders")
    rows = [
        (action if n % 10 else cancellation)(f"u{n}", n, gender=f"{n:04}")
        for n in range(HIGH_CARDINALITY)
    ]
    make_log_df(spark, rows).write.parquet(f"{data_dir}/activity_log.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, vector, first, others",
    [
        (vectors.one_hot_encode, "gender_vec", 0, 0),
        (vectors.assemble_features, "features", 33, 35),
    ],
)
def test_one_hot_encodes_high_cardinality_column(
    spark, many_genders, query, vector, first, others
):
    gender_slice = f"slice({vector}, {first + 1}, {HIGH_CARDINALITY})"
    valid_df = query(spark, many_genders).where(
        f"size({vector}) = {HIGH_CARDINALITY + others} AND {gender_slice}[int(session_id)] = 1 "
        f"AND array_remove({gender_slice}, 0D) = array(1D)"
    )
    assert valid_df.count() == HIGH_CARDINALITY


def test_fits_model_on_high_cardinality_column(spark, many_genders):
    scored_rows = collect_records(models.logistic_regression(spark, many_genders))
    assert len(scored_rows) == HIGH_CARDINALITY
    assert all(row["prediction"] == row["churn"] for row in scored_rows)


def test_high_cardinality_pages_each_get_a_count_column(spark, tmp_path):
    rows = [action("a", n % 2, n, page=f"Page {n}") for n in range(HIGH_CARDINALITY)]
    make_log_df(spark, rows).coalesce(1).write.parquet(
        f"{tmp_path}/activity_log.parquet"
    )
    feature_rows = collect_records(
        sessions.session_features_discovered(spark, str(tmp_path))
    )
    assert len(feature_rows) == 2
    for row in feature_rows:
        counts = [row[page_column_name(f"Page {n}")] for n in range(HIGH_CARDINALITY)]
        assert counts == list(np.arange(HIGH_CARDINALITY) % 2 == row["session_id"])


def test_offer_queries_match_reference_sql_for_many_offers(
    spark, tmp_path, either_size
):
    offer_rows = [(n, 1 + n % 37, n % 11, 12, 0.05) for n in range(10_001)]
    scored_rows = [
        list(row.values())
        for row in make_messy_scores(60, seed=0)
        if row["model_name"] == "wide"
    ]
    create_local_df(spark, offer_rows, OFFER_SCHEMA).write.parquet(
        f"{tmp_path}/offer_terms.parquet"
    )
    create_local_df(spark, scored_rows, SCORED_SCHEMA).write.parquet(
        f"{tmp_path}/scored_sessions.parquet"
    )
    for query, sql, expected_count in [
        (scores.best_threshold_by_offer, scores_sql.BEST_THRESHOLDS, 10_001),
        (scores.offer_value_by_target, scores_sql.OFFER_BENEFITS_BY_TARGET, 50_005),
    ]:
        expected = run_sql(str(tmp_path), sql)
        assert len(expected) == expected_count
        assert_same_rows(query(spark, str(tmp_path)), expected)
