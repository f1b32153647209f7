"""Test that text metrics are exact and the likelihood ratio identifies low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, queries_sql
from holdfast.llm.quality import fit_quality_model, hashed_ngrams, evaluate_quality
from holdfast.llm.tasks import BLOCK_BYTES
from tests.compare import assert_same_rows, get_physical_plan, run_sql, table
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)


def test_text_metrics_match_reference_sql(spark, corpus_dir):
    scored_df = queries.quality_verdicts(spark, corpus_dir)
    expected = run_sql(corpus_dir, queries_sql.TEXT_METRICS)
    assert_same_rows(
        scored_df.where("NOT (base_failed AND kept)").select(*expected[0]), expected
    )


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = queries.read(spark, data_dir, "documents")
    trusted_df = queries.trusted_documents(spark, data_dir).where("doc_id % 2 = 0")
    scored_df = evaluate_quality(docs_df, fit_quality_model(docs_df, trusted_df))
    kept_by_id = dict(table(scored_df, "doc_id", "kept"))
    failed_by_id = dict(table(scored_df, "doc_id", "base_failed"))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if row["doc_id"] % 2 and not failed_by_id[row["doc_id"]]
    ]
    for quality in (0, 1):
        predictions = [
            kept_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.02)
    plan = get_physical_plan(scored_df.where("kept"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    texts = [generate_text(80, seed) for seed in range(5)] + ["BUY!! NOW!! " * 40]
    docs_df = make_documents_df(spark, texts)
    trusted_df = make_df(spark, [(0,), (1,), (1,), (None,), (99,)], "doc_id long")
    model = fit_quality_model(docs_df, trusted_df, buckets=64, pseudo_count=2)
    hashes = [hashed_ngrams(pa.array([text]), 2, 64)[0] for text in texts]
    target, raw = (
        np.bincount(np.concatenate(part), minlength=64) for part in (hashes[:2], hashes)
    )
    smoothing = 2 * 64 / (target.sum() + 2 * 64)
    p, q = (
        (1 - smoothing) * counts / counts.sum() + smoothing / 64
        for counts in (target, raw)
    )
    scores = [
        score
        for _, score in table(evaluate_quality(docs_df, model), "doc_id", "log_ratio")
    ]
    assert scores == pytest.approx(
        [np.log(p / q)[buckets].mean() for buckets in hashes]
    )


def test_handles_edge_cases_without_trusted_documents(spark):
    text = generate_text(60, 0)
    long_text = " ".join(map(str, range(BLOCK_BYTES // 6)))
    rows = [(None, text), (1, text), (1, text), (2, None), (3, ""), (4, long_text)]
    docs_df = add_conflicting_columns(
        make_df(spark, rows), "kept", "trusted", "n_words"
    )
    scored_df = evaluate_quality(
        docs_df, fit_quality_model(docs_df, docs_df.limit(0)), threshold=0
    )
    assert table(scored_df, "doc_id", "n_words", "kept") == [
        *((None, 60, True), (1, 60, True), (1, 60, True)),
        *((2, 0, False), (3, 0, False), (4, BLOCK_BYTES // 6, True)),
    ]
    assert {"trusted", "a.b c"} < set(scored_df.columns)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        evaluate_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect()
        == []
    )
