"""Test that each pipeline stage drops exactly the expected rows. All documents are synthetic."""

import pytest

import corpus_pipeline
from holdfast.plans.scratch import materialize
from tests.compare import table
from tests.llm.corpora import (
    SYLLABLES,
    apply_random_edits,
    generate_text,
    make_df,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCS = [
    (n, generate_text(200, n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
LOW_QUALITY_DOCS = [
    (100, None, "north"),
    (101, "", None),
    (102, generate_text(400, 102).replace(" ", " | "), "north"),
]
NO_LANGUAGE_DOCS = [(200, " ".join(map(str, range(80))), None)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], None),
    (301, apply_random_edits(CLEAN_DOCS[1][1], 2, 0), "south"),
    CLEAN_DOCS[2],
]


def write_tables(spark, data_dir, rows) -> str:
    docs_df = add_conflicting_columns(
        make_df(spark, rows, SCHEMA), "kept", "score", "document", "ids"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1, None) for doc_id, *_ in rows[:15]]
    make_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + NO_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + [(None, generate_text(200, 400), "north")]
    )
    return write_tables(spark, tmp_path_factory.mktemp("pipeline"), rows)


def test_filter_stages_drop_expected_rows_and_preserve_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining = table(docs_df, "doc_id", "text", "lang")
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped in zip(
        filters, [LOW_QUALITY_DOCS, NO_LANGUAGE_DOCS, [*DUPLICATE_DOCS, remaining[0]]]
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in dropped:
            remaining.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert table(docs_df, "doc_id", "text", "lang") == remaining
    assert remaining == CLEAN_DOCS
    assert table(pack(spark, docs_df, folder), "doc_id") == [
        (doc_id,) for doc_id, *_ in CLEAN_DOCS
    ]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    rows = [
        (doc_id, text, None)
        for doc_id, text, _ in CLEAN_DOCS + LOW_QUALITY_DOCS[:2] + NO_LANGUAGE_DOCS
    ]
    filtered_df = corpus_pipeline.keep_clear_language(
        spark, make_df(spark, rows, SCHEMA), folder
    )
    assert table(filtered_df, "doc_id", "text", "lang") == rows[: len(CLEAN_DOCS)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
