"""Test language identification, which backs off from whole words to ever shorter n-grams."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.language import (
    LOG_FREQUENCY_FLOOR,
    fit_language_model,
    identify_languages,
)
from holdfast.llm.tasks import BLOCK_BYTES
from tests.compare import collect_records, table
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_TEXTS = {
    language: generate_text(150, 0, language) for language in sorted(SYLLABLES)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, language) for language, text in TRAINING_TEXTS.items()]
    invalid_rows = [(1, "unlabelled", None), (2, None, "north"), (3, "42", "digits")]
    return fit_language_model(
        add_conflicting_columns(
            make_df(spark, rows + invalid_rows, LABELLED_SCHEMA), "count"
        )
    )


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force_detect_language(text: str) -> tuple[str, float]:
    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    def log_frequency(counts, feature):
        return (
            math.log10(counts[feature] / counts.total())
            if feature in counts
            else LOG_FREQUENCY_FLOOR
        )

    scores = []
    for word in tokenize(text):
        for order in (0, 4, 3, 2, 1):
            profiles = [
                Counter(f for token in tokenize(sample) for f in features(token, order))
                for sample in TRAINING_TEXTS.values()
            ]
            if matched := [
                f for f in features(word, order) if any(f in c for c in profiles)
            ]:
                scores.append(
                    [np.mean([log_frequency(c, f) for f in matched]) for c in profiles]
                )
                break
    likelihoods = 10 ** (np.sum(scores, axis=0) / len(tokenize(text)))
    confidence = (
        likelihoods.max() / likelihoods.sum() * len(scores) / len(tokenize(text))
    )
    return list(TRAINING_TEXTS)[likelihoods.argmax()], confidence


@pytest.mark.parametrize(
    "text",
    [
        *(generate_text(15, 1, lang).upper() for lang in SYLLABLES),
        "skjornväldhy",
        "zñz 音",
        "sk ma",
    ],
)
def test_scores_match_brute_force_backoff(model, text):
    predicted, (language, score) = model.predict(
        pa.array([text])
    ), brute_force_detect_language(text)
    assert predicted["lang_pred"].to_pylist() == [language]
    assert predicted["score"][0] == pytest.approx(score)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = collect_records(queries.predicted_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(corpus)
    is_correct = []
    for row in rows:
        document = corpus[row["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] == "und") != any(
            map(str.isalpha, document["text"] or "")
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"] and document["lang"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert np.mean(is_correct) > 0.97


def test_handles_edge_cases_unknown_scripts_and_long_text(spark, model):
    long_text = "1 " * (BLOCK_BYTES // 2) + "quetabi"
    rows = [
        (None, "SKJO"),
        (1, None),
        (1, None),
        (2, "12 ́!"),
        (3, "音楽"),
        (4, long_text),
    ]
    predictions_df = identify_languages(
        add_conflicting_columns(make_df(spark, rows), "score", "lang"), model
    )
    rounded_df = predictions_df.selectExpr(
        "doc_id", "lang_pred", "round(score) AS score"
    )
    assert table(rounded_df, *rounded_df.columns) == [
        *((None, "north", 1), (1, "und", 0), (1, "und", 0), (2, "und", 0)),
        *((3, "east", 0), (4, "south", 1)),
    ]


def test_size_limited_model_detects_rare_language(spark):
    rows = [(n, generate_text(20, n), "north") for n in range(200)] + [
        (-1, TRAINING_TEXTS["south"], "south")
    ]
    labelled_df = make_df(spark, rows, LABELLED_SCHEMA)
    small_model = fit_language_model(
        labelled_df, documents_per_language=10, model_entries=100
    )
    assert len(small_model.features) == 100
    texts = pa.array([generate_text(30, 999, lang) for lang in ("north", "south")])
    assert small_model.predict(texts)["lang_pred"].to_pylist() == ["north", "south"]


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(make_documents_df(spark, ["word"]), empty_model)
    assert table(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
