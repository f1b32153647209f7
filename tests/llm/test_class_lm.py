"""Test that exchange clustering recovers known classes and scores match a reference model."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import exchange, queries, queries_sql
from holdfast.llm.class_lm import fit_class_model, score_documents, witten_bell
from holdfast.llm.tasks import BLOCK_BYTES
from tests.compare import assert_same_rows, collect_records, run_sql, table
from tests.llm.corpora import make_documents_df, make_df, add_conflicting_columns

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "likes", "hunts"],
]


def generate_sentences(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * count)


TRAINING_TEXTS = [
    *(generate_sentences(8, seed) for seed in range(40)),
    "the rare yak",
    "",
]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, TRAINING_TEXTS), "word", "count"
    )
    return fit_class_model(docs_df, classes=4, order=2, pools=7, head_words=3, sweeps=2)


def test_insertion_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    tokens = rng.integers(8, size=300)
    classes = rng.integers(3, size=8)

    def count_bigrams(unit_class: int) -> np.ndarray:
        labels = np.r_[unit_class, classes[1:]][tokens]
        counts = np.zeros((4, 4))
        np.add.at(counts, (labels, np.roll(labels, -1)), 1)
        return counts

    bigrams = count_bigrams(3)
    gains = exchange.insertion_gains(
        bigrams[:3, :3], bigrams[3, :3], bigrams[:3, 3], bigrams[3, 3]
    )
    log_likelihoods = [
        exchange.log_likelihood(count_bigrams(target)) for target in range(3)
    ]
    assert np.diff(gains) == pytest.approx(np.diff(log_likelihoods))


def test_transitions_are_valid_distributions_with_unseen_histories():
    counts = np.random.default_rng(0).poisson(0.2, size=(4, 4, 4))
    assert (
        witten_bell(counts).sum(axis=-1) == pytest.approx(1)
        and witten_bell(counts).min() > 0
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    class_ids = [
        set(model.tables.classes_of(pa.array(words))) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, class_ids)) == [(1,), (2,), (3,)]


def test_scores_are_class_transitions_times_emissions(spark, model, as_if_large):
    def get_classes(text):
        return [0, *model.tables.classes_of(pa.array(text.split(), pa.string())), 0]

    word_counts = Counter(" ".join(TRAINING_TEXTS).split())
    bigrams = np.zeros((4, 4))
    totals = np.full(4, 0.5)
    for labels in map(get_classes, TRAINING_TEXTS):
        np.add.at(bigrams, (labels[:-1], labels[1:]), 1)
    for word, count in word_counts.items():
        totals[get_classes(word)[1]] += count + 0.5

    def score(text):
        labels = get_classes(text)
        emissions = [
            (word_counts[w] + 0.5) / totals[c] for w, c in zip(text.split(), labels[1:])
        ]
        return np.log10(
            [*witten_bell(bigrams)[labels[:-1], labels[1:]], *emissions]
        ).sum()

    rows = [
        (None, "THE yak sees gnus"),
        (1, None),
        *[(2, generate_sentences(30, 99))] * 2,
        (3, "cat the"),
    ]
    scored_df = score_documents(
        add_conflicting_columns(make_df(spark, rows), "row", "tail", "score"), model
    )
    for row, (doc_id, text) in zip(
        collect_records(scored_df.orderBy("doc_id")), rows, strict=True
    ):
        text = (text or "").lower()
        assert (row["doc_id"], row["score"]) == (doc_id, pytest.approx(score(text)))
        assert row["n_known"] == 1 + sum(word in word_counts for word in text.split())
        assert math.log10(row["perplexity"]) == pytest.approx(
            -score(text) / row["n_tokens"]
        )


def test_scores_long_text_in_full_and_penalizes_scrambled_order(spark, model):
    repeats = BLOCK_BYTES // 12
    docs_df = make_documents_df(spark, ["the cat sees " * repeats, "sees cat the " * 9])
    ordered, scrambled = table(
        score_documents(docs_df, model), "doc_id", "n_known", "perplexity"
    )
    assert ordered[1] == 3 * repeats + 1 and ordered[2] < 4 and scrambled[2] > 100


def test_model_outperforms_sql_unigram_baseline(spark, corpus_dir):
    rows = collect_records(queries.language_model_scores(spark, corpus_dir))
    expected = run_sql(corpus_dir, queries_sql.UNIGRAM_SCORES)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = fit_class_model(empty_df, classes=10, sweeps=1)
    scored_df = score_documents(make_documents_df(spark, ["a b"]), empty_model)
    assert table(scored_df, "n_known", "train_tokens", "base_score", "score") == [
        (0, 0, 0, -3)
    ]
    assert score_documents(empty_df, empty_model).collect() == []
