"""Test that sampled segmentations are distinct, correctly distributed and decode to the input."""

import re
import struct
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from holdfast.llm import queries
from holdfast.llm.pieces import load_pieces
from holdfast.llm.segmentation import sample_segmentations, with_decoded_text
from holdfast.llm.tasks import BLOCK_BYTES
from tests.compare import collect_records, table
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def processor(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def all_segmentations(processor, piece_model):
    """Return a function that enumerates a short text's segmentations and their probabilities."""
    log_probs = load_pieces(Path(piece_model).read_bytes()).log_probs

    def iter_paths(suffix: str):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from ((piece_id, *tail) for tail in iter_paths(suffix[end:]))

    def compute_probabilities(text: str, alpha: float) -> dict[tuple, float]:
        paths = iter_paths(processor.normalize(text))
        weights = {path: np.exp(alpha * log_probs[list(path)].sum()) for path in paths}
        return {
            path: weight / sum(weights.values()) for path, weight in weights.items()
        }

    return compute_probabilities


def test_large_sample_size_returns_all_segmentations(
    spark, piece_model, all_segmentations
):
    expected = all_segmentations("the  cat", alpha=0.5)
    samples_df = sample_segmentations(
        make_documents_df(spark, ["the  cat"]), piece_model, 500
    )
    rows = collect_records(samples_df.orderBy("sample"))
    assert len(rows) == len(expected) > 50
    assert {tuple(r["ids"]): np.exp(r["log_prob"]) for r in rows} == pytest.approx(
        expected
    )
    assert all(np.diff([row["perturbed"] for row in rows]) < 0)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(
    spark, piece_model, all_segmentations
):
    trials = 4_000
    probs = all_segmentations("to a", alpha=0.1)
    docs_df = make_documents_df(spark, ["to a"] * trials)
    freqs, weights = Counter(), Counter()
    for row in collect_records(
        sample_segmentations(docs_df, piece_model, 4, alpha=0.1)
    ):
        freqs[row["sample"], tuple(row["ids"])] += 1 / trials
        weights[tuple(row["ids"])] += (
            np.exp(row["log_prob"] - row["log_inclusion"]) / trials
        )
    for path, prob in probs.items():
        second_prob = sum(
            p * prob / (1 - p) for first, p in probs.items() if first != path
        )
        assert (freqs[1, path], freqs[2, path]) == pytest.approx(
            (prob, second_prob), abs=0.025
        )
        assert weights[path] == pytest.approx(prob, abs=0.015)


def test_corpus_samples_are_distinct_and_round_trip(
    spark, corpus_dir, corpus, processor
):
    samples = defaultdict(set)
    for row in collect_records(queries.sampled_segmentations(spark, corpus_dir)):
        assert processor.decode(row["ids"]) == (corpus[row["doc_id"]]["text"] or "")
        assert row["round_trips"] and row["log_inclusion"] <= 0
        samples[row["doc_id"]].add(tuple(row["ids"]))
    assert samples.keys() == corpus.keys()
    for doc_id, row in corpus.items():
        if not row["text"]:
            assert samples[doc_id] == {()}
        elif re.search("[a-z]", row["text"]):
            assert len(samples[doc_id]) == 2


def test_sampling_is_deterministic_per_seed_and_doc_id(spark, piece_model):
    text = generate_text(40, 0)

    def collect_samples(rows, seed=0):
        docs_df = add_conflicting_columns(make_df(spark, rows), "key", "ids", "sample")
        df = sample_segmentations(docs_df, piece_model, seed=seed).where("round_trips")
        return table(
            df.selectExpr("doc_id", "sample", "hash(ids) h"), "doc_id", "sample", "h"
        )

    baseline = collect_samples([(7, text)])
    batched = collect_samples(
        [(None, text), (7, text), (8, "ab " * (BLOCK_BYTES // 3 + 1)), (7, text)]
    )
    assert len(batched) == 8 and batched[2:6] == sorted(baseline * 2)
    assert (
        batched[0][2] != baseline[0][2]
        and collect_samples([(7, text)], seed=1) != baseline
    )
    assert collect_samples([]) == []


def test_decoding_matches_sentencepiece_and_is_null_for_invalid_ids(
    spark, piece_model, processor
):
    valid_ids = [
        [],
        *processor.encode([" a  b\n", "\U00013000é"]),
        [1, *processor.encode("a b"), 2],
    ]
    valid_ids += [[processor.unk_id()], [processor.piece_to_id("<0xFF>")]]
    rows = list(enumerate([*valid_ids, None, [None], [-1], [5, 32_000]]))
    df = add_conflicting_columns(
        make_df(spark, rows, "doc_id long, ids array<int>"), "text"
    )
    decoded = [
        text for _, text in table(with_decoded_text(df, piece_model), "doc_id", "text")
    ]
    assert decoded == [*map(processor.decode, valid_ids), None, None, None, None]


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize synthetic pieces and scores as a SentencePiece model in protobuf wire format."""
    normal, unknown = 1, 2

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = bytes([0x0A, len(piece_bytes)]) + piece_bytes
        fields += struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        return bytes([0x0A, len(fields)]) + fields

    return encode_piece("<unk>", 0, unknown) + b"".join(
        encode_piece(*item, normal) for item in scores.items()
    )


@pytest.mark.parametrize("step", [0.75, 1], ids=["fractions", "whole numbers"])
def test_unigram_sampling_uses_model_scores(spark, tmp_path, step):
    pieces = ["ab", "▁", "a", "▁a", "b", "ba", "▁aba"]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_unigram_model(
            {piece: -step * n for n, piece in enumerate(pieces, start=1)}
        )
    )
    reference_processor = SentencePieceProcessor(model_file=str(model_path))
    text = "abab aba"
    weights = {
        tuple(ids): np.exp(sum(map(reference_processor.get_score, ids)))
        for ids in reference_processor.nbest_encode_as_ids(text, 500)
    }
    rows = collect_records(
        sample_segmentations(
            make_documents_df(spark, [text]), str(model_path), 500, alpha=1
        )
    )
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    assert {tuple(r["ids"]): np.exp(r["log_prob"]) for r in rows} == pytest.approx(
        expected
    )
    assert all(row["round_trips"] for row in rows)
