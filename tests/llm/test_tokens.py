"""Token IDs match the reference tokenizer and round-trip through token files and packing."""

import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import packing, queries
from holdfast.llm.tasks import BLOCK_BYTES
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizing import Encoder, tokenizer_path, with_token_ids
from tests.compare import collect_records, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

FRAGMENTS = [*"aJsSΣİé1 \t\n\x0b ̸̌.,'!&<|=", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence fill sizes from naive best-fit-decreasing bin packing."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        )
        if best_fit:
            fill_sizes.remove(best_fit)
        fill_sizes.append(best_fit + length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(slots: list[tuple[int, int, int]]) -> list[int]:
    fill_sizes = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr("holdfast.llm.tokenizing.REMEMBERED_WORDS", 50)
    monkeypatch.setattr("holdfast.llm.tokenizing._MOST_CHUNKS", 3)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str().encode())
    text_strategy = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(text_strategy | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1))
    def assert_matches_tokenizer(texts):
        ids, bounds = encoder.encode(pa.array(texts), end_id=7)
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [list(row) for row in np.split(ids, bounds[1:-1])] == [
            [*e.ids, 7] for e in expected
        ]

    assert_matches_tokenizer()


def test_documents_are_stored_contiguously_in_id_order(
    spark, corpus_dir, corpus, ids_of
):
    expected, start = [], 0
    for doc_id in sorted(corpus):
        ids = ids_of(corpus[doc_id]["text"])
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    stored_df = queries.stored_tokens(spark, corpus_dir)
    assert table(stored_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("end_id, dtype", [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_contiguous_shards(
    spark, tmp_path, word_tokenizer, ids_of, end_id, dtype
):
    rows = [
        (-(2**63), None),
        (3, "a"),
        (3, "b"),
        (3, "b"),
        (4, ""),
        (2**63 - 1, generate_text(99, 0)),
    ]
    expected = [[*ids_of(text)[:-1], end_id] for _, text in rows]
    rows.insert(5, (5, "the " * BLOCK_BYTES))
    expected.insert(5, [*ids_of("the")[:-1] * BLOCK_BYTES, end_id])
    documents_df = add_conflicting_columns(
        make_df(spark, [(None, "x"), *reversed(rows)]), "ids", "base"
    )
    manifest_df = write_token_files(
        documents_df, f"{tmp_path}/t", word_tokenizer, end_id, shards=3
    )

    actual = []
    for base, shard, stored_dtype in table(manifest_df, "base", "shard", "dtype"):
        assert (stored_dtype, base) == (dtype, sum(map(len, actual)))
        tokens = np.memmap(tmp_path / "t" / f"{shard}.tokens", dtype, "r")
        offsets = np.memmap(tmp_path / "t" / f"{shard}.offsets", "<u8", "r")
        actual += [
            tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
    assert actual == expected and manifest_df.count() == 3
    stored_rows = table(
        read_token_files(spark, f"{tmp_path}/t"), "start", "doc_id", "ids"
    )
    assert [row[1:] for row in stored_rows] == [
        (i, pack_token_ids(ids)) for (i, _), ids in zip(rows, expected)
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_plan_matches_best_fit_decreasing(histogram):
    slots, ranks = [], Counter()
    for run in packing.plan_slots(histogram, 24):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] += run.count
        for sequence_index, position in (
            divmod(n, run.per_sequence) for n in range(run.count)
        ):
            offset = run.first_offset + position * run.length
            slots.append((run.first_sequence + sequence_index, offset, run.length))
    assert ranks == histogram
    assert get_contiguous_fill_sizes(slots) == best_fit_decreasing(
        list(ranks.elements()), 24
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(packing.plan_slots(histogram, 4096)) < 50_000


def test_packed_pieces_preserve_tokens_and_match_best_fit(
    spark, corpus_dir, corpus, ids_of
):
    expected = []
    for doc_id in sorted(corpus):
        ids = ids_of(corpus[doc_id]["text"])
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(pack_token_ids(chunk)))
            )
    pieces_df = queries.packed_pieces(spark, corpus_dir)
    assert (
        table(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    fill_sizes = get_contiguous_fill_sizes(
        table(pieces_df, "sequence_id", "offset", "length")
    )
    assert fill_sizes == best_fit_decreasing([row[3] for row in expected], 4096)


def test_assembles_edge_case_rows_with_skewed_lengths(
    spark, as_if_large, word_tokenizer, ids_of
):
    rows = [
        (None, "a b"),
        (1, None),
        (2, "a " * 7),
        (3, generate_text(150, 0)),
        *[(4, "a b")] * 40,
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, rows), "ids", "length", "piece"
    )
    pieces_df = packing.split_into_pieces(
        with_token_ids(documents_df, word_tokenizer, 1), capacity=8
    )
    packed_df = packing.pack_pieces(
        add_conflicting_columns(pieces_df, "rank", "count", "offset"), capacity=8
    )
    actual = defaultdict(list)
    for sequence in collect_records(
        packing.assemble_sequences(packed_df).orderBy("sequence_id")
    ):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) <= 8
        for doc_id, chunk in zip(
            sequence["doc_ids"], np.split(ids, sequence["offsets"][1:])
        ):
            actual[doc_id] += chunk.tolist()
    assert actual == {
        doc_id: ids_of(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }


def test_empty_input_produces_no_tokens_or_sequences(spark, tmp_path, word_tokenizer):
    empty_df = make_documents_df(spark, [])
    write_token_files(empty_df, f"{tmp_path}/t", word_tokenizer, 1)
    assert read_token_files(spark, f"{tmp_path}/t").collect() == []
    pieces_df = packing.split_into_pieces(
        with_token_ids(empty_df, word_tokenizer, 1), 8
    )
    assert packing.pack_pieces(pieces_df, 8).collect() == []


def test_ranking_skewed_length_across_tasks_preserves_order(spark):
    rows = [(doc_id, 0, 7 if doc_id % 3 else 1 + doc_id % 16) for doc_id in range(900)]
    packed_df = packing.pack_pieces(
        make_df(spark, rows, "doc_id long, piece int, length long"), 16
    )
    slots = [
        row[1:] for row in table(packed_df, "doc_id", "sequence_id", "offset", "length")
    ]
    assert get_contiguous_fill_sizes(slots) == best_fit_decreasing(
        [length for *_, length in rows], 16
    )
    skewed_rows = table(packed_df.where("length = 7"), "doc_id", "sequence_id")
    runs = [
        sequence_id
        for sequence_id, _ in groupby(sequence_id for _, sequence_id in skewed_rows)
    ]
    assert len(runs) == len(set(runs))
