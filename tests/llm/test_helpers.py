"""Test the shared helpers for tokenization, batching, counting, components and Bloom filters."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import tallies
from holdfast.llm.arrays import get_string_buffers
from holdfast.llm.components import connected_components
from holdfast.llm.fetching import KeyBloomFilter
from holdfast.llm.tasks import iter_blocks, groups
from holdfast.llm.words import split
from tests.compare import table
from tests.llm.corpora import make_documents_df, make_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab É\t\n\x0b\x1c 音"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    words = split(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    actual = [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


def test_iter_blocks_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "dddd", "e"]})
    actual = [block["text"].to_pylist() for block in iter_blocks([batch], size=4)]
    assert actual == [["aa", "bb"], ["c" * 9], ["", "dddd"], ["e"]]


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [list(group["key"]) for group in groups(batches, ["key"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]


@pytest.mark.parametrize("lane_bytes", [tallies.LANE_BYTES, 8])
def test_tally_counts_every_occurrence(spark, monkeypatch, lane_bytes):
    monkeypatch.setattr(tallies, "LANE_BYTES", lane_bytes)
    texts = ["a" * 70_000, "", "abc~", "~~ "]
    counts_df = tallies.tally(
        make_documents_df(spark, texts), lambda b: get_string_buffers(b["text"])[0], 16
    )
    expected = np.bincount(list("".join(texts).encode()), minlength=256)
    assert list(tallies.collect_counts(counts_df, 256)) == list(expected)


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((120, leaf) for leaf in range(100, 120)),
        (7, 7),
        (50, 50),
    ]
    components_df = connected_components(
        make_df(spark, edges * 2, "left long, right long")
    )
    expected = [(node, 0) for node in range(1, 12)] + [
        (node, 100) for node in range(101, 121)
    ]
    assert table(components_df, "node", "component") == expected


@pytest.mark.parametrize(
    "listed", [[], [None, *range(0, 3_000, 3)]], ids=["none", "many"]
)
def test_bloom_filter_splits_all_rows_without_false_negatives(spark, listed):
    def make_keys_df(keys):
        return make_df(spark, [(key,) for key in keys], "key long")

    df = make_keys_df([None, 0, *range(3_000)])
    bloom_filter = KeyBloomFilter(make_keys_df(listed), ["key"])
    matched_df = bloom_filter.passing(df)
    unmatched_df = bloom_filter.failing(df)
    assert table(matched_df.union(unmatched_df), "key") == table(df, "key")
    matched_keys = {key for key, in table(matched_df, "key")}
    assert matched_keys >= set(listed) - {None} and None not in matched_keys
    assert len(matched_keys) <= len(listed) * 1.05
