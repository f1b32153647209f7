"""Test that the tiled similarity join returns the same pairs and components as brute force."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard, queries, queries_sql
from holdfast.llm.arrays import mix64
from holdfast.llm.shingles import SimilarityConfig, bitmap_of, stack_bitmaps
from holdfast.llm.tasks import BLOCK_BYTES
from tests.compare import assert_same_rows, run_sql, table
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_df,
    add_conflicting_columns,
)

LOOSE_SIMILARITY = SimilarityConfig(width=2, percent=70)


def make_near_threshold_texts() -> list[str]:
    """Build clusters of successively edited texts, with many pairs near the Jaccard threshold."""
    rng = random.Random(0)
    prefix = generate_text(30, 0)
    texts = [
        f"{prefix} {generate_text(5 * cluster, cluster)}" for cluster in range(1, 4)
    ]
    for seed in range(110):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 5), seed))
    return texts


def brute_force_similar_pairs(texts: list[str]) -> list[tuple[int, int]]:
    words = [re.findall(r"\S+", text) for text in texts]
    shingle_sets = [set(zip(row, row[1:])) for row in words]
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(left & right) >= LOOSE_SIMILARITY.percent * len(left | right)
    ]


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 2)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 90), min_size=1, max_size=80)] * 2, st.integers(1, 100))
def test_candidate_filters_have_no_false_negatives(left, delta, percent):
    right = left ^ delta or left
    similarity = SimilarityConfig(percent=percent)
    arrays = [
        np.sort(mix64(np.array(list(members), np.uint64))) for members in (left, right)
    ]
    is_similar = 100 * len(left & right) >= percent * len(left | right)
    assert similarity.links(*arrays) == is_similar
    if is_similar:
        bitmaps = stack_bitmaps(list(map(bitmap_of, arrays)))
        assert similarity.may_link(
            len(left), bitmaps[0], np.array([len(right)]), bitmaps[1:]
        )
        shared = np.intersect1d(
            *(a[: similarity.prefix_length(len(a))] for a in arrays)
        )
        assert len(shared) > similarity.shared_by_chance(max(map(len, arrays)))


@pytest.mark.parametrize("percent", [1, 80, 85, 100])
def test_prefix_overlap_is_sufficient_when_differences_sort_first(percent):
    similarity = SimilarityConfig(percent=percent)
    for sizes in combinations_with_replacement(range(1, 260), 2):
        if (overlap := similarity.overlap_needed(*sizes)) <= sizes[0]:
            shared = min(
                overlap, *(similarity.prefix_length(n) - (n - overlap) for n in sizes)
            )
            assert shared > similarity.shared_by_chance(sizes[1])


def test_bitmap_filter_prunes_disjoint_sets():
    bitmaps = stack_bitmaps(
        [bitmap_of(s) for s in mix64(np.arange(900, dtype="u8")).reshape(9, -1)]
    )
    assert (
        not SimilarityConfig()
        .may_link(100, bitmaps[0], np.full(8, 100), bitmaps[1:])
        .any()
    )


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.JACCARD_COMPONENTS)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_components_match_brute_force_when_cells_exceed_tile_size(spark, tiny_tiles):
    texts = make_near_threshold_texts()
    component_ids = list(range(len(texts)))
    for pair in brute_force_similar_pairs(texts):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            low if component == high else component for component in component_ids
        ]
    components_df = jaccard.jaccard_components(
        make_documents_df(spark, texts), LOOSE_SIMILARITY
    )
    assert table(components_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )


def test_returns_each_similar_pair_of_distinct_texts_once(
    spark, tiny_tiles, as_if_large
):
    texts = make_near_threshold_texts()
    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts)
        if canonical_ids.issuperset(pair)
    ]
    pairs_df = jaccard.jaccard_links(make_documents_df(spark, texts), LOOSE_SIMILARITY)
    assert table(pairs_df, "left_id", "right_id") == expected


def test_deduplication_keeps_one_row_per_group_with_edge_cases(spark):
    long_text = " ".join(map(str, range(BLOCK_BYTES // 6)))
    rows = [
        *(
            (None, "a b c"),
            (1, None),
            (2, ""),
            (3, ""),
            (4, "A b"),
            (4, "A b"),
            (5, "a  B"),
        ),
        # Sharing 4 of 5 shingles meets the threshold exactly; 3 of 4 is below it.
        *((6, "a b c d e f g h"), (7, "a b c d e f g h i"), (8, "a b c d e f g")),
        *((9, long_text), (10, f"new {long_text}"), (10, "another text under that id")),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, rows), "digest", "component_id", "size"
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert table(deduped_df, "doc_id", "text") == [
        rows[i] for i in (1, 2, 3, 4, 7, 9, 10, 12)
    ]


def test_deduplication_keeps_bloom_filter_false_positives(spark, either_filter):
    texts = [generate_text(30, seed) for seed in range(100)]
    deduped_df = jaccard.drop_near_duplicates(make_documents_df(spark, texts * 3))
    assert table(deduped_df, "doc_id", "text") == list(enumerate(texts))
