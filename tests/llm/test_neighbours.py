"""Test that the permutation index has high recall against brute force and exact scores."""

import math
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries
from holdfast.llm.neighbours import InvertedFiles, build_index, search
from tests.compare import table
from tests.llm.corpora import make_df, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    result_df, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    """Validate ranks and scores, then return recall@k against exact search."""
    rows = table(result_df, "query_id", "rank", "vec_id", "score")
    hits = 0
    assert [row[:2] for row in rows] == [
        (q, r) for q in sorted(query_ids) for r in range(1, k + 1)
    ]
    for start in range(0, len(rows), k):
        (query_id, *_), _, nearest, scores = zip(*rows[start : start + k])
        exact = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del exact[query_id]
        assert list(scores) == sorted(scores, reverse=True)
        assert list(scores) == pytest.approx(
            [exact[vec_id] for vec_id in nearest], rel=1e-12
        )
        hits += len(set(nearest) & set(sorted(exact, key=exact.get)[-k:]))
    return hits / len(rows)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(30)], np.uint16)
    positions = np.full((30, 12), 5)
    np.put_along_axis(positions, permutations.astype(int), np.arange(5), axis=1)
    distances = InvertedFiles(permutations, 12).footrule(permutations[0])
    assert list(distances) == list(np.abs(positions - positions[0]).sum(axis=1))


@pytest.mark.parametrize(("rows", "depth"), [(255, 22), (257, 23), (3, 361), (3, 362)])
def test_footrule_is_exact_at_integer_overflow_boundaries(rows, depth):
    rng = np.random.default_rng(0)
    num_pivots = depth + 9
    permutations = np.array(
        [rng.permutation(num_pivots)[:depth] for _ in range(rows)], np.uint16
    )
    positions = np.full((rows, num_pivots), depth)
    np.put_along_axis(positions, permutations.astype(int), np.arange(depth), axis=1)
    distances = InvertedFiles(permutations, num_pivots).footrule(permutations[-1])
    assert list(distances) == list(np.abs(positions - positions[-1]).sum(axis=1))


def test_footrule_peak_memory_per_entry_is_bounded():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(128) for _ in range(1000)], np.uint16)
    inverted_files = InvertedFiles(permutations, 128)
    tracemalloc.start()
    try:
        inverted_files.footrule(permutations[0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * permutations.size


def test_recall_on_embeddings_table(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    result_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert recall(result_df, ids, vectors, ids[ids % 20 == 0], k=20) >= 0.9


def test_recall_across_shards_and_blocks_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.neighbours.SHARD_ROWS", 150)
    rng = np.random.default_rng(1)
    ids = np.arange(600)
    vectors = rng.normal(size=(600, 24)) * rng.lognormal(sigma=0.3, size=(600, 1))
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df)
    assert (index.shards, index.entries.count()) == (4, 600)
    result_df = search(index, df.where("vec_id % 3 = 0"), k=5, min_reranked=5)
    assert recall(result_df, ids, vectors, ids[::3], k=5) >= 0.9


def test_handles_ties_duplicates_short_vectors_and_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in (*range(400, 9, -1), 11)]
    rows = [*enumerate(invalid_vectors), (None, [9.0, 9.0]), (8, [3.0]), *duplicates]
    df = add_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "score", "rank", "shard", "vector"
    )
    result_df = search(build_index(df), df.where("vec_id IS NULL OR vec_id <= 11"), k=3)
    assert table(result_df, "query_id", "rank", "vec_id", "score") == [
        *((8, 1, 10, 3.0), (8, 2, 11, 3.0), (8, 3, 12, 3.0)),
        *((10, 1, 8, 3.0), (10, 2, 11, 2.0), (10, 3, 12, 2.0)),
        *((11, 1, 8, 3.0), (11, 2, 10, 2.0), (11, 3, 12, 2.0)),
    ]


def test_top_k_is_deduplicated_by_vector_id(spark):
    other_rows = [(vec_id, [float(vec_id // 2)]) for vec_id in range(2, 20)]
    df = make_df(
        spark,
        [(0, [1.0]), *((1, [50.0 + n]) for n in range(9)), *other_rows],
        VECTOR_SCHEMA,
    )
    result_df = search(build_index(df), df.where("vec_id = 0"), k=4)
    expected = [(1, 1, 58.0), (2, 18, 9.0), (3, 19, 9.0), (4, 16, 8.0)]
    assert table(result_df, "rank", "vec_id", "score") == expected


def test_nan_scores_from_overflow_do_not_displace_valid_results(spark):
    overflow_rows = [(vec_id, [1e200, -1e200]) for vec_id in range(1, 6)]
    rows = [(0, [1e200, 1e200]), *overflow_rows, (6, [1.0]), (7, [-1.0]), (8, [2.0])]
    df = make_df(spark, rows, VECTOR_SCHEMA)
    result_df = search(build_index(df), df.where("vec_id = 0"), k=2)
    assert table(result_df, "rank", "vec_id", "score") == [(1, 8, 2e200), (2, 6, 1e200)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = make_df(spark, rows, VECTOR_SCHEMA)
    assert search(build_index(df), df, k=3).count() == 0
