"""Tests for exact and approximate vector search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import embeddings
from tillbook.llm import multi_index
from tillbook.llm.exact_search import ColumnarVectorStore, exact_top_k, quantise

INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [nan, 1.0]),
    (930, [-inf]),
    (None, [9.0]),
]


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sequential_dot_product(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
        }
        del scores[query_id]
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def sequential_dot_product(left, right):
    total = 0
    for x, y in zip(left, right):
        total += x * y
    return total


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def make_skewed_vectors(count, dimensions):
    vectors = np.random.default_rng(4).normal(size=(count, dimensions))
    vectors *= np.random.default_rng(5).uniform(0.5, 2, (count, 1))
    vectors[::3] = vectors[0]
    return dict(enumerate(vectors.tolist()))


def test_exact_search_matches_brute_force_across_passes_and_blocks(spark):
    vectors = make_skewed_vectors(400, 21) | {
        500: [0.0] * 21,
        510: [],
        520: [-0.001, 7.0],
    }
    vectors_df = quantise(
        embeddings(spark, [*vectors.items(), (5, vectors[5]), *INVALID_VECTORS]), 256
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = exact_top_k(
        queries_df, vectors_df, 5, 4, pass_queries=20, block_candidates=150
    )
    quantised = {
        vec_id: [int(256 * x // 1) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert collect_sorted(result_df) == brute_force(
        quantised, [vec_id for vec_id in vectors if vec_id % 10 == 0], 5
    )


def test_scores_stay_exact_beyond_double_precision(spark):
    vectors = {vec_id: [2**30, vec_id % 4, -vec_id] for vec_id in range(12)}
    vectors_df = embeddings(spark, vectors.items(), "long")
    result_df = exact_top_k(vectors_df, vectors_df, 3, block_dimensions=1)
    assert collect_sorted(result_df) == brute_force(vectors, vectors, 3)


def test_large_magnitude_vectors_raise_only_if_returned_score_overflows(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1e15],
        2: [0.5, 1e30],
        3: [-1e30, 0.0],
        4: [-1.0, 1.0],
    }
    vectors_df = quantise(embeddings(spark, vectors.items()), 256)
    result_df = exact_top_k(
        vectors_df.filter("vec_id = 0"),
        vectors_df,
        3,
        block_dimensions=1,
        block_candidates=2,
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 32_768),
        (0, 2, 1, 0),
        (0, 3, 4, -65_536),
    ]
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        exact_top_k(vectors_df.filter("vec_id = 1"), vectors_df, 1).collect()


def test_bounds_prune_most_candidates_when_leading_dimensions_dominate():
    vectors = np.random.default_rng(6).normal(size=(2_000, 32))
    vectors = (vectors * 0.8 ** np.arange(32) * 999).astype(int)
    candidates, scores = ColumnarVectorStore(vectors.T, 8).contenders(
        vectors[0], np.array([0]), 5
    )
    assert len(candidates) < 20
    assert (
        np.sort(scores)[-5:].tolist() == np.sort(vectors[1:] @ vectors[0])[-5:].tolist()
    )


def test_traverse_yields_each_cell_once_in_distance_order():
    rng = np.random.default_rng(7)
    codebooks = multi_index.Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert [cell for [cell], _ in codebooks.traverse(query, stride=1)] == np.argsort(
        distances
    ).tolist()


@pytest.mark.parametrize("depth", [1, 50, 3_000, 10**6])
def test_radius_is_smallest_distance_covering_search_depth(depth):
    rng = np.random.default_rng(7)
    codebooks = multi_index.Codebooks(
        rng.normal(size=(100, 3)), rng.normal(size=(70, 2))
    )
    query = rng.normal(size=5)
    cell_sizes = rng.integers(0, 3, 7_000)
    entry_distances = np.sort(
        np.repeat(np.add.outer(*codebooks.half_distances(query)).ravel(), cell_sizes)
    )
    assert (
        codebooks.radius(query, cell_sizes, depth)
        == [*entry_distances[depth - 1 : depth], inf][0]
    )


def test_exhaustive_index_search_matches_brute_force(spark, as_if_huge):
    vectors = make_skewed_vectors(300, 9) | {520: [-0.001, 7.0]}
    ignored_rows = [(5, vectors[5]), (500, [0.0]), (510, []), *INVALID_VECTORS]
    vectors_df = embeddings(spark, [*vectors.items(), *ignored_rows])
    index = multi_index.build_index(vectors_df, sample_rows=100, max_centroids=3)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = multi_index.search(index, queries_df, 8, depth=301, pass_queries=12)
    assert (len(index.cell_sizes), index.cell_sizes.sum()) == (9, len(vectors))
    assert collect_sorted(result_df) == brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 8
    )


def test_estimated_depth_meets_recall_target_on_held_out_queries(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3_000)]
    vectors = dict(enumerate((points + 0.4 * rng.normal(size=points.shape)).tolist()))
    vectors_df = embeddings(spark, vectors.items())
    index = multi_index.build_index(vectors_df)
    depth = multi_index.estimate_depth_for_recall(
        index, vectors_df.filter("vec_id % 30 = 1"), 10, recall=0.96
    )
    actual = collect_sorted(
        multi_index.search(index, vectors_df.filter("vec_id % 30 = 0"), 10, depth)
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, range(0, 3_000, 30), 10)
    }
    assert depth < 600
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, vec_id) in expected for query_id, _, vec_id, _ in actual])
        >= 0.9
    )


@pytest.mark.parametrize("vectors", [{}, {1: [2]}, {1: [2], 2: [-3], 3: [2]}])
def test_search_handles_fewer_than_k_candidates(spark, vectors):
    vectors_df = embeddings(spark, vectors.items(), "long")
    expected = brute_force(vectors, vectors, 5)
    index = multi_index.build_index(vectors_df)
    depth = multi_index.estimate_depth_for_recall(index, vectors_df, 5, 0.9)
    assert collect_sorted(exact_top_k(vectors_df, vectors_df, 5)) == expected
    assert collect_sorted(multi_index.search(index, vectors_df, 5, depth)) == expected
