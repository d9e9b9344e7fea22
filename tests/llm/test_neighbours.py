"""Tests that exact nearest-neighbour search matches brute force and approximate search meets its target recall."""

import math

import numpy as np
import pytest

from snapstrata.llm.neighbours import VectorIndex
from snapstrata.llm.vantage_tree import VantageTree, _TopKNeighbours
from snapstrata.sources.literal import literal_rows
from tests.support import values


def table(spark, rows):
    return literal_rows(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda n: (-scores[n], n),
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest[:k], 1)
        ]
    return results


def test_exact_search_matches_brute_force_across_shards_blocks_duplicates_and_norms(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 5)) * rng.lognormal(size=(900, 1))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist())).selectExpr(
        "*", "0 AS shard", "0 AS score"
    )
    base_index = VectorIndex.build(df, shard_size=200, leaf_size=8)
    index = VectorIndex(base_index.slots, base_index.shards, block_size=25)
    assert index.slots.count() == 900
    assert values(
        index.search(df.filter("vec_id % 10 = 0"), 7)
    ) == brute_force_neighbours(vectors, range(0, 900, 10), 7)


def test_id_with_multiple_vectors_is_ranked_once(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 1, 4)) + rng.normal(0, 0.05, (60, 5, 4))
    df = table(
        spark,
        [
            (vec_id, vector)
            for vec_id, group in enumerate(vectors.tolist())
            for vector in group
        ],
    )
    actual = values(
        VectorIndex.build(df, shard_size=150, leaf_size=32).search(
            df.filter("vec_id < 5"), 20
        )
    )
    scores = np.einsum("aik,bjk->abij", vectors, vectors).max(axis=(2, 3))
    expected = []
    for query_id in range(5):
        nearest = [
            vec_id for vec_id in np.argsort(-scores[query_id]) if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[query_id, vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    assert len(actual) == 100 and actual == expected


def test_tuned_factor_prunes_while_maintaining_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 32))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.5, (3000, 32)
    )
    df = table(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, shard_size=1500, leaf_size=32)
    queries = df.filter("vec_id % 20 = 0")
    factor = index.tuned_factor(queries, 10, recall=0.95, sample_size=50)
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 3000, 20), 10
        )
    }
    recall = len(
        ground_truth.intersection(
            values(index.search(queries, 10, factor), "query_id", "vec_id")
        )
    ) / len(ground_truth)
    assert 1 < factor < 8 and recall >= 0.9
    assert index.recalls(queries, 10, [factor]) == {
        1.0: 1.0,
        factor: pytest.approx(recall),
    }


def test_larger_factor_visits_fewer_vectors(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(4000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(np.arange(4000), vectors, 16)
    original_offer = _TopKNeighbours.offer
    visit_counts = []

    def counting_offer(top_k, query_indices, ids, leaf):
        visit_counts[-1] += len(query_indices) * len(ids)
        original_offer(top_k, query_indices, ids, leaf)

    monkeypatch.setattr(_TopKNeighbours, "offer", counting_offer)
    for factor in (1, 3):
        visit_counts.append(0)
        tree.search(np.arange(100), vectors[:100], 5, factor)
    assert visit_counts[1] < visit_counts[0] < 0.2 * 100 * 4000


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 3.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    index = VectorIndex.build(df)
    assert values(index.search(df.filter("vec_id != 2"), 20)) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        index.search(df, 5, factor=0.5)


def test_empty_index_returns_no_results(spark):
    df = table(spark, [(1, [1.0])])
    index = VectorIndex.build(df.limit(0))
    assert index.tuned_factor(df.limit(0), 5, recall=0.9) == 1
    assert index.search(df, 5).isEmpty()
