"""Test tree-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from reelwise.llm import neighbours, queries
from reelwise.llm.kmeans_tree import KMeansTree
from reelwise.llm.neighbours import TreeIndex
from tests.comparison import assert_same_rows
from tests.llm import corpus


def compute_recall(result, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate each query's ranks and scores, and return recall@k against the exact neighbours."""
    by_query = dict(iter(result.toPandas().sort_values("rank").groupby("query_id")))
    hits = 0
    assert sorted(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        sort_keys = list(zip(-rows["score"], rows["vec_id"]))
        assert list(rows["rank"]) == list(range(1, k + 1)) and sort_keys == sorted(
            set(sort_keys)
        )
        assert np.allclose(
            rows["score"], scores[rows["vec_id"]], rtol=1e-12, atol=1e-12
        )
        hits += np.isin(rows["vec_id"], np.argsort(-scores, kind="stable")[:k]).sum()
    return hits / (k * len(by_query))


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 12))[rng.integers(40, size=n_rows)]
    return (centres + rng.normal(0, 0.3, centres.shape)) * rng.lognormal(
        0, 0.4, (n_rows, 1)
    )


def test_query_meets_target_recall(spark, sample_dir):
    embeddings = corpus.read(sample_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings["embedding"]).astype(np.float64)
    result = queries.nearest_embeddings(spark, sample_dir)
    assert compute_recall(result, vectors, range(0, len(vectors), 20), k=20) >= 0.9


def test_best_bins_visits_each_leaf_once_in_best_first_order():
    vectors = make_clustered_vectors(5000)
    tree = KMeansTree.fit(vectors, leaf_rows=20)
    leaves = tree.leaves_of(vectors)
    relative_ranks = []
    for query in vectors[:50]:
        order = list(tree.best_bins(query))
        assert sorted(order) == list(np.flatnonzero(np.diff(tree.bounds) == 0))
        relative_ranks.append(
            order.index(leaves[(vectors @ query).argmax()]) / len(order)
        )
    assert np.mean(relative_ranks) < 0.03


def test_recall_with_varied_norms_small_sample_and_duplicates(
    spark, monkeypatch, salted_joins
):
    for name, value in {
        "SHARD_ROWS": 300,
        "TILE_QUERIES": 100,
        "CALIBRATION_QUERIES": 120,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = make_clustered_vectors(4000)
    vectors[::3] = 4 * vectors[0]
    embeddings = corpus.make_embeddings(spark, enumerate(vectors.tolist()), "double")
    index = TreeIndex(embeddings, sample_values=12 * 800)
    assert index.rows.count() == len(vectors)
    result = index.search(embeddings.where("vec_id % 10 = 0"), k=10)
    assert compute_recall(result, vectors, range(0, 4000, 10), k=10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 1, 1]]
    valid = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [-2, 0]),
        (13, [0, 1]),
        (12, [0, 3]),
        (None, [1, 1]),
    ]
    embeddings = corpus.make_embeddings(spark, [*enumerate(invalid), *valid])
    result = TreeIndex(embeddings).search(embeddings.where("vec_id <= 10"), k=20)
    assert_same_rows(result, [(10, 1, 12, 0.0), (10, 2, 13, 0.0), (10, 3, 11, -2.0)])


@pytest.mark.parametrize("n_rows, n_queries", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_result_is_empty_without_queries_or_neighbours(spark, n_rows, n_queries):
    index_df, query_df = (
        corpus.make_embeddings(spark, [(0, [1.0])] * n) for n in (n_rows, n_queries)
    )
    assert TreeIndex(index_df).search(query_df, k=3).isEmpty()
