"""Tests for exact and approximate top-n vector search."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.functions import top_scores as kernel
from reelwise.operators import approximate_search, vector_search
from reelwise.operators.factor_model import FactorModel
from reelwise.queries import list_quality, recommendations
from reelwise.queries.catalog import sql_definition
from tests import tables
from tests.comparison import assert_matches_sql, collect_sorted_rows

DATA_DIR_FIXTURES = ["sample_dir", "medium_dir", "awkward_dir", "empty_dir"]


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 12), st.integers(0, 400), st.booleans())
def test_compute_top_scores_matches_full_sort(seed, n_queries, n_candidates, many_ties):
    rng = np.random.default_rng(seed)
    queries, candidates = (rng.normal(size=(n, 3)) for n in (n_queries, n_candidates))
    if many_ties:
        queries = queries.round()
        candidates = candidates.round()
    limits = rng.choice([1, 3, 10, 500 if seed % 2 else 2], n_queries)
    is_excluded = rng.random((n_queries, n_candidates)) < rng.choice(
        [0, 0.1, 0.99], (n_queries, 1)
    )
    candidate_ids = np.arange(n_candidates) * 7 - 100

    with mock.patch.object(kernel, "FIRST_BAND", rng.choice([1, 20, 1000])):
        actual = kernel.compute_top_scores(
            queries, limits, candidates, candidate_ids, np.nonzero(is_excluded)
        )

    expected = []
    for row, (x, y, z) in enumerate(queries):
        scores = x * candidates[:, 0] + y * candidates[:, 1] + z * candidates[:, 2]
        ranked = sorted(
            zip(-scores[~is_excluded[row]], candidate_ids[~is_excluded[row]])
        )
        expected += [
            (row, candidate_id, -neg_score)
            for neg_score, candidate_id in ranked[: limits[row]]
        ]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize(
    "query",
    [
        recommendations.recommend_all_users,
        recommendations.recommend_unseen_movies,
        recommendations.movie_audiences,
        recommendations.similar_movies,
        list_quality.request_follow_up,
    ],
)
@pytest.mark.parametrize("n_held", [1, 40])
def test_results_match_sql_when_candidates_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, query, n_held
):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_VALUES", n_held * 9)
    monkeypatch.setattr(vector_search, "TILE_VECTORS", 16)
    with mock.patch.object(
        vector_search, "_broadcast", wraps=vector_search._broadcast
    ) as spy:
        assert_matches_sql(
            query(spark, awkward_dir), sql_definition(query), awkward_dir
        )
    assert [call.args[0].count() for call in spy.call_args_list] == [n_held]


@pytest.mark.parametrize("n_movies", [0, 3])
def test_recommends_all_movies_when_fewer_than_top_n(spark, n_movies):
    users = tables.make_input_df(
        spark, "user_factors", [(1, [1.0, 0.0]), (2, [0.0, 0.0])]
    )
    movies = tables.make_input_df(
        spark, "movie_factors", [(n, [n, 1.0]) for n in range(n_movies)]
    )
    model = FactorModel(users, movies, rank=2)
    ascending_ids = tuple(range(n_movies))
    for recommendations_df in (
        model.recommend(),
        approximate_search.recommend_from_shortlists(model),
    ):
        movie_ids_df = recommendations_df.select("user_id", F.col("matches.movie_id"))
        assert collect_sorted_rows(movie_ids_df) == [
            (1, ascending_ids[::-1]),
            (2, ascending_ids),
        ]


def compute_top_k_recall(
    rows: list[tuple], exact_scores: dict[int, dict[int, float]]
) -> float:
    """Validate approximate results and return the fraction in the exact top 10, allowing for ties."""
    results_by_query = defaultdict(list)
    for query_id, *entry in rows:
        results_by_query[query_id].append(entry)
    assert set(results_by_query) == {
        query_id for query_id, scores in exact_scores.items() if scores
    }
    n_hits = 0
    for query_id, entries in results_by_query.items():
        ranks, keys, scores = zip(*entries)
        top_scores = sorted(exact_scores[query_id].values(), reverse=True)[:10]
        assert ranks == tuple(range(1, len(top_scores) + 1))
        assert len(set(keys)) == len(keys) and list(scores) == sorted(
            scores, reverse=True
        )
        assert np.allclose(
            scores, [exact_scores[query_id][key] for key in keys], rtol=0, atol=1e-9
        )
        n_hits += sum(score >= top_scores[-1] - 1e-9 for score in scores)
    return n_hits / len(rows) if rows else 1.0


def compute_exact_scores(
    queries: dict, candidates: dict
) -> dict[int, dict[int, float]]:
    matrix = np.array(list(candidates.values()))
    return {
        query_id: dict(zip(candidates, (matrix @ v).tolist()))
        for query_id, v in queries.items()
    }


def compute_recommendation_recall(spark, data_dir: str) -> float:
    users, movies = (
        tables.read_saved_vectors(data_dir, side) for side in ("user", "movie")
    )
    rows = collect_sorted_rows(recommendations.approx_recommendations(spark, data_dir))
    return compute_top_k_recall(rows, compute_exact_scores(users, movies))


def compute_similar_user_recall(spark, data_dir: str) -> float:
    vectors = tables.read_saved_vectors(data_dir, "user")
    unit_vectors = {
        user: v / np.linalg.norm(v) for user, v in vectors.items() if v.any()
    }
    target_ids = tables.query_duckdb(
        data_dir, "FROM target_users WHERE user_id IS NOT NULL"
    )["user_id"]
    similarities = compute_exact_scores(
        {user: unit_vectors[user] for user in target_ids if user in unit_vectors},
        unit_vectors,
    )
    for user, neighbor_scores in similarities.items():
        del neighbor_scores[user]
    rows = collect_sorted_rows(recommendations.approx_similar_users(spark, data_dir))
    return compute_top_k_recall(rows, similarities)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approximate_search_meets_recall_thresholds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert compute_recommendation_recall(spark, data_dir) >= 0.93
    assert compute_similar_user_recall(spark, data_dir) >= 0.88


def test_approximate_search_expands_for_unclustered_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_search, "TILE_VECTORS", 200)
    monkeypatch.setattr(approximate_search, "FIRST_SHORTLIST_FACTOR", 2)
    rng = np.random.default_rng(2)
    input_tables = {
        "user_factors": list(enumerate(rng.normal(size=(900, 24)).tolist())),
        "movie_factors": list(enumerate(rng.normal(size=(700, 24)).tolist())),
        "target_users": list(zip(range(0, 900, 2))),
    }
    data_dir = tables.write_data_dir(tmp_path, input_tables)
    assert compute_recommendation_recall(spark, data_dir) >= 0.93
    assert compute_similar_user_recall(spark, data_dir) >= 0.88


def test_outlier_user_gets_full_neighbor_list(spark, tmp_path):
    rng = np.random.default_rng(4)
    centroids = np.repeat(np.eye(8), [520, 40, 10, 10, 10, 10, 9, 1], axis=0)
    clustered_vectors = centroids + rng.normal(0, 0.001, centroids.shape)
    input_tables = {
        "user_factors": list(enumerate(clustered_vectors.tolist())),
        "target_users": list(zip(range(len(clustered_vectors)))),
    }
    assert (
        compute_similar_user_recall(
            spark, tables.write_data_dir(tmp_path, input_tables)
        )
        >= 0.88
    )


@pytest.mark.parametrize(
    "query",
    [recommendations.approx_recommendations, recommendations.approx_similar_users],
)
def test_approximate_search_is_independent_of_partitioning(
    spark, sample_dir, configure, query
):
    expected = collect_sorted_rows(query(spark, sample_dir))
    configure("spark.sql.shuffle.partitions", "11")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_rows(query(spark, sample_dir)) == expected
