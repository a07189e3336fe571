"""Tests for movie neighborhoods, recommendation explanations and taste segments."""

import random

import numpy as np
import pytest

from reelwise.operators import neighborhood
from reelwise.queries import baselines
from reelwise.queries.recommendations import recommendation_reasons, taste_segments
from reelwise.sources.published import Table
from tests import brute_force, tables
from tests.comparison import assert_matches_sql, assert_same_rows


def test_neighbor_predictions_match_sql_with_small_tiles(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(neighborhood, "LINKS_PER_BLOCK", 1000)
    monkeypatch.setattr(neighborhood, "LOOKUPS_PER_TILE", 2000)
    monkeypatch.setattr(neighborhood, "LOOKUPS_AT_ONCE", 100)
    predictions = baselines.neighbor_predictions(spark, sample_dir)
    assert_matches_sql(predictions, baselines.NEIGHBOR_PREDICTIONS_SQL, sample_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_explanations_match_refit_with_other_ratings_zeroed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    movies = tables.read_saved_vectors(data_dir, "movie")
    ratings = tables.read_valid_ratings(data_dir)
    expected = brute_force.explain_recommendations(
        ratings[ratings["movie_id"].isin(list(movies))], movies
    )
    assert_same_rows(recommendation_reasons(spark, data_dir), expected)


@pytest.mark.parametrize("n_users", [0, 3])
def test_taste_segments_handle_few_distinct_vectors_and_no_movies(
    spark, tmp_path, n_users
):
    users = [(5, [0.0, 0.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0])][:n_users]
    segments_df = taste_segments(
        spark, tables.write_data_dir(tmp_path, {"user_factors": users})
    )
    assert_same_rows(
        segments_df, [(5, 2, 0.0, None), (6, 1, 0.0, None), (7, 1, 0.0, None)][:n_users]
    )
