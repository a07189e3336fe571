"""Compare bias fitting, fold-in and ALS iterations with reference linear algebra implementations."""

import re

import pytest

from reelwise.operators import alternation
from reelwise.operators.biases import fit_user_and_movie_biases
from reelwise.plans import models
from reelwise.queries import inputs
from reelwise.queries.baselines import bias_baseline
from reelwise.queries.models import fold_in_new_users, warm_start_convergence
from reelwise.sources.published import Table
from reelwise.sources.scratch import materialize
from tests import brute_force, tables
from tests.brute_force import root_mean_square
from tests.comparison import assert_same_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def reference_refinement(data_dir: str, iterations: int):
    """Warm-start ALS from the saved movie vectors and return the RMSE curve and final vectors."""
    movies, ratings = tables.read_saved_vectors(
        data_dir, "movie"
    ), tables.read_valid_ratings(data_dir)
    ratings = ratings[ratings["movie_id"].isin(list(movies))]
    splits = ratings[ratings["digit"] < 8], ratings[ratings["digit"] >= 8]
    rmse_curve = []
    for iteration in range(1, iterations + 1):
        users, movies = brute_force.run_als_iteration(splits[0], movies)
        errors = (
            brute_force.prediction_errors(split, users, movies) for split in splits
        )
        rmse_curve.append((iteration, *map(root_mean_square, errors)))
    return rmse_curve, users, movies


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_bias_baseline_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.fit_biases(tables.read_valid_ratings(data_dir))
    assert_same_rows(bias_baseline(spark, data_dir), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_fold_in_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users, movies = (
        tables.read_saved_vectors(data_dir, side) for side in ("user", "movie")
    )
    ratings = tables.read_valid_ratings(data_dir)
    ratings = ratings[ratings["movie_id"].isin(list(movies))]
    ratings = ratings[~ratings["user_id"].isin(list(users))]
    new_user_vectors = brute_force.fit_ridge_vectors(
        ratings, "user_id", "movie_id", movies
    )
    expected = []
    for user_id, user_ratings in ratings.groupby("user_id"):
        fit_rmse = root_mean_square(
            brute_force.prediction_errors(user_ratings, new_user_vectors, movies)
        )
        expected.append(
            (user_id, len(user_ratings), list(new_user_vectors[user_id]), fit_rmse)
        )
    assert_same_rows(fold_in_new_users(spark, data_dir), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_warm_start_convergence_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rmse_curve, _, _ = reference_refinement(data_dir, iterations=10)
    assert_same_rows(warm_start_convergence(spark, data_dir), rmse_curve)


def test_biases_match_reference_with_salted_joins(spark, awkward_dir, salted_joins):
    expected = brute_force.fit_biases(
        tables.read_valid_ratings(awkward_dir), iterations=6, damping=2
    )
    assert_same_rows(
        fit_user_and_movie_biases(inputs.ratings(spark, awkward_dir), 6, 2), expected
    )
