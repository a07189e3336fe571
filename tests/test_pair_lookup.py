"""Tests for PairLookup, which uses a broadcast join for popular movies."""

import pytest
from reelwise.operators import joins
from reelwise.operators.splitting import assign_training_folds
from tests import tables
from tests.comparison import assert_same_rows
from tests.test_physical_plans import get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pair_lookup_matches_two_standard_joins(spark, long_catalogue, how):
    pairs = [(n % 7, n * n % 61) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 99),
    ] * 20
    ratings = tables.make_input_df(spark, "ratings", [(*pair, 3.0) for pair in pairs])
    users = spark.range(5).selectExpr("id AS user_id", "-id AS taste")
    movies = spark.range(60).selectExpr("id % 55 AS movie_id", "nullif(id, 4) AS genre")
    expected_df = ratings.join(users, "user_id", how).join(movies, "movie_id", how)
    joined_df = (
        joins.PairLookup(ratings)
        .join(ratings, users, movies, how)
        .select(expected_df.columns)
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df).partition("Exchange")[0]
    assert_same_rows(joined_df, expected_df)
