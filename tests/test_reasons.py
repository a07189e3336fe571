"""Test that explanations are computed in each user's partition without shuffling moments or vectors."""

import numpy as np
import pytest

from reelwise.operators import joins, reasons
from reelwise.sources.scratch import materialize
from tests import tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.test_physical_plans import get_executed_plan


@pytest.fixture(scope="module")
def inputs(spark):
    rng = np.random.default_rng(3)
    pairs = [
        (user_id, int(movie_id))
        for user_id in range(30)
        for movie_id in rng.integers(0, 22, 4)
    ]
    pairs += [(99, n % 15) for n in range(200)]
    ratings = tables.make_input_df(
        spark, "ratings", [(*pair, float(rng.integers(1, 6))) for pair in pairs]
    )
    vectors = list(enumerate(rng.normal(size=(10, 3)).tolist() * 2))
    movies = spark.createDataFrame(vectors, "movie_id bigint, features array<float>")
    return materialize(ratings), materialize(movies)


def test_avoids_materializing_moments_and_exploding_movie_pairs(inputs, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        reasons,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    plan = get_executed_plan(reasons.recommend_with_explanations(*inputs))
    assert not any("moments" in df.columns for df in materialized_dfs)
    assert "influence" not in plan


def test_salting_preserves_explanations_for_hot_user(inputs, request, monkeypatch):
    unsalted_rows = collect_sorted_rows(reasons.recommend_with_explanations(*inputs))
    request.getfixturevalue("salted_joins")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    salted_df = reasons.recommend_with_explanations(*inputs)
    assert "influence" in get_executed_plan(salted_df)
    assert_same_rows(salted_df, unsalted_rows)
