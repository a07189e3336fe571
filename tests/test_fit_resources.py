"""Test shuffle and disk usage of model fitting and scoring."""

import pytest
from reelwise.operators.factor_model import FactorModel, predict_with_models
from tests import tables
from tests.comparison import assert_same_rows
from tests.test_physical_plans import get_executed_plan


def test_scoring_avoids_shuffle_after_joining_user_factors(spark, long_catalogue):
    def make_factors(id_col: str, n_rows: int):
        return spark.range(n_rows).selectExpr(
            f"id AS {id_col}", f"array(float(id), {n_rows}F) AS features"
        )

    models = {
        name: FactorModel(
            make_factors("user_id", n_users), make_factors("movie_id", n_movies), 2
        )
        for name, n_users, n_movies in [("saved", 8, 40), ("candidate", 9, 35)]
    }
    ratings_df = tables.make_input_df(
        spark, "ratings", [(u, m, 3.0) for u in range(10) for m in range(45)]
    )
    predictions_df = predict_with_models(ratings_df, models)
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(predictions_df).partition("Exchange")[0]
    )
    expected = [
        (u, m, 3.0, u * m + 320.0, u * m + 315.0) for u in range(8) for m in range(35)
    ]
    assert_same_rows(predictions_df, expected)
