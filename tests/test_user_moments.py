"""Test that user moments are aggregated after partitioning the ratings by user."""

from reelwise.operators import joins
from reelwise.operators.least_squares import compute_partner_moments
from reelwise.queries import inputs
from tests.comparison import assert_same_rows
from tests.test_physical_plans import get_executed_plan


def test_shuffles_ratings_instead_of_moments(spark, sample_dir, monkeypatch):
    ratings = inputs.ratings(spark, sample_dir)
    model = inputs.saved_model(spark, sample_dir)
    expected_df = compute_partner_moments(ratings, "user_id", model.movies, model.rank)
    monkeypatch.setattr(joins, "TOO_SMALL_TO_SAMPLE", 10**6)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    repartitioned_df = compute_partner_moments(
        ratings, "user_id", model.movies, model.rank
    )
    assert (
        "Aggregate"
        not in get_executed_plan(repartitioned_df).partition(
            "Exchange hashpartitioning"
        )[2]
    )
    assert_same_rows(repartitioned_df, expected_df)
