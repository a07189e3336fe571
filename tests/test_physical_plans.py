"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from reelwise.queries import (
    evaluation,
    profile,
)
from tests.comparison import assert_matches_sql


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after AQE, including subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def test_validity_filters_are_pushed_down(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(profile.rating_distribution(spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "GreaterThanOrEqual(rating,0.5)" in pushed_filters
        and "IsNotNull(user_id)" in pushed_filters
    )


def test_top_n_queries_avoid_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        profile.top_rated_movies(spark, sample_dir)
    )
    user_profiles_plan = get_executed_plan(profile.user_profiles(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", user_profiles_plan)


@pytest.mark.parametrize(
    "query",
    [
        profile.rating_distribution,
        profile.rating_description,
        profile.top_active_users,
        profile.user_activity_histogram,
    ],
)
def test_shared_aggregates_reuse_exchange(spark, sample_dir, query):
    assert "ReusedExchange" in get_executed_plan(query(spark, sample_dir))


def test_scoring_uses_codegen_and_aggregates_once(spark, sample_dir):
    plan = get_executed_plan(evaluation.metric_summary(spark, sample_dir))
    assert "Python" not in plan and "lambda" not in plan
    assert plan.count("Exchange SinglePartition") == 1
