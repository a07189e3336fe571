"""Test that rows with non-skewed keys are shuffled into bounded partitions before aggregation."""

import pytest
from pyspark.sql import functions as F

from reelwise.operators import joins
from reelwise.operators.quality import audit, collapse_pairs
from reelwise.queries import preparation
from reelwise.queries.catalog import sql_definition
from tests.comparison import assert_matches_sql
from tests.test_physical_plans import get_executed_plan


def test_gather_bounds_partition_size_and_isolates_hot_keys(
    spark, salted_joins, monkeypatch
):
    monkeypatch.setattr(joins, "GATHERED_ROWS_PER_TASK", 200)
    df = spark.range(4000).selectExpr(
        "CASE WHEN id > 1000 THEN id WHEN id > 0 THEN 1 END AS key"
    )
    rare_df, hot_df = joins.SkewAwareLookup(df, "key").gather(df)
    partition_sizes = [
        size for _, size in rare_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (sum(partition_sizes), hot_df.count()) == (3000, 1000) and max(
        partition_sizes
    ) <= 200


@pytest.mark.parametrize(
    "query", [preparation.ratings_quality_audit, preparation.one_rating_per_pair]
)
def test_repartitioned_pair_queries_match_reference_sql(
    spark, awkward_dir, salted_joins, query
):
    assert_matches_sql(query(spark, awkward_dir), sql_definition(query), awkward_dir)


@pytest.mark.parametrize("by_pair", [audit, collapse_pairs])
def test_pairs_are_repartitioned_before_aggregation(spark, salted_joins, by_pair):
    ratings_df = spark.range(200).selectExpr(
        "id AS user_id", "id AS movie_id", "3d AS rating"
    )
    assert (
        "Aggregate"
        not in get_executed_plan(by_pair(ratings_df)).rpartition("Exchange")[2]
    )
