"""Test salted joins, running totals, train/test splits and rounding."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.functions.ratings import PAIR_KEY, format_rating
from reelwise.functions.splits import Holdout
from reelwise.operators.joins import SkewAwareLookup, skew_aware_join
from reelwise.operators.ordering import with_row_index, with_running_totals
from reelwise.operators.quality import filter_valid_ratings
from reelwise.operators.splitting import assign_pair_splits
from reelwise.queries.baselines import seeded_random_split
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_table, small_table
from tests import tables
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def skewed_facts(spark):
    """Build a fact table where a third of the rows share a hot key and a sixth have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 6 != 1, F.col("id") % 1000
    )
    return spark.range(600_000, numPartitions=24).select(join_key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    facts_df = skewed_facts(spark)
    lookup_df = spark.range(900).selectExpr("int(id) AS key", "-id AS value")
    salted_df = skew_aware_join(facts_df, lookup_df, "key", how)
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(
        salted_df.groupBy(unsalted_df.columns).count(),
        unsalted_df.groupBy(unsalted_df.columns).count(),
    )


def test_hot_key_is_spread_across_partitions(spark, without_broadcasts):
    joined_df = skew_aware_join(
        skewed_facts(spark), spark.range(1000).toDF("key"), "key"
    )
    partition_ids_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    partition_counts = (
        partition_ids_df.where("key = 7").groupBy("task").count().toPandas()["count"]
    )
    assert (
        len(partition_counts) >= 4
        and partition_counts.max() < partition_counts.sum() / 2
    )


def test_hot_key_detection_is_deterministic_at_threshold(spark, without_broadcasts):
    facts_df = spark.range(500_000, numPartitions=4).selectExpr("id % 10 AS key")
    first, *others = (SkewAwareLookup(facts_df, "key")._salts_needed for _ in range(3))
    assert others == [first, first]


@pytest.mark.parametrize("by_expression", [False, True])
def test_running_totals_accumulate_across_partitions(
    spark, without_broadcasts, by_expression
):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaabc"), position, rng.randrange(-5, 9))
        for position in range(-300, 300)
    ]
    df = small_table(spark, rows, "group string, at int, amount int")
    bucket_expr = F.floor(F.col("at") / 37) if by_expression else None
    totals_df = with_running_totals(
        df, {"sum": F.col("amount")}, ["at"], ["group"], bucket_expr
    )
    expected = []
    for group in "abc":
        group_rows = [row for row in rows if row[0] == group]
        running_totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(totals_df, expected)


def test_row_index_is_contiguous_across_partitions(spark, without_broadcasts):
    indexed_df = with_row_index(
        spark.range(5000, numPartitions=7), "number", [F.desc("id")]
    )
    assert collect_sorted_rows(indexed_df) == [(key, 4999 - key) for key in range(5000)]


def test_format_rating_matches_exact_rounding_to_one_decimal(spark):
    midpoints = np.arange(55, 500, 10) / 100
    values = [
        *(np.arange(50, 501) / 100),
        *np.nextafter(midpoints, 0),
        *np.nextafter(midpoints, 9),
    ]
    df = small_table(spark, zip(values), "rating double")
    formatted_df = df.select("rating", format_rating(F.col("rating")))
    assert sorted(map(tuple, formatted_df.collect())) == sorted(
        (v, f"{v:.1f}") for v in values
    )


def test_seeded_split_is_unbiased_per_user_and_movie(spark):
    pairs_df = spark.range(90_000).selectExpr(
        "id div 300 AS user_id", "id % 300 * 30 AS movie_id"
    )
    is_train, is_train_other_seed = (
        Holdout(seed=seed).trains().cast("int") for seed in (42, 43)
    )
    for keys in ([], ["user_id"], ["movie_id"]):
        deviation = F.abs(F.sum(is_train) - 0.8 * F.count("*")) / F.sqrt(F.count("*"))
        assert (
            pairs_df.groupBy(keys).agg(deviation.alias("d")).agg(F.max("d")).first()[0]
            < 2.5
        )
    assert abs(pairs_df.agg(F.corr(is_train, is_train_other_seed)).first()[0]) < 0.02
    fold_sizes = (
        pairs_df.where(is_train == 1)
        .groupBy(Holdout(seed=42).fold())
        .count()
        .toPandas()["count"]
    )
    assert list(fold_sizes) == pytest.approx([24_000] * 3, rel=0.03)


def test_seeded_split_assigns_each_pair_once_regardless_of_partitioning(
    spark, awkward_dir
):
    split_df = seeded_random_split(spark, awkward_dir)
    pair_counts = tables.read_valid_ratings(awkward_dir).groupby(PAIR_KEY).size()
    assert_same_rows(
        split_df.drop("side"), [(*pair, n) for pair, n in pair_counts.items()]
    )
    repartitioned_df = filter_valid_ratings(
        read_table(spark, awkward_dir, "ratings")
    ).repartition(7)
    assert_same_rows(assign_pair_splits(repartitioned_df, Holdout(seed=42)), split_df)


@pytest.mark.parametrize("arguments", [(0,), (100, 1), (75,)])
def test_holdout_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Holdout(*arguments)
