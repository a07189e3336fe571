"""Approximate aggregations using fixed-size sketches, for tables where exact ones are too costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import PAIR_KEY, week_start
from reelwise.operators.frames import aggregate_to_rows, make_struct, union_all
from reelwise.operators.profile import sparsity, aggregate_ratings_by

# 2**14 HyperLogLog buckets give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
MEDIAN_ACCURACY = 20_000
QUANTILE_ACCURACY = 5_000
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _distinct(column: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))


def estimate_overview(ratings: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts, sparsity and median rating.

    Uses a single scan and shuffles only one row per task.
    """
    estimates = ratings.agg(
        F.count("*").alias("n_ratings"),
        _distinct("user_id").alias("n_users"),
        _distinct("movie_id").alias("n_movies"),
        _distinct(F.xxhash64(*PAIR_KEY)).alias("n_pairs"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
    )
    return estimates.select(
        "n_ratings",
        "n_users",
        "n_movies",
        "n_pairs",
        sparsity().alias("sparsity"),
        "median_rating",
    )


def estimate_activity_quantiles(
    ratings: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of the per-user and per-movie rating counts and mean ratings."""

    def estimate_entity_quantiles(entity: str) -> DataFrame:
        measures = {
            "count": F.col("n_ratings").cast("double"),
            "mean": F.col("avg_rating"),
        }
        rows = [
            make_struct(
                measure=f"{entity}_{name}",
                n_values=F.count("*"),
                estimates=F.percentile_approx(
                    column, list(quantiles), QUANTILE_ACCURACY
                ),
            )
            for name, column in measures.items()
        ]
        return aggregate_to_rows(aggregate_ratings_by(ratings, f"{entity}_id"), rows)

    return (
        union_all(map(estimate_entity_quantiles, ("user", "movie")))
        .select("*", F.posexplode(F.lit(list(quantiles))).alias("at", "q"))
        .select("measure", "q", "n_values", F.get("estimates", "at").alias("estimate"))
    )


def build_weekly_rater_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog sketch of user ids per movie and week."""
    return events.groupBy("movie_id", week_start("rated_at").alias("week_start")).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge multiple `build_weekly_rater_sketches` outputs into one row per movie and week."""
    return sketches.groupBy("movie_id", "week_start").agg(
        F.sum("n_events").alias("n_events"), F.hll_union_agg("raters").alias("raters")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct users per movie, using only the weekly sketches."""
    cumulative_window = Window.partitionBy("movie_id").orderBy("week_start")
    return sketches.select(
        "movie_id",
        "week_start",
        "n_events",
        F.hll_sketch_estimate("raters").alias("week_users"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )
