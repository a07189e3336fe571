"""Data quality checks, filtering and deduplication for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import zero_if_null, sum_where
from reelwise.functions.ratings import (
    PAIR_KEY,
    RATING_COLUMNS,
    is_valid_rating,
    is_in_rating_range,
    rating_status,
)
from reelwise.operators.frames import union_all
from reelwise.operators.joins import SkewAwareLookup

INT32_RANGE = (-(2**31), 2**31 - 1)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and an in-range rating. Duplicates are kept."""
    return ratings.filter(is_valid_rating()).select(*RATING_COLUMNS)


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Add a ``status`` column unless the source, such as the CSV reader, already provides one."""
    return (
        ratings
        if "status" in ratings.columns
        else ratings.withColumn("status", rating_status())
    )


def distinct_users(users: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return users.select("user_id").dropna().distinct()


def audit(ratings: DataFrame) -> DataFrame:
    """Count nulls, out-of-range ratings, ids outside int32, duplicates and conflicts in one row."""
    rating = F.col("rating")
    is_valid = is_valid_rating()
    aggregates = (
        F.sum("count").alias("n_rows"),
        sum_where(rating.isNull(), "count").alias("null_rating"),
        sum_where(~is_in_rating_range(rating), "count").alias("off_scale"),
        sum_where(is_valid, "count").alias("n_valid"),
        F.count_if(is_valid).alias("n_values"),
    )
    splits = SkewAwareLookup(ratings, PAIR_KEY).gather(ratings)
    row_counts = (df.groupBy(*RATING_COLUMNS).count() for df in splits)
    pair_counts = union_all(df.groupBy(*PAIR_KEY).agg(*aggregates) for df in row_counts)
    ids_fit_int32 = F.col("user_id").between(*INT32_RANGE) & F.col("movie_id").between(
        *INT32_RANGE
    )
    return pair_counts.agg(
        zero_if_null(F.sum("n_rows")).alias("n_rows"),
        sum_where(F.col("user_id").isNull(), "n_rows").alias("null_user"),
        sum_where(F.col("movie_id").isNull(), "n_rows").alias("null_movie"),
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("null_rating", "off_scale", "n_valid")
        ),
        sum_where(~ids_fit_int32, "n_valid").alias("wide_id"),
        zero_if_null(F.sum(F.col("n_valid") - F.col("n_values"))).alias("extra_copies"),
        F.count_if(F.col("n_values") > 1).alias("conflicting_pairs"),
    )


def collapse_pairs(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, returning the mean rating, row count and a conflict flag."""
    aggregates = (
        F.avg("rating").alias("rating"),
        F.count("*").alias("n_rows"),
        (F.min("rating") != F.max("rating")).alias("is_conflict"),
    )
    splits = SkewAwareLookup(ratings, PAIR_KEY).gather(ratings)
    return union_all(df.groupBy(*PAIR_KEY).agg(*aggregates) for df in splits)
