"""Data profiling for valid ratings: size, distribution, and movie and user statistics.

Most reports start from *totals*: the ``n_ratings`` and ``avg_rating`` per user, per movie or per
rating value. This lets several reports share one scan of the ratings.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import zero_if_null, percent, sum_where
from reelwise.functions.ratings import (
    ACTIVITY_BANDS,
    DEFAULT_TOP_K,
    MIN_SUPPORT,
    PAIR_KEY,
    RATING_COLUMNS,
    RELEVANCE_THRESHOLD,
    format_rating,
)
from reelwise.operators.frames import aggregate_to_rows, make_struct, combine_aggregates
from reelwise.operators.ordering import (
    with_running_totals,
    top_rows,
    top_rows_per,
    global_window,
)
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import small_table

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 20
N_FAVOURITES = 3
SECTIONS_PER_STAR = 1024


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    schema = "column_no int, column_name string, data_type string"
    return small_table(df.sparkSession, columns, schema)


def preview(ratings: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows, ordered by user, movie and rating for deterministic output."""
    return top_rows(ratings, n, RATING_COLUMNS)


def _count_and_mean_columns() -> list[Column]:
    return [
        F.count("*").alias("n_ratings"),
        (F.sum("rating") / F.count("*")).alias("avg_rating"),
    ]


def aggregate_ratings_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_ratings`` and ``avg_rating`` per key."""
    return ratings.groupBy(*keys).agg(*_count_and_mean_columns())


class MarginalTotals(NamedTuple):
    """The totals per user, per movie and per rating value."""

    users: DataFrame
    movies: DataFrame
    values: DataFrame


def compute_marginal_totals(ratings: DataFrame) -> MarginalTotals:
    """Compute and materialize the totals per user, movie and rating value in one scan."""
    grouping_sets = [[name] for name in RATING_COLUMNS]
    totals = materialize(
        ratings.groupingSets(grouping_sets, *RATING_COLUMNS).agg(
            *_count_and_mean_columns()
        )
    )
    marginals = (
        totals.select(key, "n_ratings", "avg_rating").dropna() for key in RATING_COLUMNS
    )
    return MarginalTotals(*marginals)


def sparsity() -> Column:
    """Return the fraction of the user-movie matrix that is empty, based on ``n_ratings``."""
    n_cells = F.col("n_users").cast("double") * F.col("n_movies")
    return 1 - F.try_divide("n_ratings", n_cells)


def compute_rating_statistics(
    value_counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, range, exact lower median and relevant share per group.

    All statistics are derived from ``value_counts``, the totals per group and rating value.
    """
    rating = F.col("rating")
    count = F.col("n_ratings")
    value_counts = with_running_totals(
        value_counts.select(*group_keys, "rating", "n_ratings"),
        {"count": count, "stars": count * rating},
        order=["rating"],
        within=group_keys,
        section=F.floor(rating * SECTIONS_PER_STAR),
    )
    mean = F.col("total_stars") / F.col("total_count")
    variance = F.try_divide(F.sum(count * F.pow(rating - mean, 2)), F.sum(count) - 1)
    is_at_least_median = 2 * F.col("running_count") >= F.col("total_count")
    return value_counts.groupBy(*group_keys).agg(
        zero_if_null(F.sum(count)).alias("n_ratings"),
        F.max(mean).alias("avg_rating"),
        F.sqrt(variance).alias("std_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.min(F.when(is_at_least_median, rating)).alias("median_rating"),
        (sum_where(rating >= RELEVANCE_THRESHOLD, "n_ratings") / F.sum(count)).alias(
            "relevant_share"
        ),
    )


def build_overview(totals: MarginalTotals) -> DataFrame:
    """Return one row with exact rating, user and movie counts, sparsity and rating statistics."""
    return combine_aggregates(
        totals.users.agg(F.count("*").alias("n_users")),
        totals.movies.agg(F.count("*").alias("n_movies")),
        compute_rating_statistics(totals.values),
    ).select(
        "n_ratings",
        "n_users",
        "n_movies",
        sparsity().alias("sparsity"),
        F.try_divide("n_ratings", "n_users").alias("ratings_per_user"),
        "avg_rating",
        "std_rating",
        "min_rating",
        "max_rating",
        "median_rating",
    )


def describe_ratings(value_counts: DataFrame) -> DataFrame:
    """Return the rating statistics unpivoted into numeric (``statistic``, ``value``) rows."""
    statistics = compute_rating_statistics(value_counts)
    return statistics.unpivot([], statistics.columns, "statistic", "value")


def distribution(value_counts: DataFrame) -> DataFrame:
    """Return the count and percentage of each rating value."""
    total = value_counts.agg(F.sum("n_ratings")).scalar()
    pct = percent(F.col("n_ratings"), total).alias("pct")
    return value_counts.select("rating", "n_ratings", pct).orderBy("rating")


def get_top_rated_movies(
    movies: DataFrame, n: int = DEFAULT_TOP_K, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return the top ``n`` movies by mean rating, requiring at least ``min_support`` ratings."""
    eligible_movies = movies.filter(F.col("n_ratings") >= min_support)
    top_movies = top_rows(eligible_movies, n, [F.desc("avg_rating"), "movie_id"])
    return top_movies.select("place", "movie_id", "avg_rating", "n_ratings")


def get_most_active_users(users: DataFrame, n: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``n`` most active users, with the mean ``avg_rating`` of these and all users."""
    # With avg_rating first, both uses of the totals have the same aggregate and reuse one shuffle.
    users = users.select("user_id", "avg_rating", "n_ratings")
    return top_rows(users, n, [F.desc("n_ratings"), "user_id"]).select(
        "place",
        "user_id",
        "n_ratings",
        "avg_rating",
        F.avg("avg_rating").over(global_window()).alias("top_ten_mean"),
        users.agg(F.avg("avg_rating")).scalar().alias("all_users_mean"),
    )


def count_users_by_activity_band(
    users: DataFrame, bands: Mapping[str, tuple[int, int]] = ACTIVITY_BANDS
) -> DataFrame:
    """Return the number and percentage of users in each activity band, including empty bands."""

    def build_band_row(band: str) -> Column:
        n_users = F.count_if(F.col("n_ratings").between(*bands[band]))
        return make_struct(
            band=band, n_users=n_users, pct=percent(n_users, F.count("*"))
        )

    return aggregate_to_rows(users, map(build_band_row, bands))


def build_activity_histogram(users: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram of ratings per user. Only the last bin is right-inclusive.

    Bins are assigned with integer arithmetic to avoid rounding errors at the edges. If all users
    have the same rating count, the range is widened by 0.5 on each side.
    """
    activity_counts = users.groupBy(F.col("n_ratings").alias("level")).count()
    bounds = activity_counts.agg(
        make_struct(low=F.min("level"), high=F.max("level"))
    ).scalar()
    low = F.col("extremes.low")
    span = F.col("extremes.high") - F.col("extremes.low")
    offset = F.call_function(
        "div", (F.col("level") - low) * bins, F.greatest(span, F.lit(1))
    )
    assigned_bin = F.when(span == 0, bins // 2 + 1).otherwise(
        F.least(offset + 1, F.lit(bins))
    )

    def bin_edge(index: Column) -> Column:
        return F.when(span == 0, low - 0.5 + index / bins).otherwise(
            low + index * span / bins
        )

    bin_no = F.col("bin_no")
    return (
        activity_counts.withColumn("extremes", bounds)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .groupBy(
            bin_no,
            bin_edge(bin_no - 1).alias("lower_edge"),
            bin_edge(bin_no).alias("upper_edge"),
        )
        .agg(sum_where(assigned_bin == bin_no, "count").alias("n_users"))
        .orderBy("bin_no")
    )


def compute_movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute rating statistics and the exact distinct user count for each movie."""
    user_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    value_counts = aggregate_ratings_by(ratings, "movie_id", "rating")
    return user_counts.join(
        compute_rating_statistics(value_counts, ["movie_id"]), "movie_id"
    ).select(
        "movie_id",
        "n_ratings",
        "n_users",
        "avg_rating",
        "std_rating",
        "median_rating",
        "relevant_share",
    )


def rating_summary_columns() -> list[Column]:
    """Return aggregate expressions for the rating count, mean, sample stddev, min and max."""
    return [
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ]


def merge_rating_summaries(left_col: str, right_col: str) -> list[Column]:
    """Merge two structs of `rating_summary_columns` into a summary of the combined ratings.

    ``right_col`` may be null. Squared deviations are pooled around the two means, which is
    numerically stable, unlike a difference of sums of squares.
    """
    a, b = F.col(left_col), F.col(right_col)
    n_a = a["n_ratings"]
    n_b = zero_if_null(b["n_ratings"])
    n = n_a + n_b
    delta = zero_if_null(b["avg_rating"] - a["avg_rating"])
    ss_within = sum(
        zero_if_null(F.pow(stats["std_rating"], 2) * (stats["n_ratings"] - 1))
        for stats in (a, b)
    )
    return [
        n.alias("n_ratings"),
        (a["avg_rating"] + delta * n_b / n).alias("avg_rating"),
        F.sqrt(F.try_divide(ss_within + delta * delta * n_a * n_b / n, n - 1)).alias(
            "std_rating"
        ),
        F.least(a["min_rating"], b["min_rating"]).alias("min_rating"),
        F.greatest(a["max_rating"], b["max_rating"]).alias("max_rating"),
    ]


def compute_user_statistics(
    ratings: DataFrame, n_favourites: int = N_FAVOURITES
) -> DataFrame:
    """Compute each user's rating summary and top movies, formatted as ``42(5.0), 7(4.5)``."""
    max_ratings = ratings.groupBy(*PAIR_KEY).agg(F.max("rating").alias("rating"))
    top_movies = top_rows_per(
        max_ratings, ["user_id"], n_favourites, [F.desc("rating"), "movie_id"]
    )
    label = F.concat(
        F.col("movie_id").cast("string"),
        F.lit("("),
        format_rating(F.col("rating")),
        F.lit(")"),
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("place", label.alias("label")))
    )
    favourites = top_movies.groupBy("user_id").agg(
        F.array_join(sorted_entries.label, ", ").alias("top_rated")
    )
    return (
        ratings.groupBy("user_id")
        .agg(*rating_summary_columns())
        .join(favourites, "user_id")
    )
