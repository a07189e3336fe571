"""Ratings profiling with exact statistics, approximate sketches and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import graph, profile, sketches
from reelwise.plans.intake import admit
from reelwise.plans.profiling import run_profile, run_reach
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    ACTIVITY_BAND_VALUES,
    PARSED_LINES_CTE,
    VALID_RATINGS_CTE,
)
from reelwise.sources.csv_files import split_bodies_into_lines, parse_ratings
from reelwise.sources.scratch import materialize, new_folder
from reelwise.sources.tables import read_table


def _compute_totals(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return profile.aggregate_ratings_by(inputs.ratings(spark, data_dir), key)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source CSV files, write a report and return its summary statistics."""
    output_dir = new_folder(spark, "profile")
    parsed_ratings = parse_ratings(
        split_bodies_into_lines(read_table(spark, data_dir, "rating_files"))
    )
    return run_profile(
        admit(materialize(parsed_ratings), output_dir), output_dir
    ).select(
        "n_rejected",
        "n_ratings",
        "n_users",
        "n_movies",
        "sparsity",
        "avg_rating",
        "std_rating",
        "median_rating",
        "ratings_per_user",
    )


_EXTENT = """count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies,
    1 - n_ratings / nullif(n_users * n_movies, 0) AS sparsity"""

PROFILE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT count(*) FILTER (status <> 'ok') AS n_rejected, {_EXTENT}, avg(rating) AS avg_rating,
    stddev_samp(rating) AS std_rating, quantile_disc(rating, 0.5) AS median_rating,
    n_ratings / nullif(n_users, 0) AS ratings_per_user
FROM parsed
"""


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ratings, ordered by user, movie and rating."""
    return profile.preview(inputs.ratings(spark, data_dir))


RATINGS_PREVIEW_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY user_id, movie_id, rating)::INT AS place,
    user_id, movie_id, rating
FROM valid QUALIFY place <= 5
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, sparsity and rating statistics of the full dataset."""
    return profile.build_overview(
        profile.compute_marginal_totals(inputs.ratings(spark, data_dir))
    )


_STATISTICS = """avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
    min(rating) AS min_rating, max(rating) AS max_rating,
    quantile_disc(rating, 0.5) AS median_rating"""

DATASET_OVERVIEW_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT {_EXTENT}, n_ratings / nullif(n_users, 0) AS ratings_per_user, {_STATISTICS} FROM valid
"""


def rating_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the rating column, one per row."""
    return profile.describe_ratings(_compute_totals(spark, data_dir, "rating"))


RATING_DESCRIPTION_SQL = f"""
WITH {VALID_RATINGS_CTE}, wide AS (
    SELECT count(*)::DOUBLE AS n_ratings, {_STATISTICS},
        avg((rating >= 3)::INT) AS relevant_share
    FROM valid)
SELECT * FROM wide UNPIVOT INCLUDE NULLS ("value" FOR statistic IN (*))
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each rating value."""
    return profile.distribution(_compute_totals(spark, data_dir, "rating"))


RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n_ratings, 100 * count(*) / (SELECT count(*) FROM valid) AS pct
FROM valid GROUP BY rating
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies among those with at least ten ratings."""
    return profile.get_top_rated_movies(_compute_totals(spark, data_dir, "movie_id"))


TOP_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY avg(rating) DESC, movie_id)::INT AS place, movie_id,
    avg(rating) AS avg_rating, count(*) AS n_ratings
FROM valid GROUP BY movie_id HAVING count(*) >= 10 QUALIFY place <= 10
"""


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users and compare their mean rating with that of all users."""
    return profile.get_most_active_users(_compute_totals(spark, data_dir, "user_id"))


TOP_ACTIVE_USERS_SQL = f"""
WITH {VALID_RATINGS_CTE}, users AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
        count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM valid GROUP BY user_id)
SELECT *, avg(avg_rating) OVER () AS top_ten_mean,
    (SELECT avg(avg_rating) FROM users) AS all_users_mean
FROM users WHERE place <= 10
"""


def user_activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in the light, moderate, active and super active bands."""
    return profile.count_users_by_activity_band(
        _compute_totals(spark, data_dir, "user_id")
    )


USER_ACTIVITY_BANDS_SQL = f"""
WITH {VALID_RATINGS_CTE}, users AS (SELECT count(*) AS n FROM valid GROUP BY user_id)
SELECT band, count(n) AS n_users, 100 * count(n) / (SELECT nullif(count(*), 0) FROM users) AS pct
FROM {ACTIVITY_BAND_VALUES} LEFT JOIN users ON n BETWEEN fewest AND most GROUP BY band
"""


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rating counts per user with twenty equal-width bins."""
    return profile.build_activity_histogram(_compute_totals(spark, data_dir, "user_id"))


USER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH {VALID_RATINGS_CTE}, users AS (SELECT 20 * count(*) AS twentieths FROM valid GROUP BY user_id),
extremes AS (
    SELECT if(min(twentieths) = max(twentieths), 10, 0) AS margin, min(twentieths) - margin AS low,
        (max(twentieths) + margin - low) // 20 AS width
    FROM users HAVING count(*) > 0),
bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * width AS bottom, low + bin_no * width AS top
    FROM extremes, range(1, 21) numbers(bin_no))
SELECT bin_no, bottom / 20 AS lower_edge, top / 20 AS upper_edge, count(twentieths) AS n_users
FROM bins LEFT JOIN users ON twentieths >= bottom AND (twentieths < top OR bin_no = 20)
GROUP BY ALL
"""


def movie_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for each movie."""
    return profile.compute_movie_statistics(inputs.ratings(spark, data_dir))


MOVIE_SUMMARIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
    quantile_disc(rating, 0.5) AS median_rating, avg((rating >= 3)::INT) AS relevant_share
FROM valid GROUP BY movie_id
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating statistics and three highest-rated movies."""
    return profile.compute_user_statistics(inputs.ratings(spark, data_dir))


USER_PROFILES_SQL = f"""
WITH {VALID_RATINGS_CTE}, favourites AS (
    SELECT user_id, list(printf('%d(%.1f)', movie_id, best) ORDER BY best DESC, movie_id) AS labels
    FROM (SELECT user_id, movie_id, max(rating) AS best FROM valid GROUP BY ALL) GROUP BY user_id)
SELECT * EXCLUDE (labels), array_to_string(labels[1:3], ', ') AS top_rated
FROM (
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
        stddev_samp(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating
    FROM valid GROUP BY user_id)
JOIN favourites USING (user_id)
"""


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in a single scan, with approximate distinct counts and median."""
    return sketches.estimate_overview(inputs.ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity and mean rating quantiles to expose tails that equal-width bins hide."""
    return sketches.estimate_activity_quantiles(inputs.ratings(spark, data_dir))


def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct raters per movie from stored sketches of the feed."""
    return run_reach(
        inputs.load_events(spark, data_dir), new_folder(spark, "reach"), batch=0
    )


def min_support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's k-core, where every user and movie has at least ten neighbors."""
    return graph.find_k_core(inputs.ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating graph's connected components; cross-component scores are meaningless."""
    return graph.summarize_components(inputs.ratings(spark, data_dir))
