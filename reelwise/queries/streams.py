"""Queries that backfill a streaming job from recorded logs and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    LATEST_EVENTS_CTE,
    DOT_PRODUCT,
    EVENTS_CTE,
    MAE,
    PARSED_LINES_CTE,
    POPULARITY_CTE,
    RMSE,
    VALID_RATINGS_CTE,
    confusion_metrics_sql,
    ranked_movies_sql,
)
from reelwise.sources.deliveries import safe_file_name
from reelwise.sources.scratch import new_folder
from reelwise.sources.tables import read_table
from reelwise.streaming.csv_folder import CsvFolderLoader
from reelwise.streaming.learning import OnlineLearning
from reelwise.streaming.ratings import (
    DailyDistribution,
    LatestRatings,
    TrendingMovies,
    UserProfiles,
)
from reelwise.streaming.serving import DailyError, EventScoring, RequestServing


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files through a watched folder and return a load summary per file."""
    deliveries = read_table(spark, data_dir, "rating_files")
    summaries = CsvFolderLoader(spark, new_folder(spark, "csv-folder")).replay(
        deliveries
    )
    name_mapping = deliveries.select("file_name", safe_file_name().alias("on_disk"))
    return name_mapping.join(
        summaries.withColumnRenamed("file_name", "on_disk"), "on_disk"
    ).drop("on_disk")


STREAM_CSV_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) FILTER (status = 'ok') AS n_accepted,
    count(*) FILTER (status <> 'ok') AS n_rejected, avg(rating) AS avg_rating
FROM rating_files LEFT JOIN parsed USING (file_name) GROUP BY file_name
"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state per user and movie, handling late, duplicate or withdrawn ratings."""
    return LatestRatings(spark, new_folder(spark, "latest")).replay(
        inputs.feed(spark, data_dir)
    )


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {LATEST_EVENTS_CTE}
SELECT user_id, movie_id, n_events, event_id, withdrawn, if(withdrawn, NULL, rating) AS rating
FROM deciding
"""


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user rating statistics, initialized from the export and updated from the feed."""
    job = UserProfiles(
        spark, new_folder(spark, "profiles"), inputs.ratings(spark, data_dir)
    )
    return job.replay(inputs.feed(spark, data_dir))


STREAM_USER_PROFILES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE}
SELECT user_id, count(event_id) AS n_new, count(*) AS n_ratings, avg(rating) AS avg_rating,
    stddev_samp(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM (FROM valid UNION ALL BY NAME FROM given) GROUP BY user_id
"""


def stream_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rating distribution, counting ratings over a day late separately."""
    job = DailyDistribution(spark, new_folder(spark, "distribution"))
    return job.replay(inputs.feed(spark, data_dir))


STREAM_DAILY_DISTRIBUTION_SQL = f"""
WITH {EVENTS_CTE}
SELECT *, 100 * n_ratings / nullif(sum(n_ratings) OVER (PARTITION BY rated_day), 0) AS pct
FROM (
    SELECT rated_at::DATE AS rated_day, rating,
        count(*) FILTER (received_at <= rated_at + INTERVAL 24 HOUR) AS n_ratings,
        count(*) - n_ratings AS n_late
    FROM given GROUP BY rated_day, rating)
"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated movies in each seven-day sliding window."""
    return TrendingMovies(spark, new_folder(spark, "trending")).replay(
        inputs.feed(spark, data_dir)
    )


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {EVENTS_CTE}
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS place,
    movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT *, rated_at::DATE - back::INT AS window_start FROM given, range(7) days(back))
GROUP BY window_start, movie_id QUALIFY place <= 10
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated rating events with the saved model, flagging cold-start cases."""
    job = EventScoring(
        spark, new_folder(spark, "scoring"), inputs.saved_model(spark, data_dir)
    )
    return job.replay(inputs.feed(spark, data_dir))


_SCORED_EVENTS = f"""{EVENTS_CTE}, scored AS (
    SELECT event_id, user_id, movie_id, rating,
        CASE WHEN u.features IS NULL THEN 'cold_user' WHEN m.features IS NULL THEN 'cold_movie'
            ELSE 'scored' END AS status,
        {DOT_PRODUCT} AS prediction, rated_at::DATE AS rated_day
    FROM given LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN movie_factors m USING (movie_id))"""

STREAM_SCORING_SQL = f"WITH {_SCORED_EVENTS} SELECT * EXCLUDE (rated_day) FROM scored"


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's daily error, precision and recall, updated for late ratings."""
    job = DailyError(
        spark, new_folder(spark, "daily-error"), inputs.saved_model(spark, data_dir)
    )
    return job.replay(inputs.feed(spark, data_dir))


STREAM_DAILY_ERROR_SQL = f"""
WITH {_SCORED_EVENTS}
SELECT rated_day, n_events, n_scored, rmse, mae, precision_score, recall_score
FROM (
    SELECT rated_day, count(*) AS n_events, count(prediction) AS n_scored, {RMSE} AS rmse,
        {MAE} AS mae, {confusion_metrics_sql()}
    FROM scored GROUP BY rated_day)
"""


def stream_request_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request: personalized, or popularity-based for an unknown user."""
    model = inputs.saved_model(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    job = RequestServing(spark, new_folder(spark, "serving"), model, ratings)
    return job.replay(read_table(spark, data_dir, "rec_requests"))


STREAM_REQUEST_SERVING_SQL = f"""
WITH {VALID_RATINGS_CTE}, {POPULARITY_CTE}, rankings AS (
    SELECT user_id, list(movie_id ORDER BY place) AS personal
    FROM {ranked_movies_sql("rec_requests", length=2**31 - 1)} GROUP BY user_id)
SELECT request_id,
    CASE WHEN wanted < 1 THEN 'rejected' WHEN features IS NULL THEN 'popular'
        ELSE 'personal' END AS list_kind,
    coalesce(CASE list_kind WHEN 'personal' THEN personal[1:wanted]
        WHEN 'popular' THEN popular[1:wanted] END, []) AS movie_ids
FROM (SELECT DISTINCT request_id, user_id, coalesce(num_recs, 10) AS wanted FROM rec_requests)
LEFT JOIN user_factors USING (user_id) LEFT JOIN rankings USING (user_id),
    (SELECT list(movie_id ORDER BY place) AS popular FROM popularity)
"""


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model from the feed; return per-batch error with and without updates."""
    model = inputs.saved_model(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    job = OnlineLearning(spark, new_folder(spark, "learning"), model, ratings)
    return job.replay(inputs.feed(spark, data_dir))
