"""Quality metrics for the saved model's recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.ratings import DEFAULT_TOP_K
from reelwise.operators import list_analysis
from reelwise.operators.follow_up import compute_follow_up_metrics
from reelwise.operators.popularity import most_rated
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    EVENTS_CTE,
    POPULARITY_CTE,
    VALID_RATINGS_CTE,
    popular_unseen,
    ranked_movies_sql,
)
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import read_table


def history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count already-rated movies in each user's personalized and popularity-based lists."""
    ratings = inputs.ratings(spark, data_dir)
    popular_ids = [row.movie_id for row in most_rated(ratings).take(DEFAULT_TOP_K)]
    user_recs = materialize(inputs.saved_model(spark, data_dir).recommend())
    return list_analysis.novelty(user_recs, ratings, popular_ids)


HISTORY_OVERLAP_SQL = f"""
WITH {VALID_RATINGS_CTE}, {POPULARITY_CTE}, lists AS (
    SELECT user_id, rated, coalesce(personal, []) AS personal,
        (SELECT list(movie_id) FROM popularity WHERE place <= 10) AS popular
    FROM (SELECT user_id, list(movie_id) AS rated FROM valid GROUP BY user_id)
    JOIN user_factors USING (user_id)
    LEFT JOIN (SELECT user_id, list(movie_id) AS personal FROM {ranked_movies_sql()} GROUP BY user_id)
        USING (user_id))
SELECT user_id, list_kind, len(listed)::INT AS n_recs,
    len(list_intersect(listed, rated))::INT AS already_rated, n_recs - already_rated AS new_movies,
    len(list_intersect(personal, popular))::INT AS n_shared
FROM (
    SELECT *, 'personal' AS list_kind, personal AS listed FROM lists
    UNION ALL SELECT *, 'popular', popular FROM lists)
"""


def rating_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's mean rating with the mean predicted rating of their recommendations."""
    user_recs = inputs.saved_model(spark, data_dir).recommend()
    return list_analysis.alignment(inputs.ratings(spark, data_dir), user_recs)


RATING_ALIGNMENT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, n_ratings, avg_rating, count(score)::INT AS n_recs, avg(score) AS avg_predicted,
    abs(avg_rating - avg_predicted) AS rating_gap
FROM (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY user_id)
LEFT JOIN {ranked_movies_sql()} USING (user_id)
GROUP BY user_id, n_ratings, avg_rating
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each movie is recommended to measure exposure concentration."""
    model = inputs.saved_model(spark, data_dir)
    return list_analysis.exposure(
        model.recommend(), model.movies, inputs.ratings(spark, data_dir)
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {VALID_RATINGS_CTE}, movies AS (
    SELECT movie_id, (SELECT count(*) FROM valid v WHERE v.movie_id = f.movie_id) AS n_ratings,
        count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first
    FROM movie_factors f LEFT JOIN {ranked_movies_sql()} USING (movie_id) GROUP BY movie_id)
SELECT *, (row_number() OVER by_lists)::INT AS place,
    sum(n_lists) OVER by_lists / nullif(sum(n_lists) OVER (), 0) AS cumulative_share
FROM movies WINDOW by_lists AS (ORDER BY n_lists DESC, movie_id)
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate personalized and popularity-based rankings against later positive ratings."""
    return list_analysis.ranking_metrics(
        inputs.saved_model(spark, data_dir),
        inputs.ratings(spark, data_dir),
        inputs.load_events(spark, data_dir),
    )


RANKING_QUALITY_SQL = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE}, {POPULARITY_CTE}, relevant AS (
    SELECT DISTINCT user_id, movie_id
    FROM given JOIN user_factors USING (user_id) ANTI JOIN valid USING (user_id, movie_id)
    WHERE rating >= 3),
hits AS (
    FROM (
        SELECT 'personal' AS list_kind, user_id, place, movie_id
        FROM {ranked_movies_sql("relevant", "valid")}
        UNION ALL SELECT 'popular', user_id, place, movie_id FROM {popular_unseen("relevant")})
    JOIN relevant USING (user_id, movie_id)),
kinds(list_kind) AS (VALUES ('personal'), ('popular')),
users AS (
    SELECT list_kind, user_id, wanted, count(place) AS found,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (FROM kinds, (SELECT user_id, count(*) AS wanted FROM relevant GROUP BY user_id))
    LEFT JOIN hits USING (list_kind, user_id) GROUP BY ALL)
SELECT list_kind, count(user_id) AS n_users, avg(found / 10) AS precision_at_10,
    avg(found / wanted) AS recall_at_10, avg((found > 0)::INT) AS hit_rate,
    avg(gain / list_sum(list_transform(range(least(wanted, 10)), lambda i: 1 / log2(i + 2))))
        AS ndcg_at_10
FROM kinds LEFT JOIN users USING (list_kind) GROUP BY list_kind
"""


def request_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's rating events and recommendation hits in the week after each request."""
    requests = read_table(spark, data_dir, "rec_requests")
    return compute_follow_up_metrics(
        requests,
        inputs.load_events(spark, data_dir),
        inputs.saved_model(spark, data_dir),
    )


REQUEST_FOLLOW_UP_SQL = f"""
WITH {EVENTS_CTE}, asked AS (
    SELECT DISTINCT request_id, user_id, requested_at, coalesce(num_recs, 10) AS wanted
    FROM rec_requests JOIN user_factors USING (user_id) WHERE wanted >= 1),
placed AS (
    FROM given LEFT JOIN {ranked_movies_sql("asked", length=2**31 - 1)} USING (user_id, movie_id))
SELECT request_id, count(event_id) AS n_events, count(*) FILTER (place <= wanted) AS n_hits,
    avg(rating) FILTER (place <= wanted) AS avg_hit_rating
FROM asked LEFT JOIN placed ON asked.user_id = placed.user_id
    AND rated_at >= requested_at AND rated_at < requested_at + INTERVAL 7 DAY
GROUP BY request_id
"""
