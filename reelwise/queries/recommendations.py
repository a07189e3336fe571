"""Model-based and popularity-based recommendations, and movie and user similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import approximate_search, popularity, serving
from reelwise.operators.co_rating import closest_by_shared_fans
from reelwise.operators.factor_model import infer_rank
from reelwise.operators.reasons import recommend_with_explanations
from reelwise.operators.similarity import nearest_by_cosine
from reelwise.operators.vector_search import flatten
from reelwise.plans.recommendations import (
    publish_lists,
    refresh_lists,
    run_segmentation,
)
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    DOT_PRODUCT,
    EVENTS_CTE,
    POPULARITY_CTE,
    TARGETS_CTE,
    VALID_RATINGS_CTE,
    popular_unseen,
    ranked_movies_sql,
)
from reelwise.sources.scratch import new_folder
from reelwise.sources.tables import read_table


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated movies, the baseline for personalized recommendations."""
    return popularity.most_rated(inputs.ratings(spark, data_dir))


POPULAR_MOVIES_SQL = f"WITH {VALID_RATINGS_CTE}, {POPULARITY_CTE} SELECT * FROM popularity WHERE place <= 10"


def popular_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated movies that each user has not rated."""
    return popularity.popular_unseen(inputs.ratings(spark, data_dir))


POPULAR_UNSEEN_MOVIES_SQL = f"WITH {VALID_RATINGS_CTE}, {POPULARITY_CTE} SELECT * FROM {popular_unseen('valid')}"


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per user in the saved model, with an array of their top ten movies."""
    recommendations = publish_lists(
        inputs.saved_model(spark, data_dir), new_folder(spark, "lists")
    )
    return recommendations.withColumnRenamed("matches", "recommendations")


RECOMMEND_ALL_USERS_SQL = f"""
WITH lists AS (
    SELECT user_id, list(struct_pack(movie_id, score) ORDER BY place) AS entries
    FROM {ranked_movies_sql()} GROUP BY user_id)
SELECT user_id, coalesce(entries, []) AS recommendations
FROM user_factors LEFT JOIN lists USING (user_id)
"""


def recommend_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each target user present in the saved model."""
    model = inputs.saved_model(spark, data_dir)
    return flatten(model.for_users(inputs.targets(spark, data_dir)).recommend())


RECOMMEND_TARGET_USERS_SQL = f"SELECT * FROM {ranked_movies_sql('target_users')}"


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unrated movies for each user in the saved model."""
    model = inputs.saved_model(spark, data_dir)
    return flatten(model.recommend(seen=inputs.ratings(spark, data_dir)))


RECOMMEND_UNSEEN_MOVIES_SQL = (
    f"WITH {VALID_RATINGS_CTE} SELECT * FROM {ranked_movies_sql(seen='valid')}"
)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per target user, falling back to popularity on cold start."""
    return serving.unseen_with_fallback(
        inputs.saved_model(spark, data_dir),
        inputs.targets(spark, data_dir),
        inputs.ratings(spark, data_dir),
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {VALID_RATINGS_CTE}, {POPULARITY_CTE}, {TARGETS_CTE},
strangers AS (FROM targets ANTI JOIN user_factors USING (user_id))
SELECT user_id, place, movie_id, 'personal' AS list_kind, score
FROM {ranked_movies_sql("targets", "valid")}
UNION ALL SELECT user_id, place, movie_id, 'popular', NULL FROM {popular_unseen("strangers")}
"""


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unseen-movie lists, refresh those the feed makes stale, and return rank changes."""
    model = inputs.saved_model(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    output_dir = new_folder(spark, "lists")
    publish_lists(model, output_dir, seen=ratings)
    return refresh_lists(
        model, ratings, inputs.load_events(spark, data_dir), output_dir
    )


RECOMMENDATION_REFRESH_SQL = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE},
all_seen AS (SELECT user_id, movie_id FROM valid UNION SELECT user_id, movie_id FROM given),
earlier AS {ranked_movies_sql("given", "valid")}, later AS {ranked_movies_sql("given", "all_seen")}
SELECT user_id, movie_id, earlier.place AS old_place, later.place AS new_place
FROM earlier FULL JOIN later USING (user_id, movie_id)
WHERE earlier.place IS DISTINCT FROM later.place
"""


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top ten movies, scoring only a candidate shortlist."""
    model = inputs.saved_model(spark, data_dir)
    return flatten(approximate_search.recommend_from_shortlists(model))


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users per movie, excluding those who have rated it."""
    model = inputs.saved_model(spark, data_dir)
    return flatten(model.audiences(seen=inputs.ratings(spark, data_dir)))


MOVIE_AUDIENCES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS place,
    user_id, score
FROM (SELECT user_id, movie_id, {DOT_PRODUCT} AS score FROM user_factors u, movie_factors m)
ANTI JOIN valid USING (user_id, movie_id)
QUALIFY place <= 10
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbors by cosine similarity of their factor vectors."""
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return nearest_by_cosine(movie_factors, "movie_id", infer_rank(movie_factors))


SIMILAR_MOVIES_SQL = f"""
WITH movies AS (
    SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm
    FROM movie_factors WHERE norm > 0)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS place,
    similar_id, similarity
FROM (
    SELECT u.movie_id, m.movie_id AS similar_id, {DOT_PRODUCT} / (u.norm * m.norm) AS similarity
    FROM movies u JOIN movies m ON u.movie_id <> m.movie_id)
QUALIFY place <= 10
"""


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbors by Jaccard similarity of users who liked them."""
    return closest_by_shared_fans(inputs.ratings(spark, data_dir))


CO_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}, fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM (SELECT DISTINCT user_id, movie_id FROM valid WHERE rating >= 3)),
shared AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
        n_common / (max(a.n_fans + b.n_fans) - n_common) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING n_common >= 10)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)::INT AS place,
    similar_id, n_common, similarity
FROM shared QUALIFY place <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbors per target user, avoiding an exhaustive search."""
    user_factors = read_table(spark, data_dir, "user_factors")
    return approximate_search.find_approximate_user_neighbors(
        user_factors, inputs.targets(spark, data_dir), infer_rank(user_factors)
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten unrated movies per user and the rated movie contributing most to each score."""
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return recommend_with_explanations(inputs.ratings(spark, data_dir), movie_factors)


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user in the saved model to one of ten segments, with the segment's top movie."""
    return run_segmentation(
        inputs.saved_model(spark, data_dir), new_folder(spark, "segments")
    )
