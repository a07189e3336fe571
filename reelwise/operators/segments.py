"""User segmentation with MLlib k-means clustering on user factors."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import DEFAULT_TOP_K
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.ordering import global_window
from reelwise.operators.vector_search import find_top_matches
from reelwise.session import run_concurrently
from reelwise.sources.scratch import materialize

N_SEGMENTS = 10
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (42, 43, 44, 45)
MAX_ITERATIONS = 40


def segment_users(
    model: FactorModel, n_segments: int = N_SEGMENTS, top_k: int = DEFAULT_TOP_K
) -> tuple[DataFrame, DataFrame]:
    """Return at most ``n_segments`` user segments, numbered by descending size, and their members.

    Each segment has ``n_users``, its centroid (``center``) and its ``top_k`` highest-scoring movies
    (``matches``). Each member has a ``segment``, the squared distance to its centroid
    (``sq_distance``) and the segment's ``top_movie_id``.
    """
    assignments = materialize(
        _cluster_users(model.users.select("user_id", "features"), n_segments)
    )
    dims = range(model.rank)
    size_window = global_window().orderBy(F.desc("n_users"), "first_user")
    centers = materialize(
        assignments.groupBy("cluster")
        .agg(
            F.count("*").alias("n_users"),
            F.min("user_id").alias("first_user"),
            F.array(*(F.avg(F.col("features")[dim]) for dim in dims)).alias("features"),
        )
        .withColumn("segment", F.row_number().over(size_window))
    )
    keys = ("cluster", "movie_id")
    top_movies = find_top_matches(
        centers, model.movies, keys, top_k, queries_are_catalogue=True
    )
    centers = centers.withColumnRenamed("features", "center")
    segments = materialize(centers.join(top_movies, "cluster"))

    sq_distance = sum(
        (F.col("features")[dim] - F.col("center")[dim]) ** 2 for dim in dims
    )
    members = assignments.join(F.broadcast(segments), "cluster").select(
        "user_id",
        "segment",
        sq_distance.alias("sq_distance"),
        F.get("matches.movie_id", 0).alias("top_movie_id"),
    )
    return (
        segments.select("segment", "n_users", "center", "matches").orderBy("segment"),
        members,
    )


def _cluster_users(users: DataFrame, n_clusters: int) -> DataFrame:
    if users.isEmpty():
        return users.withColumn("cluster", F.lit(0))
    points = users.withColumn("point", array_to_vector("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        column_params = {"featuresCol": "point", "predictionCol": "cluster"}
        return KMeans(
            k=n_clusters, maxIter=MAX_ITERATIONS, seed=seed, **column_params
        ).fit(points)

    models = run_concurrently(users.sparkSession, fit_kmeans, SEEDS)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("point")
    )
