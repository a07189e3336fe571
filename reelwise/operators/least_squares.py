"""Least-squares fitting of user factors from fixed movie factors, or vice versa.

Moments are aggregated, then one small linear system is solved per key. Moments combine map-side, so
no task ever needs all the ratings of a popular movie or a highly active user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import moments
from reelwise.functions.ratings import PAIR_KEY
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.frames import union_all
from reelwise.operators.joins import SkewAwareLookup, skew_aware_join, is_broadcastable

REG_PARAM = 0.1


def compute_partner_moments(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, rank: int
) -> DataFrame:
    """Aggregate the ``moments`` of the ratings against ``fixed_factors`` for each ``key``.

    Most users have few ratings, which are far smaller than their moments. Ratings are therefore
    repartitioned by user first, unless the movie join would shuffle them again.
    """
    (join_key,) = set(PAIR_KEY) - {key}
    vectors = fixed_factors.select(join_key, "features")
    if key == "user_id" and is_broadcastable(vectors):
        rating_splits = SkewAwareLookup(ratings, key).gather(ratings)
        joined_splits = [df.join(vectors, join_key) for df in rating_splits]
    else:
        joined_splits = [skew_aware_join(ratings, vectors, join_key)]
    return union_all(
        df.groupBy(key).agg(moments.aggregate_moments(rank)) for df in joined_splits
    )


def fold_in(
    ratings: DataFrame, model: FactorModel, reg_param: float = REG_PARAM
) -> DataFrame:
    """Fit factors for users missing from ``model``, using their ratings of movies in the model."""
    new_user_ratings = skew_aware_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    movies = model.movies.select("movie_id", "features")
    joined = SkewAwareLookup(ratings, "movie_id").join(new_user_ratings, movies)
    n_ratings = moments.rating_count()
    return (
        joined.groupBy("user_id")
        .agg(moments.aggregate_moments(model.rank))
        .withColumn("features", moments.solve_features(model.rank, reg_param))
        .select(
            "user_id",
            n_ratings.alias("n_ratings"),
            "features",
            F.sqrt(moments.summed_squared_error() / n_ratings).alias("fit_rmse"),
        )
    )
