"""Alternating least squares (ALS), warm-started from movie factors and run one iteration at a time.

MLlib's estimator supports neither warm starts nor per-iteration metrics. This implementation
optimizes the same objective, with each half-iteration a join followed by a moment aggregation.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions import moments
from reelwise.functions.metrics import sum_where
from reelwise.operators.frames import union_all
from reelwise.operators.joins import SkewAwareLookup
from reelwise.sources.scratch import materialize


class FitMetrics(NamedTuple):
    """RMSE on the training ratings and on the ``n_scored`` held-out ratings."""

    train_rmse: float | None
    test_rmse: float | None
    n_scored: int


class AlternatingLeastSquares:
    """ALS over materialized ``ratings``; rows marked ``held_out`` are used only for evaluation.

    Ratings are partitioned by user once and cached for the duration of the ``with`` block. As long
    as the movie factors can be broadcast, an iteration shuffles neither ratings nor user moments.
    """

    def __init__(self, ratings: DataFrame, rank: int, reg_param: float) -> None:
        self._rank = rank
        self._reg_param = reg_param
        self._by_movie = SkewAwareLookup(ratings, "movie_id")
        self._gathered, *self._of_hot_users = SkewAwareLookup(
            ratings, "user_id"
        ).gather(ratings)
        self._parts = [self._gathered, *self._of_hot_users]

    def __enter__(self) -> Self:
        for subset in self._parts:
            # The planner only uses a cached DataFrame's partitioning once it is materialized.
            subset.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        for subset in self._parts:
            subset.unpersist()

    def users_for(self, movie_factors: DataFrame) -> DataFrame:
        """Return each training user's ``n_ratings`` and ``features`` fit to ``movie_factors``."""
        return union_all(
            self._users_of(subset, movie_factors) for subset in self._parts
        )

    def advance(self, movie_factors: DataFrame) -> tuple[DataFrame, FitMetrics]:
        """Run one iteration (users, then movies) and return the new movie factors and metrics.

        A held-out rating is scored only if both its user and its movie appear in the training set.
        Metrics are computed from the moments, without a second pass over the ratings.
        """

        def join_user_factors(subset: DataFrame, join_hint: str) -> DataFrame:
            user_factors = self._users_of(subset, movie_factors).select(
                "user_id", "features"
            )
            return subset.join(user_factors.hint(join_hint), "user_id")

        hot_user_joins = (
            join_user_factors(subset, "broadcast") for subset in self._of_hot_users
        )
        joined = union_all(
            [join_user_factors(self._gathered, "shuffle_hash"), *hot_user_joins]
        )
        movie_moments = materialize(self._moments(joined, "movie_id"))
        updated_factors = self._solved(movie_moments, "movie_id")
        return updated_factors, _compute_fit_metrics(
            movie_moments.join(updated_factors, "movie_id")
        )

    def _users_of(self, subset: DataFrame, movie_factors: DataFrame) -> DataFrame:
        training = subset.filter(~F.col("held_out"))
        joined = self._by_movie.join(
            training, movie_factors.select("movie_id", "features")
        )
        return self._solved(self._moments(joined, "user_id"), "user_id")

    def _moments(self, joined: DataFrame, key: str) -> DataFrame:
        return joined.groupBy(key, "held_out").agg(
            moments.aggregate_moments(self._rank)
        )

    def _solved(self, moments_df: DataFrame, key: str) -> DataFrame:
        return moments_df.filter(~F.col("held_out")).select(
            key,
            moments.rating_count().alias("n_ratings"),
            moments.solve_features(self._rank, self._reg_param).alias("features"),
        )


def _compute_fit_metrics(moments_with_features: DataFrame) -> FitMetrics:
    def rmse(condition: Column) -> Column:
        return F.sqrt(
            F.try_divide(
                sum_where(condition, "squared_errors"), sum_where(condition, "n")
            )
        )

    held_out = F.col("held_out")
    metric_cols = {
        "squared_errors": moments.summed_squared_error(),
        "n": moments.rating_count(),
    }
    totals = moments_with_features.withColumns(metric_cols)
    return FitMetrics(
        *totals.agg(rmse(~held_out), rmse(held_out), sum_where(held_out, "n")).first()
    )
