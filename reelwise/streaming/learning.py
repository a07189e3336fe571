"""Incremental factor model updates from incoming ratings between full retraining runs."""

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.metrics import rmse
from reelwise.functions.moments import solve_features
from reelwise.functions.ratings import RATING_COLUMNS, explode_sides
from reelwise.operators.factor_model import FactorModel, predict_with_models
from reelwise.operators.feed import get_valid_rating_events
from reelwise.operators.frames import combine_aggregates, union_all
from reelwise.operators.least_squares import REG_PARAM, compute_partner_moments
from reelwise.plans.models import load_model, save_model
from reelwise.sources.published import Table
from reelwise.sources.scratch import materialize
from reelwise.streaming.job import StreamJob


class OnlineLearning(StreamJob):
    """Publishes a new ``model`` version and a ``progress`` row after every batch.

    Each user and movie stores the least-squares moments of its ratings alongside its factor vector.
    A batch updates its users' moments and re-solves their vectors, then does the same for its
    movies, so historical ratings are never reread. A new user or movie gets a vector from its first
    rating whose counterpart already has one. Every submitted rating is counted; edits and
    withdrawals only take full effect at the next full retraining.

    Each batch is scored by both the live and the initial model before it is used for training, so
    ``progress`` measures the benefit of the updates without data leakage.
    """

    # Progress is evaluated on the pre-batch model, so it must be committed before the model update.
    merges_in_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        ratings: DataFrame,
        reg_param: float = REG_PARAM,
    ) -> None:
        super().__init__(spark, output)
        self.rank = model.rank
        self.reg_param = reg_param
        self.model = self.table("model", key=("side", "source_id"), bucketed=True)
        self.progress = self.table("progress")
        if not self.model.version():
            save_model(
                self.model, _with_moments(model, ratings), {"reg_param": reg_param}
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_rating_events(stream).select(*RATING_COLUMNS)

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        rank = self.rank
        batch_keys = batch.select(explode_sides())
        live_model = FactorModel.from_vectors(
            materialize(self.model.find(batch_keys)), rank
        )
        initial_model = FactorModel.from_vectors(
            self.model.find(batch_keys, version=1), rank
        )

        users = materialize(
            self._relearned(batch, "user_id", live_model.users, live_model.movies)
        )
        unchanged_users = live_model.users.join(
            users.select("user_id"), "user_id", "left_anti"
        )
        known_users = union_all([users, unchanged_users])
        movies = self._relearned(batch, "movie_id", live_model.movies, known_users)

        models = {"saved": initial_model, "live": live_model}
        batch_no = F.lit(self.model.version()).alias("batch_no")
        progress_df = combine_aggregates(
            batch.agg(batch_no, F.count("*").alias("n_events")),
            users.agg(F.count("*").alias("users_updated")),
            predict_with_models(batch, models).agg(
                F.count("*").alias("n_scored"),
                *(rmse(name).alias(f"{name}_rmse") for name in models),
            ),
        )
        return {
            self.progress: progress_df,
            self.model: FactorModel(users, movies, rank).vectors(),
        }

    def result(self) -> DataFrame:
        return self.progress.read()

    def live_model(self) -> FactorModel:
        """Load the latest published model."""
        return load_model(self.model)

    def _relearned(
        self,
        batch: DataFrame,
        key: str,
        stored_factors: DataFrame,
        fixed_factors: DataFrame,
    ) -> DataFrame:
        """Update moments and vectors for keys with a batch rating that joins ``fixed_factors``."""
        rank = self.rank
        previous_moments = stored_factors.select(key, F.col("moments").alias("earlier"))
        total_moments = F.coalesce(
            F.zip_with("moments", "earlier", operator.add), "moments"
        )
        return (
            compute_partner_moments(batch, key, fixed_factors, rank)
            .join(previous_moments, key, "left")
            .withColumn("moments", total_moments)
            .select(
                key, solve_features(rank, self.reg_param).alias("features"), "moments"
            )
        )


def _with_moments(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Add the moments of historical ``ratings`` to ``model`` so new ratings aren't overweighted."""

    def join_moments(
        key: str, factors: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        vectors = factors.select(key, F.col("features").cast("array<double>"))
        return vectors.join(
            compute_partner_moments(ratings, key, fixed_factors, model.rank),
            key,
            "left",
        )

    users = join_moments("user_id", model.users, model.movies)
    return FactorModel(
        users, join_moments("movie_id", model.movies, model.users), model.rank
    )
