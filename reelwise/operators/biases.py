"""Estimate user and movie rating biases relative to the global mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import zero_if_null
from reelwise.functions.ratings import PAIR_KEY
from reelwise.operators.frames import union_all
from reelwise.operators.joins import SkewAwareLookup
from reelwise.sources.scratch import LoopState, materialize

DAMPING = 5
ITERATIONS = 10
ITERATIONS_PER_CHECKPOINT = 5


def fit_user_and_movie_biases(
    ratings: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the ``adjusted_rating`` (global mean plus bias) for each ``side`` and ``source_id``.

    Each iteration sets the movie biases and then the user biases to their mean residual given the
    other side, regularized as if they had ``damping`` additional ratings at the mean.
    Iterations between two checkpoints share one shuffle of the ratings per side.
    """
    if iterations < 1:
        raise ValueError("biases need at least one iteration")
    pairs = materialize(
        ratings.groupBy(*PAIR_KEY).agg(
            F.count("*").alias("n"), F.sum("rating").alias("stars")
        )
    )
    global_mean = pairs.agg(zero_if_null(F.sum("stars") / F.sum("n"))).first()[0]
    lookups = {key: SkewAwareLookup(pairs, key) for key in PAIR_KEY}

    def fit_biases(key: str, df: DataFrame) -> DataFrame:
        """Estimate one side's biases from pairs joined with the other side's ``bias``."""
        residual_sum = F.sum(
            F.col("stars") - F.col("n") * (global_mean + F.col("bias"))
        )
        return df.groupBy(key).agg(
            F.sum("n").alias("n_ratings"),
            (residual_sum / (F.sum("n") + damping)).alias("bias"),
        )

    def fit_user_biases(movie_biases: DataFrame) -> DataFrame:
        return fit_biases("user_id", lookups["movie_id"].join(pairs, movie_biases))

    state = LoopState(ratings.sparkSession)
    movie_biases = fit_biases("movie_id", pairs.withColumn("bias", F.lit(0.0)))
    for iteration in range(2, iterations + 1):
        movie_biases = fit_biases(
            "movie_id", lookups["user_id"].join(pairs, fit_user_biases(movie_biases))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            movie_biases = state.advance(movie_biases)
    return union_all(
        biases.select(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("source_id"),
            "n_ratings",
            (global_mean + F.col("bias")).alias("adjusted_rating"),
        )
        for side, biases in (
            ("user", fit_user_biases(movie_biases)),
            ("movie", movie_biases),
        )
    )
