"""A factor model: a vector per user and per movie, whose dot product predicts a rating."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import DEFAULT_TOP_K
from reelwise.functions.vectors import dot
from reelwise.operators.frames import union_all
from reelwise.operators.joins import PairLookup
from reelwise.operators.vector_search import find_top_matches
from reelwise.sources.scratch import materialize

SIDES = ("user", "movie")


def infer_rank(vectors: DataFrame) -> int:
    """Return the dimension of the ``features`` vectors, or 1 if the DataFrame is empty."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 1


@dataclass(frozen=True)
class FactorModel:
    """Factors for ``users`` (user_id, features) and ``movies`` (movie_id, features), unique by id."""

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> "FactorModel":
        """Build a model from a DataFrame with ``side``, ``source_id`` and ``features`` columns."""
        users, movies = (
            vectors.filter(F.col("side") == side)
            .drop("side")
            .withColumnRenamed("source_id", f"{side}_id")
            for side in SIDES
        )
        return cls(users, movies, rank)

    def side(self, name: str) -> DataFrame:
        """Return the vectors of the ``user`` or ``movie`` side."""
        return self.users if name == "user" else self.movies

    def vectors(self) -> DataFrame:
        """Union the user and movie vectors into the format used to save a model."""
        return union_all(
            self.side(side)
            .select(F.lit(side).alias("side"), "*")
            .withColumnRenamed(f"{side}_id", "source_id")
            for side in SIDES
        )

    def stored(self) -> "FactorModel":
        """Return a copy of the model materialized in scratch storage."""
        return FactorModel.from_vectors(materialize(self.vectors()), self.rank)

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return the model filtered to the user ids in ``users``."""
        return replace(
            self, users=_filter_vectors_by_keys(self.users, users, "user_id")
        )

    def for_pairs(self, pairs: DataFrame) -> "FactorModel":
        """Return the model filtered to the users and movies in ``pairs``.

        An outer join cannot broadcast its preserved side, so scoring a small batch without
        this filter would shuffle the whole model.
        """
        return replace(
            self.for_users(pairs),
            movies=_filter_vectors_by_keys(self.movies, pairs, "movie_id"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``, dropping rows whose user or movie is unknown."""
        return predict_with_models(pairs, {"prediction": self})

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``status`` and ``prediction`` to every row; the prediction is null unless ``scored``."""
        status = (
            F.when(F.isnull("prediction_user"), "cold_user")
            .when(F.isnull("prediction_movie"), "cold_movie")
            .otherwise("scored")
        )
        scored = _with_predictions(pairs, {"prediction": self}, "left")
        return scored.select(*pairs.columns, status.alias("status"), "prediction")

    def recommend(
        self, top_k: int | Column = DEFAULT_TOP_K, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return top movies per user as ``matches`` of (movie_id, score), excluding ``seen`` pairs."""
        return find_top_matches(
            self.users, self.movies, ("user_id", "movie_id"), top_k, excluded=seen
        )

    def audiences(
        self, top_k: int = DEFAULT_TOP_K, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return top users per movie as ``matches`` of (user_id, score), excluding ``seen`` pairs."""
        keys = ("movie_id", "user_id")
        return find_top_matches(
            self.movies,
            self.users,
            keys,
            top_k,
            excluded=seen,
            queries_are_catalogue=True,
        )


def predict_with_models(
    pairs: DataFrame, models: Mapping[str, FactorModel]
) -> DataFrame:
    """Add a prediction column per named model, keeping only rows that every model can score."""
    return _with_predictions(pairs, models, "inner").select(*pairs.columns, *models)


def _filter_vectors_by_keys(
    vectors: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    return vectors.join(keys_df.select(key).distinct(), key, "left_semi")


def _with_predictions(
    pairs: DataFrame, models: Mapping[str, FactorModel], how: str
) -> DataFrame:
    """Add predictions, pre-joining the models' vectors to shuffle ``pairs`` at most once per side."""

    def join_vectors(side: str) -> DataFrame:
        key = f"{side}_id"
        vector_dfs = (
            model.side(side).select(key, F.col("features").alias(f"{name}_{side}"))
            for name, model in models.items()
        )
        return reduce(lambda left, right: left.join(right, key), vector_dfs)

    return (
        PairLookup(pairs)
        .join(pairs, *map(join_vectors, SIDES), how)
        .withColumns(
            {
                name: dot(f"{name}_user", f"{name}_movie", model.rank)
                for name, model in models.items()
            }
        )
    )
