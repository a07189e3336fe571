"""Recommendation explanations: the movie in a user's history that contributes most to a score.

A least-squares factor vector is linear in the user's ratings (Hu, Koren and Volinsky, 2008). If A
is the user's regularized Gram matrix (sum of outer products), each star given to movie j adds
v_j . A^-1 v_m to the score of movie m.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import moments
from reelwise.functions.ratings import DEFAULT_TOP_K, PAIR_KEY
from reelwise.functions.vectors import Batches, dot, to_matrix
from reelwise.operators.factor_model import infer_rank
from reelwise.operators.frames import union_all
from reelwise.operators.joins import SkewAwareLookup, skew_aware_join
from reelwise.operators.least_squares import REG_PARAM, compute_partner_moments
from reelwise.operators.vector_search import find_top_matches, flatten
from reelwise.sources.scratch import materialize

COMPARED_DECIMALS = 9

_EXPLAINED = (
    "user_id bigint, place int, movie_id bigint, score double, "
    "reason_id bigint, contribution double"
)


def recommend_with_explanations(
    ratings: DataFrame,
    movies: DataFrame,
    length: int = DEFAULT_TOP_K,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Return each user's top unrated ``movies``, with a ``reason_id`` and its ``contribution``.

    User factors are fitted to the given movie factors, so the contributions of all rated movies sum
    to the score. Ratings of other movies are ignored. The Gram matrix A is far larger than most
    histories, so it is recomputed for the explanations rather than materialized.
    """
    rank, movies = infer_rank(movies), movies.select("movie_id", "features")
    user_moments = compute_partner_moments(ratings, "user_id", movies, rank)
    features = moments.solve_features(rank, reg_param).alias("features")
    users = materialize(user_moments.select("user_id", features))
    recs = find_top_matches(
        users, movies, PAIR_KEY, length, excluded=ratings, decimals=COMPARED_DECIMALS
    )

    user_lookup = SkewAwareLookup(ratings, "user_id")
    regular_split, *skewed_splits = zip(
        user_lookup.gather(materialize(recs)), user_lookup.gather(ratings)
    )
    skewed_results = (
        _explain_skewed_users(*split, movies, rank, reg_param)
        for split in skewed_splits
    )
    return union_all(
        [_explain_regular_users(*regular_split, movies, reg_param), *skewed_results]
    )


def _build_rating_history(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated pair with its rating sum (``stars``), ``n_rows`` and movie ``features``."""
    pairs = ratings.groupBy(*PAIR_KEY).agg(
        F.sum("rating").alias("stars"), F.count("*").alias("n_rows")
    )
    return SkewAwareLookup(ratings, "movie_id").join(pairs, movies)


def _explain_regular_users(
    recs: DataFrame, ratings: DataFrame, movies: DataFrame, reg_param: float
) -> DataFrame:
    """Compute explanations for users whose recommendations and ratings fit in one task."""

    def collect_per_user(df: DataFrame, name: str, *fields: str) -> DataFrame:
        entry = F.struct(
            F.col("movie_id").cast("bigint").alias("movie_id"), *fields, "features"
        )
        return df.groupBy("user_id").agg(
            F.sort_array(F.collect_list(entry)).alias(name)
        )

    user_recs = collect_per_user(
        skew_aware_join(flatten(recs), movies, "movie_id"), "listed", "place", "score"
    )
    histories = collect_per_user(
        _build_rating_history(ratings, movies), "rated", "stars", "n_rows"
    )
    return user_recs.join(histories, "user_id").mapInArrow(
        partial(_find_top_contributors, reg_param), _EXPLAINED
    )


def _explain_skewed_users(
    recs: DataFrame, ratings: DataFrame, movies: DataFrame, rank: int, reg_param: float
) -> DataFrame:
    """Compute explanations for the few users with too many ratings for one task."""
    user_moments = compute_partner_moments(ratings, "user_id", movies, rank)
    enriched_recs = skew_aware_join(flatten(recs), movies, "movie_id").join(
        F.broadcast(user_moments), "user_id"
    )
    influences = enriched_recs.select(
        "user_id",
        "place",
        F.col("movie_id").alias("listed_id"),
        "score",
        moments.influence(rank, reg_param).alias("influence"),
    )
    contribution = F.col("stars") * dot("features", "influence", rank)
    sort_key = F.struct(
        -F.rint(F.col("contribution") * 10.0**COMPARED_DECIMALS),
        F.col("movie_id").alias("reason_id"),
        "contribution",
    )
    return (
        _build_rating_history(ratings, movies)
        .join(F.broadcast(influences), "user_id")
        .withColumn("contribution", contribution)
        .groupBy("user_id", "place", F.col("listed_id").alias("movie_id"), "score")
        .agg(F.min(sort_key).alias("reason"))
        .select(
            "user_id",
            "place",
            "movie_id",
            "score",
            "reason.reason_id",
            "reason.contribution",
        )
    )


def _find_top_contributors(reg_param: float, batches: Batches) -> Batches:
    """Yield each recommendation with its top-contributing rated movie, taking the first on ties."""
    for batch in filter(len, batches):
        rated_user_idx, rated_ids, rating_sums, n_rows, rated_vectors = (
            _flatten_struct_lists(batch["rated"])
        )
        rec_user_idx, rec_ids, positions, scores, rec_vectors = _flatten_struct_lists(
            batch["listed"]
        )
        starts = rated_user_idx.searchsorted(np.arange(len(batch)))
        rank = rated_vectors.shape[1]
        gram = reg_param * np.add.reduceat(n_rows, starts)[:, None, None] * np.eye(rank)
        for i, column in enumerate(rated_vectors.T):
            gram[:, i] += np.add.reduceat(
                rated_vectors * (n_rows * column)[:, None], starts
            )
        rhs = np.zeros((len(batch), rank, positions.max()))
        rhs[rec_user_idx, :, positions - 1] = rec_vectors
        influences = np.linalg.solve(gram, rhs)

        for position_idx in range(positions.max()):
            contributions = rating_sums * (
                rated_vectors * influences[rated_user_idx, :, position_idx]
            ).sum(axis=1)
            rounded = np.rint(contributions * 10.0**COMPARED_DECIMALS)
            max_idx = np.flatnonzero(
                ~(rounded < np.maximum.reduceat(rounded, starts)[rated_user_idx])
            )
            recs_at_position = np.flatnonzero(positions == position_idx + 1)
            user_idx, first_idx = np.unique(
                rec_user_idx[recs_at_position], return_index=True
            )
            rec_idx = recs_at_position[first_idx]
            reason_idx = max_idx[max_idx.searchsorted(starts[user_idx])]
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"].take(user_idx),
                    "place": positions[rec_idx],
                    "movie_id": rec_ids[rec_idx],
                    "score": scores[rec_idx],
                    "reason_id": rated_ids[reason_idx],
                    "contribution": contributions[reason_idx],
                }
            )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten struct lists into parent row indices and field arrays. The last field is a vector."""
    *scalar_fields, features = lists.flatten().flatten()
    columns = [lists.value_parent_indices(), *scalar_fields]
    return [
        *(column.to_numpy(zero_copy_only=False) for column in columns),
        to_matrix(features),
    ]
