"""Item-based collaborative filtering: predict ratings from a user's ratings of similar movies."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.metrics import zero_if_null
from reelwise.functions.ratings import MIN_SUPPORT, PAIR_KEY
from reelwise.functions.vectors import flatten_lists
from reelwise.operators.co_rating import movie_overlaps
from reelwise.operators.joins import skew_aware_join, skew_aware_join_all
from reelwise.operators.ordering import with_running_totals, top_rows_per
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

NEIGHBORS = 20
SIMILARITY_DECIMALS = 9
LINKS_PER_BLOCK = 1_000_000
LOOKUPS_PER_TILE = 16_000_000
LOOKUPS_AT_ONCE = 250_000

_SHIFTS = "user_id bigint, movie_id bigint, n_neighbors int, shift double"


def predict_from_neighbors(
    train: DataFrame,
    queries: DataFrame,
    n: int = NEIGHBORS,
    min_common: int = MIN_SUPPORT,
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction`` to ``queries``, dropping cold-start users and movies.

    Both inputs must have one row per user-movie pair. A prediction is the movie's mean plus the
    similarity-weighted average of the user's mean-centered ratings of the ``n`` most similar movies
    they have rated. Ratings are centered on each movie's mean.
    """
    norm = F.sqrt(F.var_pop("rating") * F.count("*"))
    movies = materialize(
        train.groupBy("movie_id").agg(F.avg("rating").alias("mean"), norm.alias("norm"))
    )
    deviation = (F.col("rating") - F.col("mean")).alias("weight")
    deviations = materialize(
        skew_aware_join(train, movies, "movie_id").select(*PAIR_KEY, deviation)
    )
    neighbors = materialize(_compute_movie_similarities(deviations, movies, min_common))

    lookups = {
        "user_id": train.select("user_id").distinct(),
        "movie_id": movies.drop("norm"),
    }
    scorable = materialize(skew_aware_join_all(queries, lookups))
    adjustments = _compute_adjustments(scorable, deviations, neighbors, n)
    return scorable.join(adjustments, PAIR_KEY, "left").select(
        *queries.columns,
        zero_if_null("n_neighbors").alias("n_neighbors"),
        (F.col("mean") + zero_if_null("shift")).alias("prediction"),
    )


def _compute_movie_similarities(
    deviations: DataFrame, movies: DataFrame, min_common: int
) -> DataFrame:
    """Return movie pairs with enough common raters and a positive centered cosine similarity."""
    pairs = movie_overlaps(deviations, min_common).where(F.col("product") > 0)
    for key in ("movie_id", "similar_id"):
        pairs = pairs.join(
            movies.select("movie_id", "norm").toDF(key, f"norm_{key}"), key
        )
    cosine = F.try_divide("product", F.col("norm_movie_id") * F.col("norm_similar_id"))
    similarity = F.round(cosine, SIMILARITY_DECIMALS).alias("similarity")
    return pairs.select("movie_id", "similar_id", similarity).where(
        F.col("similarity") > 0
    )


def _compute_adjustments(
    queries: DataFrame, deviations: DataFrame, neighbors: DataFrame, n: int
) -> DataFrame:
    """Compute ``n_neighbors`` and ``shift`` for pairs whose user rated a neighbor of the movie.

    Each pair scans the shorter of the user's history and the movie's neighbor list, and probes the
    other. This avoids a cost that is quadratic in the history length of highly active users.
    """
    history = deviations.withColumnRenamed("movie_id", "similar_id")
    lengths = {
        key: materialize(df.groupBy(key).agg(F.count("*").alias(f"length_{key}")))
        for key, df in {"user_id": history, "movie_id": neighbors}.items()
    }
    pairs = materialize(skew_aware_join_all(queries.select(*PAIR_KEY), lengths))
    is_history_shorter = F.col("length_user_id") <= F.col("length_movie_id")
    via_history = _adjustments_via_histories(
        pairs.where(is_history_shorter), history, neighbors, n
    )
    via_neighbors = _adjustments_via_neighbors(
        pairs.where(~is_history_shorter), history, neighbors, n
    )
    return via_history.unionByName(via_neighbors)


def _adjustments_via_neighbors(
    pairs: DataFrame, history: DataFrame, neighbors: DataFrame, n: int
) -> DataFrame:
    candidates = skew_aware_join(pairs.select(*PAIR_KEY), neighbors, "movie_id")
    rated_neighbors = skew_aware_join(candidates, history, ["user_id", "similar_id"])
    return (
        top_rows_per(rated_neighbors, PAIR_KEY, n, [F.desc("similarity"), "similar_id"])
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").cast("int").alias("n_neighbors"),
            (F.sum(F.col("similarity") * F.col("weight")) / F.sum("similarity")).alias(
                "shift"
            ),
        )
    )


def _adjustments_via_histories(
    pairs: DataFrame, history: DataFrame, neighbors: DataFrame, n: int
) -> DataFrame:
    """Compute adjustments per tile: a block of neighbor lists cogrouped with a slice of its users.

    Each history is shuffled once per block rather than once per pair, and the most queried movies
    share blocks.
    """
    movies = pairs.groupBy("movie_id", "length_movie_id").agg(
        F.sum("length_user_id").alias("work")
    )
    running_totals = with_running_totals(
        materialize(movies),
        {"links": F.col("length_movie_id")},
        [F.desc("work"), "movie_id"],
    )
    lookups_per_block = F.sum("work").over(Window.partitionBy("block"))
    layout = materialize(
        running_totals.withColumn(
            "block", F.floor(F.col("running_links") / LINKS_PER_BLOCK)
        )
        .withColumn("n_slices", F.ceil(lookups_per_block / LOOKUPS_PER_TILE))
        .select("movie_id", "block", "n_slices")
    )
    user_ratings = history.join(
        pairs.select("user_id").distinct(), "user_id", "left_semi"
    )
    histories = user_ratings.groupBy("user_id").agg(
        F.collect_list(F.struct("similar_id", "weight")).alias("rated")
    )
    users = (
        skew_aware_join(pairs.select(*PAIR_KEY), layout, "movie_id")
        .groupBy(
            "user_id", "block", F.pmod(F.xxhash64("user_id"), "n_slices").alias("slice")
        )
        .agg(F.collect_list("movie_id").alias("asked"))
        .join(histories, "user_id")
        .select(
            "block", "slice", "user_id", "asked", "rated.similar_id", "rated.weight"
        )
    )
    slice_id = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice")
    links = neighbors.join(layout, "movie_id").select(
        "block", slice_id, *neighbors.columns
    )
    # toDF gives each side fresh column ids, which cogroup needs when both sides share lineage.
    left, right = (
        df.toDF(*df.columns)
        .repartition(task_count(pairs.sparkSession), "block", "slice")
        .groupBy("block", "slice")
        for df in (users, links)
    )

    def process_tile(tile_users: pa.Table, tile_links: pa.Table) -> pa.Table:
        return _compute_tile_adjustments(tile_users, tile_links, n)

    return left.cogroup(right).applyInArrow(process_tile, _SHIFTS)


def _compute_tile_adjustments(users: pa.Table, links: pa.Table, n: int) -> pa.Table:
    """Compute one tile's adjustments by matching user histories to each query movie's neighbors."""
    links = links.sort_by([("similarity", "descending"), ("similar_id", "ascending")])
    query_user_idx, query_movie_ids = flatten_lists(users["asked"])
    rated_user_idx, rated_movie_ids = flatten_lists(users["similar_id"])
    weights = flatten_lists(users["weight"])[1]
    similarities = links["similarity"].to_numpy()

    rows, movie_ids = pd.factorize(links["movie_id"].to_numpy())
    columns, similar_ids = pd.factorize(links["similar_id"].to_numpy())
    # Pad by one column so that the -1 index of an unmatched movie cannot collide with a valid cell.
    width = len(similar_ids) + 1
    cell_index = pd.Index(rows * width + columns)
    row_starts = pd.Index(movie_ids).get_indexer(query_movie_ids) * width
    rated_columns = pd.Index(similar_ids).get_indexer(rated_movie_ids)

    history_starts = np.searchsorted(rated_user_idx, query_user_idx)
    history_lengths = (
        np.searchsorted(rated_user_idx, query_user_idx, side="right") - history_starts
    )
    offsets = np.cumsum(history_lengths) - history_lengths
    chunk_starts = np.flatnonzero(np.diff(offsets // LOOKUPS_AT_ONCE, prepend=-1))
    sums = np.zeros((3, len(query_movie_ids)))
    for start, stop in pairwise([*chunk_starts, len(query_movie_ids)]):
        pair_idx = np.repeat(np.arange(start, stop), history_lengths[start:stop])
        history_idx = (
            np.arange(len(pair_idx))
            + offsets[start]
            - offsets[pair_idx]
            + history_starts[pair_idx]
        )
        link_idx = cell_index.get_indexer(
            row_starts[pair_idx] + rated_columns[history_idx]
        )
        hits = np.flatnonzero(link_idx >= 0)
        hits = hits[np.argsort(pair_idx[hits] * len(links) + link_idx[hits])]
        top_hits = hits[
            np.arange(len(hits)) - np.searchsorted(pair_idx[hits], pair_idx[hits]) < n
        ]
        similarity = similarities[link_idx[top_hits]]
        for total, terms in zip(
            sums, (None, similarity, similarity * weights[history_idx[top_hits]])
        ):
            total[start:stop] = np.bincount(
                pair_idx[top_hits] - start, terms, stop - start
            )

    has_neighbors = sums[0] > 0
    n_neighbors, similarity, weighted_sum = sums[:, has_neighbors]
    ids = (users["user_id"].to_numpy()[query_user_idx], query_movie_ids)
    key_columns = {
        key: values[has_neighbors].astype(np.int64)
        for key, values in zip(PAIR_KEY, ids)
    }
    value_columns = {
        "n_neighbors": n_neighbors.astype(np.int32),
        "shift": weighted_sum / similarity,
    }
    return pa.table(key_columns | value_columns)
