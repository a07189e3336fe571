"""Approximate top-k search that scores each query against a fraction of the candidates.

A bounded sample of unit vectors serves as *pivots*, and every vector is assigned to the cell of
its nearest pivot. The search width is calibrated by running an exact search on a second sample of
queries and measuring the width needed to reach the target recall. Sampling uses a hash of the id,
so reruns are deterministic.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import DEFAULT_TOP_K
from reelwise.functions.top_scores import SCORES_PER_CHUNK
from reelwise.functions.vectors import from_matrix, to_matrix
from reelwise.operators import vector_search
from reelwise.operators.factor_model import FactorModel, infer_rank
from reelwise.operators.ordering import top_rows_per
from reelwise.operators.similarity import normalize_vectors, exclude_self_matches
from reelwise.operators.vector_search import (
    find_top_matches,
    flatten,
    merge_partial_matches,
    num_tile_partitions,
    search_tiles,
    rename_key_columns,
)
from reelwise.session import task_count
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import small_table

CALIBRATION_QUERIES = 400
FIRST_SHORTLIST_FACTOR = 64
SHORTLIST_GROWTH = 8
_KEYS = ("query", "candidate")


def recommend_from_shortlists(
    model: FactorModel, length: int = DEFAULT_TOP_K, recall: float = 0.97
) -> DataFrame:
    """Return each user's top movies from their cell's shortlist, with exact scores.

    A user's movie ranking depends only on the direction of their vector, so a pivot's top movies
    include nearly all the top movies of the users in its cell.
    """
    users = model.users.select(F.col("user_id").alias("query"), "features")
    movies = model.movies.select(F.col("movie_id").alias("candidate"), "features")
    normalized_users = normalize_vectors(users, model.rank)
    n_users = normalized_users.count()
    n_movies = movies.count()
    if not n_users or n_movies <= length:
        return model.recommend(length)

    pivots = _select_pivots(
        normalized_users, "query", n_users, 3 * math.isqrt(n_movies)
    )
    sample = _sample_calibration_queries(normalized_users, n_users)
    shortlists, shortlist_size = _build_shortlists(
        sample, movies, pivots, length, recall
    )
    queries = _assign_cells(users.withColumn("length", F.lit(length)), "query", pivots)
    matches = _search_cells(queries, shortlists)
    if shortlist_size > vector_search.TILE_VECTORS:
        matches = merge_partial_matches(matches, users, length)
    return rename_key_columns(matches, ("user_id", "movie_id"))


def find_approximate_user_neighbors(
    users: DataFrame,
    targets: DataFrame,
    rank: int,
    length: int = DEFAULT_TOP_K,
    recall: float = 0.93,
) -> DataFrame:
    """Find each target user's ``length`` approximate nearest neighbors by cosine similarity.

    The n users are split into about sqrt(n) cells, and each target probes only its nearest cells.
    """
    k_with_self = length + 1
    unit_vectors = normalize_vectors(users.select("user_id", "features"), rank)
    target_vectors = unit_vectors.join(
        targets.select("user_id").distinct(), "user_id", "left_semi"
    )
    queries = materialize(
        target_vectors.toDF("query", "features").withColumn(
            "length", F.lit(k_with_self)
        )
    )
    # Ties go to the smaller id, so duplicates of a vector beyond the first k can never be returned.
    hashed = unit_vectors.withColumn("direction", F.xxhash64("features"))
    eligible = top_rows_per(hashed, ["direction"], k_with_self, ["user_id"])
    candidates = materialize(
        eligible.select(F.col("user_id").alias("candidate"), "features")
    )

    if n_queries := queries.count():
        n_candidates = candidates.count()
        pivots = _select_pivots(
            candidates, "candidate", n_candidates, math.isqrt(n_candidates)
        )
        candidate_cells = _assign_cells(candidates, "candidate", pivots)
        sample = _sample_calibration_queries(queries, n_queries)
        n_probes = max(
            _probes_for_recall(sample, candidate_cells, pivots, k_with_self, recall),
            _probes_for_top_k(candidate_cells, len(pivots), k_with_self),
        )
        partial_matches = _search_cells(
            _assign_cells(queries, "query", pivots, n_probes), candidate_cells
        )
        matches = merge_partial_matches(partial_matches, queries, k_with_self)
    else:
        matches = find_top_matches(queries, candidates.limit(0), _KEYS, k_with_self)
    return exclude_self_matches(
        rename_key_columns(matches, ("user_id", "similar_id")), "user_id", length
    )


def _sample(
    vectors: DataFrame, key: str, n_rows: int, size: int, salt: str
) -> pa.Table:
    """Sample at most ``size`` of the ``n_rows`` vectors using a salted hash of the key."""
    uniform_hash = F.xxhash64(F.lit(salt), key) / 2.0**64 + 0.5
    # Filter first to limit the rows merged from the per-task top-N results.
    prefiltered = vectors.filter(uniform_hash <= (2 * size + 100) / n_rows)
    return (
        prefiltered.orderBy(uniform_hash, key)
        .limit(size)
        .select(key, "features")
        .toArrow()
    )


def _sample_calibration_queries(queries: DataFrame, n_queries: int) -> DataFrame:
    sample = _sample(queries, "query", n_queries, CALIBRATION_QUERIES, "calibration")
    return queries.sparkSession.createDataFrame(sample)


def _select_pivots(
    units: DataFrame, key: str, n_rows: int, n_pivots: int
) -> np.ndarray:
    """Sample up to ``n_pivots`` pivots, capped to fit in a broadcast as the data grows."""
    max_pivots = vector_search.MAX_BROADCAST_VALUES // infer_rank(units)
    sample = _sample(units, key, n_rows, min(n_pivots, max_pivots), "pivots")
    return np.unique(to_matrix(sample["features"]), axis=0)


def _quantile(values: Sequence[float], probability: float) -> float:
    return sorted(values)[math.ceil(probability * len(values)) - 1]


def _assign_cells(
    vectors: DataFrame, key: str, pivots: np.ndarray, n_cells: int = 1
) -> DataFrame:
    """Materialize one row per vector and ``cell`` for its ``n_cells`` nearest pivots by cosine."""
    spark = vectors.sparkSession
    pivots_bc = spark.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def find_nearest_cells(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        cells = np.empty((len(matrix), n_cells), dtype=np.int32)
        chunk_size = max(8, SCORES_PER_CHUNK // len(pivots_bc.value))
        for start in range(0, len(matrix), chunk_size):
            scores = matrix[start : start + chunk_size] @ pivots_bc.value.T
            if n_cells == 1:
                cells[start : start + chunk_size, 0] = scores.argmax(axis=1)
            else:
                cells[start : start + chunk_size] = scores.argpartition(-n_cells)[
                    :, -n_cells:
                ]
        return from_matrix(cells)

    repartitioned = vectors.repartition(task_count(spark), key)
    return materialize(
        repartitioned.withColumn(
            "cell", F.explode_outer(find_nearest_cells("features"))
        )
    )


def _build_shortlists(
    sample: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    length: int,
    recall: float,
) -> tuple[DataFrame, int]:
    """Return the per-pivot shortlists and their size, chosen to reach ``recall`` on the sample."""
    spark = sample.sparkSession
    exact = flatten(find_top_matches(sample, candidates, _KEYS, length)).select(
        "query", "candidate"
    )
    exact = exact.join(_assign_cells(sample, "query", pivots), "query")
    pivot_vectors = small_table(
        spark, enumerate(pivots.tolist()), "cell int, features array<double>"
    )
    search_depth = FIRST_SHORTLIST_FACTOR * length
    shortlist_size = math.inf
    while shortlist_size == math.inf:
        pivot_matches = find_top_matches(
            pivot_vectors, candidates, ("cell", "candidate"), search_depth
        )
        ranked = materialize(flatten(pivot_matches))
        positions = (
            exact.join(ranked, ["cell", "candidate"], "left").select("place").collect()
        )
        shortlist_size = max(
            length, _quantile([row.place or math.inf for row in positions], recall)
        )
        search_depth *= SHORTLIST_GROWTH
    shortlists = ranked.filter(F.col("place") <= shortlist_size).join(
        candidates, "candidate"
    )
    return (
        shortlists.select("candidate", "features", F.col("cell").cast("int")),
        shortlist_size,
    )


def _probes_for_recall(
    sample: DataFrame,
    candidate_cells: DataFrame,
    pivots: np.ndarray,
    length: int,
    recall: float,
) -> int:
    """Return the number of cells to probe for the sample queries to reach ``recall``."""
    exact = find_top_matches(
        sample, candidate_cells, _KEYS, length, queries_are_catalogue=True
    )
    neighbors = (
        flatten(exact)
        .filter(F.col("query") != F.col("candidate"))
        .join(sample, "query")
    )
    matched = (
        candidate_cells.select("candidate", "cell")
        .join(F.broadcast(neighbors), "candidate")
        .toArrow()
    )
    probe_counts = []
    for query, cell in zip(to_matrix(matched["features"]), matched["cell"].to_numpy()):
        scores = pivots @ query
        probe_counts.append(int((scores >= scores[cell]).sum()))
    return _quantile(probe_counts or [1], recall)


def _probes_for_top_k(candidate_cells: DataFrame, n_cells: int, length: int) -> int:
    """Return the probe count that yields ``length`` candidates even from the smallest cells."""
    sizes = candidate_cells.groupBy("cell").count().toArrow()["count"].to_numpy()
    n_empty = n_cells - len(sizes)
    return min(
        n_cells, n_empty + int(np.searchsorted(np.sort(sizes).cumsum(), length)) + 1
    )


def _search_cells(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return partial matches per cell. The broadcast layout has at most one row per pivot."""
    blocks = queries.groupBy("cell").agg(
        num_tile_partitions(F.count("*")).alias("n_blocks")
    )
    shards = candidates.groupBy("cell").agg(
        num_tile_partitions(F.count("*")).alias("n_shards")
    )
    layout = F.broadcast(blocks.join(shards, "cell"))
    return search_tiles(queries.join(layout, "cell"), candidates.join(layout, "cell"))
