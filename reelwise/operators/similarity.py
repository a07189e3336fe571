"""Nearest-neighbor search by cosine similarity of feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import DEFAULT_TOP_K
from reelwise.functions.vectors import divide_vector, dot
from reelwise.operators.vector_search import find_top_matches, flatten

# Similarities equal to this many decimal places are ties, so parallel vectors are ordered by id.
SIMILARITY_DECIMALS = 9


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale ``features`` to unit L2 norm, dropping zero vectors, which cannot be normalized."""
    with_norm = vectors.withColumn("norm", F.sqrt(dot("features", "features", rank)))
    normalized = with_norm.filter("norm > 0").withColumn(
        "features", divide_vector("features", "norm", rank)
    )
    return normalized.drop("norm")


def exclude_self_matches(matches: DataFrame, key: str, top_k: int) -> DataFrame:
    """Return the ``top_k`` non-self matches as rows of ``place``, ``similar_id`` and ``similarity``."""
    non_self_matches = F.filter(
        "matches", lambda match: match["similar_id"] != F.col(key)
    )
    neighbors = flatten(
        matches.withColumn("matches", F.slice(non_self_matches, 1, top_k))
    )
    return neighbors.withColumnRenamed("score", "similarity")


def nearest_by_cosine(
    vectors: DataFrame, key: str, rank: int, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact ``top_k`` nearest neighbors of each non-zero vector, excluding itself."""
    normalized = normalize_vectors(vectors, rank)
    candidates = normalized.withColumnRenamed(key, "similar_id")
    matches = find_top_matches(
        normalized,
        candidates,
        (key, "similar_id"),
        top_k + 1,
        decimals=SIMILARITY_DECIMALS,
    )
    return exclude_self_matches(matches, key, top_k)
