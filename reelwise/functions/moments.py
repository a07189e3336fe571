"""Sufficient statistics for solving factor vectors by regularised least squares.

For each rating of a user (or movie), let z be the movie's (or user's) features followed by the
rating. The *moments* are the upper triangle of the sum of z z^T in row-major order, followed by
the rating count. They are fixed-size and additive, so even a key with billions of ratings supports
partial aggregation, and stored moments can be updated incrementally.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.vectors import from_matrix, to_matrix


def moment_width(rank: int) -> int:
    """Return the length of the moments array for the given rank."""
    return (rank + 1) * (rank + 2) // 2 + 1


def aggregate_moments(rank: int) -> Column:
    """Aggregate ``rating`` and the fixed side's ``features`` into a ``moments`` array."""
    z = [*(f"double(features[{i}])" for i in range(rank)), "rating"]
    sums = [f"sum({z[i]} * {z[j]})" for i, j in zip(*np.triu_indices(rank + 1))]
    return F.expr(f"array({', '.join(sums)}, double(count(*)))").alias("moments")


def rating_count() -> Column:
    """Return the number of ratings aggregated in ``moments``."""
    return F.element_at("moments", -1).cast("bigint")


def solve_features(rank: int, reg_param: float) -> Column:
    """Compute factor vectors by applying `solve_moments` to the ``moments`` column."""

    @F.arrow_udf("array<double>")
    def solve(moments: pa.Array) -> pa.Array:
        return from_matrix(solve_moments(to_matrix(moments), rank, reg_param))

    return solve("moments")


def influence(rank: int, reg_param: float) -> Column:
    """Multiply ``features`` by the inverse of the regularised Gram matrix in `solve_moments`."""

    @F.arrow_udf("array<double>")
    def solve(moments: pa.Array, features: pa.Array) -> pa.Array:
        return from_matrix(
            solve_moments(to_matrix(moments), rank, reg_param, to_matrix(features))
        )

    return solve("moments", "features")


def summed_squared_error() -> Column:
    """Apply `squared_errors` to the ``moments`` and ``features`` columns."""

    @F.arrow_udf("double")
    def compute_sse(moments: pa.Array, features: pa.Array) -> pa.Array:
        return pa.array(squared_errors(to_matrix(moments), to_matrix(features)))

    return compute_sse("moments", "features")


def solve_moments(
    moments: np.ndarray,
    rank: int,
    reg_param: float,
    rhs_override: np.ndarray | None = None,
) -> np.ndarray:
    """Solve each row for the x that minimises squared error + reg_param * n_ratings * |x|^2.

    Rows with no ratings yield the zero vector. If given, ``rhs_override`` replaces the right-hand
    sides of the normal equations.
    """
    moment_matrices = _unpack_moment_matrices(moments, rank)
    penalties = reg_param * moments[:, -1].clip(min=1)
    regularised_gram = moment_matrices[:, :rank, :rank] + penalties[
        :, None, None
    ] * np.eye(rank)
    rhs = moment_matrices[:, :rank, rank] if rhs_override is None else rhs_override
    return np.linalg.solve(regularised_gram, rhs[:, :, None])[:, :, 0]


def squared_errors(moments: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each vector's sum of squared errors over the ratings aggregated in its moments."""
    weights = np.pad(features, ((0, 0), (0, 1)), constant_values=-1)
    moment_matrices = _unpack_moment_matrices(moments, features.shape[1])
    return np.einsum("ni,nij,nj->n", weights, moment_matrices, weights).clip(min=0)


def _unpack_moment_matrices(moments: np.ndarray, rank: int) -> np.ndarray:
    indices = np.zeros((rank + 1, rank + 1), dtype=np.int64)
    indices[np.triu_indices(rank + 1)] = np.arange(moment_width(rank) - 1)
    return moments.take(np.maximum(indices, indices.T), axis=1)
