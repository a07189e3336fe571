"""Helpers for feature vectors stored as Spark columns or numpy matrices.

Sums are unrolled for a known rank. Unlike higher-order array functions, this supports whole-stage
codegen. It also fixes the summation order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]


def dot(left: str, right: str, rank: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    )


def divide_vector(vector: str, divisor: str, rank: int) -> Column:
    """Divide an array column by a numeric column, in double precision."""
    return F.expr(
        f"array({', '.join(f'double({vector}[{i}]) / {divisor}' for i in range(rank))})"
    )


def to_arrow_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a float64 matrix."""
    values = to_arrow_array(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten Arrow lists into ``(row indices, values)``, treating null lists as empty."""
    lists = to_arrow_array(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(
        zero_copy_only=False
    )
