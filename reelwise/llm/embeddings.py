"""Validation and shape inference for embedding tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id, setting invalid vectors to null.

    A vector is invalid if it is null or zero, has a null or non-finite component, or does not have
    the given number of ``dimensions``.
    """
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    if dimensions is not None:
        is_valid &= F.size(vector) == dimensions
    return embeddings.filter(vec_id.isNotNull()).select(
        vec_id, F.when(is_valid, vector).alias("vector")
    )


def infer_embedding_shape(embeddings: DataFrame) -> tuple[int, int]:
    """Return (row count, dimensions) for the most common valid vector length, or (0, 1) if none."""
    vectors = validate_embeddings(embeddings).dropna()
    dimension_counts = vectors.groupBy(F.size("vector").alias("dimensions")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    return (most_common["count"], most_common["dimensions"]) if most_common else (0, 1)
