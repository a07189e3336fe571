"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.sources.scratch import materialize


def select_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` where ``label_col`` is 0 or 1, resolving conflicts to 1."""
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = typed_labels.dropna().filter(F.col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of `select_binary_labels` by id hash, with a broadcast hint."""
    labels = materialize(labels)
    id_hash = F.xxhash64("doc_id")
    # Pre-filter to keep the merge of the per-task top-k rows small.
    candidates = labels.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(labels.count(), 1)
    )
    return F.broadcast(materialize(candidates.orderBy(id_hash).limit(max_rows)))
