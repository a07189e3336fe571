"""Connected components of a graph of any size and diameter.

Uses randomized contraction (Boegeholz, Brand and Todor, 2020): every node merges into the node with
the lowest hash among itself and its neighbors, and the edges are relabeled. This takes a logarithmic
number of rounds. Each round is materialized, so losing an executor recomputes only part of a round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import skew_aware_join, skew_aware_join_all
from reelwise.sources.scratch import LoopState, materialize

# Reusing a seed keeps selecting the same representatives, so dense clusters contract quickly.
ROUNDS_PER_RESEED = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    ``src_col`` and ``dst_col`` name the endpoints of an undirected edge. Duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    state = LoopState(edges.sparkSession)
    remaining_edges = state.advance(_deduplicate_edges(edges, src_col, dst_col))
    labels_by_round: list[DataFrame] = []
    while not labels_by_round or not remaining_edges.isEmpty():
        merge_labels = materialize(
            _compute_merge_labels(remaining_edges, len(labels_by_round))
        )
        relabeled = skew_aware_join_all(
            remaining_edges, {c: merge_labels.toDF(c, f"new_{c}") for c in "ab"}
        )
        remaining_edges = state.advance(_deduplicate_edges(relabeled, "new_a", "new_b"))
        labels_by_round.append(merge_labels)

    labels = materialize(_resolve_final_labels(labels_by_round))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_aware_join(labels, component_ids, "label").select("node", "component")


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return canonical.filter(F.col("a") != F.col("b")).distinct()


def _compute_merge_labels(edges: DataFrame, round_index: int) -> DataFrame:
    """Compute the new ``label`` of each ``node`` in ``edges``.

    The first round compares raw ids, which resolves a star graph centered on its smallest node.
    """

    def sort_key(node_col: str) -> Column:
        seed = (round_index - 1) // ROUNDS_PER_RESEED
        return F.xxhash64(F.lit(seed), node_col) if round_index else F.col(node_col)

    representative = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), representative.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", sort_key("winner")).alias("label")
    )


def _resolve_final_labels(labels_by_round: list[DataFrame]) -> DataFrame:
    """Compose the label mappings from the last (smallest) round back to the first."""
    labels = labels_by_round[-1]
    for earlier_labels in reversed(labels_by_round[:-1]):
        joined = skew_aware_join(
            earlier_labels, labels.toDF("label", "later_label"), "label", "left"
        )
        labels = joined.select(
            "node", F.coalesce("later_label", "label").alias("label")
        )
    return labels
