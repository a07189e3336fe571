"""Shared steps of near-duplicate detection, from hash buckets to clusters of linked rows.

Exact duplicates are first collapsed into one *node*, which records its number of ``copies``. A node
has one key per band (or hash table), and nodes that share a key are candidates. Candidates are
verified in *tiles* of bounded size, so a bucket of any size can be spread across tasks. A pair is
counted only in the first band where it collides, and pair lists never leave a task: for each node,
a tile outputs its link count and the smallest node it is connected to. Nodes already known to be
pairwise linked form a *clique* (see `cliques`), and tiles skip the pairs within it.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.components import connected_components
from reelwise.operators.joins import skew_aware_join
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

MIN_BLOCK_NODES, MAX_BLOCK_NODES = 128, 512
REPORT = "node bigint, root bigint, n_links bigint"


def collapse_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: one row per ``id``, and one node per ``digest``.

    Rows are deduplicated by id, keeping the smallest digest; a null digest is never linked.
    A node is identified by its smallest id and has ``copies`` plus the other columns of its rows.
    """
    other_cols = [name for name in rows.columns if name not in ("id", "digest")]
    min_digest_row = F.min_by(F.struct("digest", *other_cols), "digest").alias("row")
    members = materialize(rows.groupBy("id").agg(min_digest_row).select("id", "row.*"))
    nodes = (
        members.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in other_cols),
        )
    )
    return members.select("id", "digest"), materialize(nodes)


def block_fill_fraction(nodes_per_block: int, load: Column | None) -> Column:
    """Return the fraction of a block a node fills: ``load`` clamped to [1 / nodes_per_block, 1]."""
    return F.least(F.greatest(F.lit(load), F.lit(1 / nodes_per_block)), F.lit(1.0))


def in_tiles(
    entries: DataFrame, group: Sequence[str], load: Column | None = None
) -> DataFrame:
    """Replicate each entry to its tiles in the group, adding ``block``, ``left`` and ``right``.

    Each group is hash-partitioned into blocks with a bounded node count and a total ``load`` of at
    most about 1. A tile compares one block with itself or with a later block. Within these limits,
    blocks are as large as possible without a single tile exceeding the average task size.

    A group's largest ``clique`` is its *core*, and the last blocks are reserved for it. Core blocks
    are never compared with each other, so a group costs its size times its non-core node count.
    """
    entries_per_task = entries.count() // task_count(entries.sparkSession)
    nodes_per_block = min(max(entries_per_task // 2, MIN_BLOCK_NODES), MAX_BLOCK_NODES)
    large_groups = materialize(
        _find_large_groups(entries, group, block_fill_fraction(nodes_per_block, load))
    )
    in_core = F.col("clique") == F.col("core")
    node_hash = F.hash("node")
    n_outer = F.col("n_outer")
    block = F.when(in_core, n_outer + F.pmod(node_hash, "n_core")).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_tiles = F.when(in_core, n_outer).otherwise(n_outer + F.col("n_core"))
    return (
        skew_aware_join(entries, large_groups, group, "left")
        .fillna({"n_outer": 1, "n_core": 0})
        .filter(n_outer > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("core", "n_core", "n_outer", "other")
    )


def _find_large_groups(
    entries: DataFrame, group: Sequence[str], fill_fraction: Column
) -> DataFrame:
    """Return multi-block groups with their ``core`` and their core and non-core block counts."""
    per_clique = entries.groupBy(*group, "clique").agg(
        F.sum(fill_fraction).alias("size")
    )
    largest = F.max(F.when(F.isnotnull("clique"), F.struct("size", "clique"))).alias(
        "largest"
    )
    groups = per_clique.groupBy(*group).agg(F.sum("size").alias("total"), largest)
    core_size = F.zeroifnull("largest.size")
    return groups.filter("total > 1").select(
        *group,
        F.col("largest.clique").alias("core"),
        F.ceil(core_size).cast("int").alias("n_core"),
        F.ceil(F.col("total") - core_size).cast("int").alias("n_outer"),
    )


def deduplicate_nodes(rows: pa.Table) -> pa.Table:
    """Return one row per ``node``, in ascending order."""
    return rows.take(np.unique(rows["node"].to_numpy(), return_index=True)[1])


class Tile(NamedTuple):
    """A tile's distinct nodes in ascending order, with the row indices of each side."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Tile":
        rows = deduplicate_nodes(rows)
        blocks = rows["block"].to_numpy()
        sides = (
            np.flatnonzero(blocks == rows[side][0].as_py())
            for side in ("left", "right")
        )
        return cls(rows, *sides)

    def pairs(self, is_similar: np.ndarray) -> np.ndarray:
        """Convert a left-by-right similarity mask to row index pairs, skipping same-clique pairs."""
        cliques = pc.coalesce(self.rows["clique"], self.rows["node"]).to_numpy()
        left_indices, right_indices = np.nonzero(
            is_similar & (cliques[self.left, None] != cliques[self.right])
        )
        edges = np.stack([self.left[left_indices], self.right[right_indices]])
        return (
            edges[:, edges[0] < edges[1]]
            if np.array_equal(self.left, self.right)
            else edges
        )

    def report(self, pairs: np.ndarray) -> pa.Table:
        """Aggregate linked `pairs` per node, weighting each link by the neighbour's ``copies``."""
        a, b = pairs
        nodes = self.rows["node"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        n_links = np.bincount(
            np.append(a, b), copies[np.append(b, a)], len(nodes)
        ).astype(np.int64)
        roots = nodes[_label_components(a, b, len(nodes))]
        has_links = n_links > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": roots[has_links],
                "n_links": n_links[has_links],
            }
        )


def find_first_common_band(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the first column of ``keys`` in which each pair of rows matches, or -1 if none."""
    (a, b), first_band = pairs, np.full(pairs.shape[1], -1)
    unmatched = np.arange(len(first_band))
    for band, band_keys in enumerate(keys.T):
        if not len(unmatched):
            break
        is_match = band_keys[a[unmatched]] == band_keys[b[unmatched]]
        first_band[unmatched[is_match]] = band
        unmatched = unmatched[~is_match]
    return first_band


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def assign_clusters(
    members: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return each ``id`` with ``n_links`` to other ids and ``class_id``, its cluster's lowest id."""
    link_summaries = materialize(link_summaries)
    linked_nodes = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = linked_nodes.join(
        connected_components(link_summaries, "node", "root"), "node"
    )
    per_digest = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        F.coalesce("component", "node").alias("class_id"),
    )
    return skew_aware_join(members, per_digest, "digest", "left").select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
