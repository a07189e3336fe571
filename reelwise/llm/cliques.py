"""Link large groups of near-duplicates without pairwise comparison.

Jaccard and angular distance both satisfy the triangle inequality, so all nodes within half the
distance threshold of a centre are linked to each other and form a *clique*. Membership takes one
exact comparison per node, and link counts within the clique are derived from a sum. Only pairs
that do not share a clique need the tiled pairwise comparison.

Each centre is the consensus of a few *seed nodes*. A poor centre yields a smaller clique, but
never a false positive.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.links import (
    MAX_BLOCK_NODES,
    REPORT,
    block_fill_fraction,
    deduplicate_nodes,
)
from reelwise.operators.frames import map_groups
from reelwise.operators.joins import skew_aware_join
from reelwise.operators.ordering import top_rows_per
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import small_table

LARGE_GROUP_BLOCKS = 2
N_SEED_NODES = 7
# Margin added to the required similarity to a centre, to absorb floating-point error.
FLOAT_TOLERANCE = 1e-9

# Takes rows and the number of leading seed rows; returns a mask of rows near the seeds' centre.
NearCentrePredicate = Callable[[pa.Table, int], np.ndarray]


def find_cliques(
    entries: DataFrame,
    group_keys: Sequence[str],
    contents: DataFrame,
    near_centre: NearCentrePredicate,
    load: Column | None = None,
) -> DataFrame:
    """Return within-clique link counts in the `REPORT` schema, one row per clique member.

    ``entries`` has one row per ``node`` and ``group_keys``, with the node's ``copies``. Only groups
    larger than `LARGE_GROUP_BLOCKS` blocks are searched. ``contents`` holds the columns that
    ``near_centre`` reads, keyed by ``node`` and ``digest``.
    """
    entries = entries.withColumn("share", block_fill_fraction(MAX_BLOCK_NODES, load))
    node_hash = F.xxhash64("node")
    group_sizes = entries.groupBy(*group_keys).agg(
        F.sum("share").alias("size"), F.min(node_hash).alias("crowd")
    )
    large_groups = materialize(group_sizes.filter(F.col("size") > LARGE_GROUP_BLOCKS))
    if large_groups.isEmpty():
        return small_table(entries.sparkSession, [], REPORT)

    # Heavily overlapping groups tend to share a minimum hash, which merges them into one `crowd`.
    per_node = skew_aware_join(entries, large_groups, group_keys).groupBy(
        "node", "digest", "copies", "share"
    )
    total_group_size = F.sum(F.floor("size")).alias("company")
    candidates = materialize(
        per_node.agg(F.min("crowd").alias("crowd"), total_group_size)
    )
    seed_nodes = top_rows_per(
        candidates, ["crowd"], N_SEED_NODES, [F.desc("company"), node_hash]
    )
    blocks = _assign_blocks(candidates, seed_nodes).join(contents, ["node", "digest"])
    select_members = partial(_select_clique_members, near_centre)
    schema = "crowd bigint, node bigint, copies bigint"
    members = materialize(
        map_groups(blocks.groupBy("crowd", "block"), select_members, schema)
    )

    totals = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    link_counts = skew_aware_join(members, totals, "crowd").withColumn(
        "n_links", F.col("n") - F.col("copies")
    )
    return materialize(
        link_counts.filter("n_links > 0").select("node", "root", "n_links")
    )


def with_cliques(nodes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add a ``clique`` column: the smallest node id in the node's clique, or null if it has none."""
    return nodes.join(
        cliques.select("node", F.col("root").alias("clique")), "node", "left"
    )


def _assign_blocks(candidates: DataFrame, seed_nodes: DataFrame) -> DataFrame:
    """Hash-partition each group's candidates into blocks, replicating its seeds to every block."""
    n_blocks = F.ceil(F.sum("share")).cast("int").alias("n_blocks")
    block_counts = materialize(candidates.groupBy("crowd").agg(n_blocks))

    def with_block(df: DataFrame, block: Column, is_seed: bool) -> DataFrame:
        columns = block.alias("block"), F.lit(is_seed).alias("is_founder")
        return skew_aware_join(df, block_counts, "crowd").select(
            "crowd", "node", "digest", "copies", *columns
        )

    partitioned = with_block(
        candidates, F.pmod(F.hash("node"), "n_blocks"), is_seed=False
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return materialize(
        partitioned.union(with_block(seed_nodes, all_blocks, is_seed=True))
    )


def _select_clique_members(
    near_centre: NearCentrePredicate, block: pa.Table
) -> pa.Table:
    is_seed = block["is_founder"].to_numpy()
    seed_nodes, candidates = (
        deduplicate_nodes(block.filter(mask)) for mask in (is_seed, ~is_seed)
    )
    is_near = near_centre(pa.concat_tables([seed_nodes, candidates]), len(seed_nodes))
    return candidates.filter(is_near[len(seed_nodes) :]).select(
        ["crowd", "node", "copies"]
    )
