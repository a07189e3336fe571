"""The k-core and connected components of the bipartite user-movie rating graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import MIN_SUPPORT, PAIR_KEY, explode_sides
from reelwise.operators.components import connected_components
from reelwise.operators.frames import union_all
from reelwise.operators.joins import (
    SkewAwareLookup,
    skew_aware_join,
    skew_aware_join_all,
)
from reelwise.sources.scratch import LoopState, materialize

PASSES_PER_LOOK_AHEAD = 6

_NODE = ["side", "source_id"]
_OTHER_SIDE = {"user": "movie", "movie": "user"}
_LEAVING = -1


def find_k_core(ratings: DataFrame, min_pairs: int = MIN_SUPPORT) -> DataFrame:
    """Return the users and movies left after iteratively pruning nodes of degree below ``min_pairs``.

    The edges are never rewritten. Each pass looks up only the neighbors of newly removed nodes and
    decrements their degrees, until no node is below the minimum. Every few passes, cascading
    removals are applied in bulk so that a long chain does not cost one pass per edge.
    """
    edges = materialize(ratings.select(*PAIR_KEY).distinct())
    degrees = (
        edges.select(explode_sides()).groupBy(*_NODE).agg(F.count("*").alias("n_pairs"))
    )
    state = LoopState(ratings.sparkSession)
    nodes = state.advance(degrees.withColumn("n_pairs_before", F.col("n_pairs")))
    lookups = {side: SkewAwareLookup(edges, f"{side}_id") for side in _OTHER_SIDE}

    def compute_degree_deltas(removed: DataFrame, side: str) -> DataFrame:
        """Return an ``n_pairs`` delta of -1 for the other endpoint of each edge of a removed node."""
        ids = removed.filter(F.col("side") == side).select(
            F.col("source_id").alias(f"{side}_id")
        )
        removed_edges = lookups[side].join(edges, ids, "left_semi")
        other_side = _OTHER_SIDE[side]
        return removed_edges.select(
            F.lit(other_side), f"{other_side}_id", F.lit(-1)
        ).toDF(*_NODE, "n_pairs")

    below_min_degree = F.col("n_pairs") < min_pairs
    pass_counter = count(1)
    while not (removed := nodes.filter(below_min_degree)).isEmpty():
        remaining = nodes.filter(~below_min_degree)
        if next(pass_counter) % PASSES_PER_LOOK_AHEAD == 0:
            cascaded = _find_cascading_removals(edges, nodes, min_pairs)
            removed, remaining = union_all([removed, cascaded]), remaining.join(
                cascaded, _NODE, "anti"
            )
        degree_deltas = [compute_degree_deltas(removed, side) for side in _OTHER_SIDE]
        updated_degrees = (
            union_all([remaining, *degree_deltas])
            .groupBy(*_NODE)
            .agg(
                F.sum("n_pairs").alias("n_pairs"),
                F.max("n_pairs_before").alias("n_pairs_before"),
            )
        )
        nodes = state.advance(updated_degrees.filter(F.isnotnull("n_pairs_before")))
    return nodes


def _find_cascading_removals(
    edges: DataFrame, nodes: DataFrame, min_pairs: int
) -> DataFrame:
    """Find nodes at the minimum degree that are guaranteed to fall below it.

    A node at exactly the minimum is removed as soon as any neighbor is. All nodes below the minimum
    are merged into one sentinel, so its whole component among minimum-degree nodes must be removed.
    """
    at_min_degree = F.col("n_pairs") == min_pairs
    node_id = F.when(at_min_degree, F.monotonically_increasing_id()).otherwise(_LEAVING)
    candidates = materialize(
        nodes.filter(F.col("n_pairs") <= min_pairs).withColumn("node", node_id)
    )
    endpoint_lookups = {
        f"{side}_id": candidates.filter(F.col("side") == side)
        .select("source_id", "node")
        .toDF(f"{side}_id", side)
        for side in _OTHER_SIDE
    }
    components = connected_components(
        skew_aware_join_all(edges, endpoint_lookups), *_OTHER_SIDE
    )
    cascaded = candidates.filter(at_min_degree).join(
        components.filter(F.col("component") == _LEAVING), "node"
    )
    return materialize(cascaded.select(*_NODE))


def summarize_components(ratings: DataFrame) -> DataFrame:
    """Return each connected component's smallest movie id and its user, movie and rating counts.

    User nodes are eliminated up front: each user is counted under their smallest movie id, and
    their other movies are linked to it. Only the much smaller movie graph is contracted.
    """
    first_movies = materialize(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    movie_counts = ratings.groupBy(F.col("movie_id").alias("node")).agg(
        F.lit(1).alias("n_movies"), F.count("*").alias("n_ratings")
    )
    nodes = union_all(
        [movie_counts, first_movies.groupBy("node").agg(F.count("*").alias("n_users"))]
    )
    components = connected_components(
        skew_aware_join(ratings, first_movies, "user_id"), "node", "movie_id"
    )
    return (
        nodes.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("first_movie_id"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_ratings"))
        )
    )
