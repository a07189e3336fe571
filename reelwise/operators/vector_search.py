"""Exact top-n search by dot product between two tables of vectors.

Scores exist only inside tasks, as chunks of a matrix product; what leaves a task is the best n per
query. One side is named the *catalogue*. If it passes a size check it is broadcast, and the other
side streams past it. Otherwise only the longest candidates are broadcast, and the queries for which
a shorter one could still matter meet the rest in tiles of bounded size. All ways give the same
lists, with ties going to the smaller id.

Inside this module *queries* have ``query``, ``features`` and ``length``, and *candidates* have
``candidate`` and ``features``. Either may have ``barred``: ids of the other side never to match.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.top_scores import (
    RELATIVE_SLACK,
    Scores,
    joined,
    keep_best,
    top_scores,
)
from reelwise.functions.vectors import Batches, list_entries, to_matrix
from reelwise.operators.frames import union_all
from reelwise.operators.joins import lookup
from reelwise.operators.ordering import running_totals, top_rows_per
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

# Most numbers in a broadcast catalogue (32 MB as doubles), and most vectors per side of a tile.
MAX_BROADCAST_VALUES = 4_000_000
TILE_VECTORS = 32_768
MATCHES_PER_BATCH = 2_000_000

_LISTS = (
    "query bigint, length int, matches array<struct<candidate: bigint, score: double>>"
)
Block = pa.Table | pa.RecordBatch


def fits_broadcast(vectors: DataFrame) -> bool:
    """Whether a table of ``features`` is small enough for every task to hold."""
    n_values = vectors.agg(F.sum(F.size("features") + 1)).first()[0]
    return (n_values or 0) <= MAX_BROADCAST_VALUES


class Catalogue:
    """Vectors that are measured, and broadcast if they pass, once for any number of searches."""

    def __init__(self, vectors: DataFrame, key: str) -> None:
        self.candidates = vectors.select(
            F.col(key).cast("bigint").alias("candidate"), "features"
        )

    @cached_property
    def held(self) -> Broadcast | None:
        """The broadcast candidates, or None if they are too many."""
        return (
            _broadcast(self.candidates, "candidate")
            if fits_broadcast(self.candidates)
            else None
        )


def best_matches(
    queries: DataFrame,
    candidates: DataFrame | Catalogue,
    keys: tuple[str, str],
    length: int | Column,
    *,
    excluded: DataFrame | None = None,
    queries_are_catalogue: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """One row per query: its key and ``matches``, an array of (candidate key, score), best first.

    Both frames have ``features`` and a unique integer key, named by ``keys``. ``length`` is a
    number or a column of ``queries``. ``excluded`` holds pairs of the two keys that must not be
    listed, repeats allowed. With ``decimals``, scores are compared after rounding.
    """
    query_key, candidate_key = keys
    wanted = F.lit(length).cast("int").alias("length")
    queries = queries.select(
        F.col(query_key).cast("bigint").alias("query"), "features", wanted
    )
    is_prepared = isinstance(candidates, Catalogue)
    catalogue = candidates if is_prepared else Catalogue(candidates, candidate_key)
    candidates = catalogue.candidates
    if excluded is not None:
        excluded = excluded.select(*keys).toDF("query", "candidate")
    limit = length if isinstance(length, int) else F.col("length")

    if queries_are_catalogue and fits_broadcast(queries):
        search = partial(_search_held_queries, _broadcast(queries, "query"), decimals)
        streamed = _with_barred(
            candidates, "candidate", queries.select("query"), excluded
        )
        lists = merge_lists(
            streamed.mapInArrow(search, _LISTS), queries, limit, decimals
        )
    elif not queries_are_catalogue and catalogue.held:
        lists = _search_small(queries, catalogue, excluded, decimals)
    else:
        lists = _search_large(queries, candidates, excluded, limit, decimals)
    return with_keys(lists, keys)


def with_keys(lists: DataFrame, keys: tuple[str, str]) -> DataFrame:
    """Give lists the caller's names for the query and the candidate."""
    matches = F.col("matches").cast(f"array<struct<{keys[1]}: bigint, score: double>>")
    return lists.select(F.col("query").alias(keys[0]), matches.alias("matches"))


def flatten(lists: DataFrame, column: str = "matches") -> DataFrame:
    """One row per list entry, with its ``place`` from 1 and the entry's fields."""
    others = [name for name in lists.columns if name != column]
    entries = lists.select(*others, F.posexplode(column).alias("at", "entry"))
    return entries.select(*others, (F.col("at") + 1).alias("place"), "entry.*")


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    barred: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Partial lists from searching each ``cell``'s queries among the candidates of that cell.

    Both frames also carry the cell's ``n_blocks`` and ``n_shards``: into how many parts its queries
    and its candidates are cut. A query gets one list per shard, so a crowded cell is never one
    task's work. ``barred`` has at most one row per ``query`` and ``shard``.
    """

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        scores = _search(tile_queries, tile_candidates.sort_by("candidate"), decimals)
        return pa.Table.from_batches([_as_lists(tile_queries, scores)])

    asking = queries.withColumn("block", _part("query", F.col("n_blocks")))
    asking = asking.withColumn("shard", every("n_shards")).drop("n_blocks", "n_shards")
    if barred is not None:
        asking = asking.join(barred, ["query", "shard"], "left")
    offered = candidates.withColumn("shard", _part("candidate", F.col("n_shards")))
    offered = offered.withColumn("block", every("n_blocks")).drop(
        "n_blocks", "n_shards"
    )
    # Renaming gives each side columns of its own, which cogroup needs if both have one origin.
    left, right = (
        side.toDF(*side.columns).groupBy("cell", "block", "shard")
        for side in (asking, offered)
    )
    return left.cogroup(right).applyInArrow(search, _LISTS)


def parts_for(n_vectors: Column) -> Column:
    """Into how many parts so many vectors must be cut for each to fit a tile."""
    return F.greatest(F.ceil(n_vectors / TILE_VECTORS), F.lit(1)).cast("int")


def merge_lists(
    partial_lists: DataFrame,
    queries: DataFrame,
    length: int | Column,
    decimals: int | None = None,
) -> DataFrame:
    """One list per query from its partial lists; a query without any match gets an empty one."""
    entries = partial_lists.select("query", "length", F.inline("matches"))
    compared = (
        F.col("score") if decimals is None else F.rint(F.col("score") * 10.0**decimals)
    )
    best = top_rows_per(entries, ["query"], length, [compared.desc(), "candidate"])
    entry = F.struct("place", F.struct("candidate", "score").alias("match"))
    lists = best.groupBy("query").agg(
        F.sort_array(F.collect_list(entry))["match"].alias("matches")
    )
    complete = queries.select("query").join(lists, "query", "left")
    return complete.withColumn("matches", F.coalesce("matches", F.array()))


def _part(key: str, n_parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), n_parts).cast("int")


def _search_small(
    queries: DataFrame,
    catalogue: Catalogue,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """One list per query, among candidates that have passed the size check."""
    search = partial(_search_held_candidates, catalogue.held, decimals)
    streamed = _with_barred(
        queries, "query", catalogue.candidates.select("candidate"), excluded
    )
    return streamed.mapInArrow(search, _LISTS)


def _search_large(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    length: int | Column,
    decimals: int | None,
) -> DataFrame:
    """One list per query, among any number of candidates.

    A score cannot exceed the product of the two norms. So a query is settled if its list among the
    longest candidates is full, and ends above what the longest of the others could reach.
    """
    norm = F.sqrt(
        F.aggregate("features", F.lit(0.0), lambda total, x: total + F.pow(x, 2))
    )
    by_norm = running_totals(
        candidates.withColumn("norm", norm),
        {"values": F.size("features") + 1},
        order=[F.desc("norm"), "candidate"],
    )
    is_long = (F.col("running_values") <= MAX_BROADCAST_VALUES).alias("is_long")
    marked = materialize(by_norm.select(*candidates.columns, "norm", is_long))
    long, short = (marked.filter(F.col("is_long") == flag) for flag in (True, False))

    first_lists = _search_small(
        queries, Catalogue(long, "candidate"), excluded, decimals
    )
    reach = norm * short.agg(F.max("norm")).scalar() * (1 + RELATIVE_SLACK)
    reach += 0.0 if decimals is None else 10.0**-decimals
    last_score = F.get("matches.score", F.col("length") - 1)
    is_open = F.coalesce(last_score <= reach, F.lit(True)).alias("is_open")
    answered = materialize(
        first_lists.join(queries.drop("length"), "query").select("*", is_open)
    )

    still_open = answered.filter("is_open")
    asking = still_open.select(queries.columns)
    rest = short.select(candidates.columns)
    partial_lists = union_all(
        [still_open, _search_grid(asking, rest, excluded, decimals)]
    )
    settled = answered.filter(~F.col("is_open")).select("query", "matches")
    return settled.union(merge_lists(partial_lists, asking, length, decimals))


def _search_grid(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Partial lists of all queries among all candidates, taken as a single cell."""
    n_blocks, n_shards = (
        parts_for(F.lit(side.count())) for side in (queries, candidates)
    )
    layout = {"cell": F.lit(0), "n_blocks": n_blocks, "n_shards": n_shards}
    barred = None
    if excluded is not None:
        barred = (
            lookup(excluded, candidates.select("candidate"), "candidate", "left_semi")
            .groupBy("query", _part("candidate", n_shards).alias("shard"))
            .agg(F.collect_set("candidate").alias("barred"))
        )
    # Each side is about to be copied many times, which all tasks should share.
    n_tasks = task_count(queries.sparkSession)
    queries = queries.repartition(n_tasks, "query").withColumns(layout)
    candidates = candidates.repartition(n_tasks, "candidate").withColumns(layout)
    return search_tiles(queries, candidates, barred, decimals)


def _broadcast(checked_side: DataFrame, key: str) -> Broadcast:
    held = checked_side.toArrow().sort_by(key).combine_chunks()
    return checked_side.sparkSession.sparkContext.broadcast(held)


def _with_barred(
    streamed: DataFrame, key: str, held_ids: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Spread the streamed side over all cores, each row with the held ids that it must not match.

    Such a list cannot outgrow the held side, whose size was checked.
    """
    streamed = streamed.repartition(task_count(streamed.sparkSession), key)
    if excluded is None:
        return streamed
    (held_key,) = held_ids.columns
    relevant = excluded.join(F.broadcast(held_ids), held_key, "left_semi")
    barred = relevant.groupBy(key).agg(F.collect_set(held_key).alias("barred"))
    return streamed.join(barred, key, "left")


def _search_held_candidates(
    held: Broadcast, decimals: int | None, batches: Batches
) -> Batches:
    candidates = held.value
    for batch in batches:
        longest = min(
            batch["length"].to_numpy().max(initial=1), max(len(candidates), 1)
        )
        step = max(1, MATCHES_PER_BATCH // int(longest))
        for start in range(0, len(batch), step):
            queries = batch.slice(start, step)
            yield _as_lists(queries, _search(queries, candidates, decimals))


def _search_held_queries(
    held: Broadcast, decimals: int | None, batches: Batches
) -> Batches:
    queries = held.value
    best = joined([])
    for batch in batches:
        found = _search(queries, batch.sort_by("candidate"), decimals)
        best = keep_best(joined([best, found]), queries["length"].to_numpy(), decimals)
    yield _as_lists(queries, best)


def _search(queries: Block, candidates: Block, decimals: int | None) -> Scores:
    """Search a block of queries among sorted candidates; barred ids refer to a sorted side."""
    candidate_ids = candidates["candidate"].to_numpy()
    rows = columns = np.empty(0, np.int64)
    if "barred" in queries.column_names:
        rows, barred_ids = list_entries(queries["barred"])
        columns = np.searchsorted(candidate_ids, barred_ids)
    elif "barred" in candidates.column_names:
        columns, barred_ids = list_entries(candidates["barred"])
        rows = np.searchsorted(queries["query"].to_numpy(), barred_ids)
    return top_scores(
        to_matrix(queries["features"]),
        queries["length"].to_numpy(),
        to_matrix(candidates["features"]),
        candidate_ids,
        (rows, columns),
        decimals,
    )


def _as_lists(queries: Block, scores: Scores) -> pa.RecordBatch:
    offsets = np.searchsorted(scores.rows, np.arange(len(queries) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [scores.ids, scores.values], ["candidate", "score"]
    )
    return pa.record_batch(
        {
            "query": queries["query"].to_numpy(),
            "length": queries["length"].to_numpy(),
            "matches": pa.ListArray.from_arrays(offsets, entries),
        }
    )
