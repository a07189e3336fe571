"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted to a bounded sample and broadcast, then every row is assigned to a leaf. Queries
probe leaves in best-bin-first order. The number of probes is calibrated by running an exact search
for a sample of queries and increasing it until they reach the target recall. Queries and rows are
cogrouped into tiles of bounded size, each of which emits only its top k rows per query.
"""

import math
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches, from_matrix, flatten_lists, to_matrix
from reelwise.llm.embeddings import validate_embeddings, infer_embedding_shape
from reelwise.llm.kmeans_tree import KMeansTree
from reelwise.llm.texts import positions_within_runs, mix64
from reelwise.operators.joins import skew_aware_join
from reelwise.operators.ordering import top_rows_per
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

RECALL = 0.96
LEAF_ROWS = 64
# Maximum number of scalar values in the training sample, which also bounds the tree's size.
SAMPLE_VALUES = 1 << 22
MIN_SAMPLE_LEAF_ROWS = 4
CALIBRATION_QUERIES = 256
WIDENING = 1.1
SHARD_ROWS = 4096
TILE_QUERIES = 1024
QUERIES_AT_ONCE = 128

_FOUND = "query_id bigint, vec_id bigint, leaf int, score double"
_PROBES = "query_shard int, query_id bigint, query array<double>, leaves array<int>"


class TreeIndex:
    """An index that assigns each valid row of ``embeddings`` to a leaf of a k-means tree.

    Vectors that are null, zero, non-finite or of the wrong dimension are dropped from both the
    index and the queries. Rows are deduplicated by id, keeping the smallest vector.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        leaf_rows: int = LEAF_ROWS,
        sample_values: int = SAMPLE_VALUES,
        seed: int = 0,
    ) -> None:
        sc = embeddings.sparkSession.sparkContext
        n_rows, self._dimensions = infer_embedding_shape(embeddings)
        vectors = self._distinct(embeddings)
        sample = to_matrix(
            _sample_vectors(vectors, sample_values // self._dimensions, seed)["vector"]
        )
        if not len(sample):
            sample = np.zeros((1, self._dimensions))
        sample_leaf_rows = max(
            MIN_SAMPLE_LEAF_ROWS, leaf_rows * len(sample) / max(n_rows, 1)
        )
        self.tree = KMeansTree.fit(sample, sample_leaf_rows, seed=seed)
        self._tree = sc.broadcast(tuple(self.tree))

        schema = f"{vectors.schema.toDDL()}, leaf int"
        self.rows = materialize(
            vectors.mapInArrow(partial(_assign_leaves, self._tree), schema)
        )
        leaf_counts = self.rows.groupBy("leaf").count().toArrow()
        rows_per_node = np.bincount(
            leaf_counts["leaf"], leaf_counts["count"], len(self.tree.centroids)
        )
        self._leaf_rows = sc.broadcast(rows_per_node.astype(np.int64))

    def search(self, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the same columns
        as the embeddings, and a query never matches its own id. The score is the exact inner
        product in double precision, with ties broken by the smaller id. A query returns fewer than
        ``k`` rows only if the index has no more.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        valid_queries = self._distinct(queries)
        visits = self._calibrate(
            _sample_vectors(valid_queries, CALIBRATION_QUERIES, seed=1), k, recall
        )
        route = partial(_route_queries, self._tree, self._leaf_rows, visits, k + 1)
        repartitioned = valid_queries.repartition(
            task_count(valid_queries.sparkSession), "vec_id"
        )
        probes = materialize(repartitioned.mapInArrow(route, _PROBES))

        # Salt hot shards: replicate their rows and distribute their queries across the replicas.
        n_copies = F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("n_copies")
        replica_counts = materialize(probes.groupBy("query_shard").agg(n_copies))
        salt = F.pmod(F.hash("query_id"), "n_copies").alias("query_copy")
        probes = skew_aware_join(probes, replica_counts, "query_shard").select(
            *probes.columns, salt
        )
        add_shards = partial(_assign_shards, self._leaf_rows)
        rows = (
            self.rows.mapInArrow(add_shards, f"{self.rows.schema.toDDL()}, shard int")
            .join(replica_counts.withColumnRenamed("query_shard", "shard"), "shard")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)))
        )
        tiles = probes.groupBy("query_shard", "query_copy").cogroup(
            rows.groupBy("shard", "copy")
        )
        nearest = _top_k_per_query(
            tiles.applyInArrow(partial(_search_tile, k), _FOUND), k
        )
        return nearest.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _distinct(self, embeddings: DataFrame) -> DataFrame:
        vectors = validate_embeddings(embeddings, self._dimensions).dropna()
        return materialize(
            vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )

    def _calibrate(self, sample: pa.Table, k: int, recall: float) -> int:
        """Return the number of leaves the sampled queries must probe to reach ``recall``."""
        queries = sample.rename_columns(["query_id", "query"])
        exact = _top_k_per_query(
            self.rows.mapInArrow(partial(_search_brute_force, queries, k), _FOUND), k
        ).toArrow()
        query_ids = exact["query_id"].to_numpy()
        leaf_ids = exact["leaf"].to_numpy()
        probe_ranks = np.zeros(len(exact))
        for query_id, query in zip(
            queries["query_id"].to_numpy(), to_matrix(queries["query"])
        ):
            rank_by_leaf = {
                node: rank
                for rank, node in enumerate(self.tree.best_bins(query), start=1)
            }
            probe_ranks[query_ids == query_id] = [
                rank_by_leaf[node] for node in leaf_ids[query_ids == query_id]
            ]
        visits = 1
        while np.count_nonzero(probe_ranks <= visits) < recall * len(exact):
            visits = math.ceil(visits * WIDENING)
        return visits


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` vectors by hashing their ids."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2.0**53
    sample = vectors.filter(uniform_hash < max_rows / max(vectors.count(), 1)).toArrow()
    return sample.sort_by("vec_id").slice(0, max_rows)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_rows_per(candidates, ["query_id"], k, [F.desc("score"), "vec_id"])


def _assign_leaves(tree: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        leaves = KMeansTree(*tree.value).leaves_of(to_matrix(batch["vector"]))
        yield batch.append_column("leaf", pa.array(leaves))


def _compute_shard_ranges(leaf_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Small leaves share one; large ones split."""
    return (np.cumsum(leaf_rows) - leaf_rows) // SHARD_ROWS, -(-leaf_rows // SHARD_ROWS)


def _assign_shards(leaf_rows: Broadcast, batches: Batches) -> Batches:
    first_shard, n_shards = _compute_shard_ranges(leaf_rows.value)
    for batch in batches:
        leaf_ids = batch["leaf"].to_numpy()
        id_hashes = mix64(batch["vec_id"].to_numpy().view(np.uint64))
        shard_ids = (
            first_shard[leaf_ids] + (id_hashes >> 1).view(np.int64) % n_shards[leaf_ids]
        )
        yield batch.append_column("shard", pa.array(shard_ids, pa.int32()))


def _route_queries(
    tree: Broadcast,
    leaf_rows: Broadcast,
    visits: int,
    least_rows: int,
    batches: Batches,
) -> Batches:
    """Yield one row per query and shard, listing the leaves to probe in that shard."""
    leaf_sizes = leaf_rows.value
    first_shard, n_shards = _compute_shard_ranges(leaf_sizes)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaf_iter = KMeansTree(*tree.value).best_bins(query)
        leaves = list(islice(leaf_iter, visits))
        while (
            leaf_sizes[leaves].sum() < least_rows
            and (next_leaf := next(leaf_iter, None)) is not None
        ):
            leaves.append(next_leaf)
        return np.array(leaves, np.int32)

    for batch in batches:
        for query_id, query in zip(batch["vec_id"], to_matrix(batch["vector"])):
            leaves = select_leaves(query)
            leaf_ids = np.repeat(leaves, n_shards[leaves])
            shard_ids = (
                first_shard[leaf_ids] + positions_within_runs(n_shards[leaves])
            ).astype(np.int32)
            unique_shards, n_leaves = np.unique(shard_ids, return_counts=True)
            offsets = np.append(0, np.cumsum(n_leaves)).astype(np.int32)
            columns = {
                "query_shard": unique_shards,
                "query_id": pa.repeat(query_id, len(unique_shards)),
                "query": from_matrix(np.tile(query, (len(unique_shards), 1))),
                "leaves": pa.ListArray.from_arrays(
                    offsets, leaf_ids[np.argsort(shard_ids)]
                ),
            }
            yield pa.record_batch(columns)


def _search_brute_force(queries: pa.Table, k: int, batches: Batches) -> Batches:
    for batch in batches:
        yield from _search_tile(k, queries, pa.table(batch)).to_batches()


def _search_tile(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return each query's top ``k`` rows, restricted to its ``leaves`` if that column exists."""
    vectors = to_matrix(rows["vector"])
    ids = rows["vec_id"].to_numpy()
    leaf_ids = rows["leaf"].to_numpy()
    results = [(ids[:0], ids[:0], leaf_ids[:0], np.empty(0))]
    for batch in queries.to_batches(QUERIES_AT_ONCE) if len(rows) else []:
        query_ids = batch["query_id"].to_numpy()
        is_candidate = query_ids[:, None] != ids
        if "leaves" in batch.column_names:
            probe_query_idx, probed_leaves = flatten_lists(batch["leaves"])
            unique_leaves, leaf_idx = np.unique(
                np.append(leaf_ids, probed_leaves), return_inverse=True
            )
            is_probed = np.zeros((len(batch), len(unique_leaves)), bool)
            is_probed[probe_query_idx, leaf_idx[len(leaf_ids) :]] = True
            is_candidate &= is_probed[:, leaf_idx[: len(leaf_ids)]]
        if is_candidate.any():
            query_idx, row_idx, scores = _top_k_inner_products(
                to_matrix(batch["query"]), vectors, ids, is_candidate, k
            )
            results.append(
                (query_ids[query_idx], ids[row_idx], leaf_ids[row_idx], scores)
            )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "leaf", "score"])


def _top_k_inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    is_candidate: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top ``k`` candidates.

    Matrix multiplication may round identical rows differently, so it is only used to prefilter,
    with a generous tolerance. The remaining candidates are rescored one dimension at a time, which
    gives the same sum in every tile.
    """
    approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
    kth_best = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, row_idx = np.nonzero(
        is_candidate & (approx_scores >= (kth_best - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_terms, row_terms in zip(queries.T, vectors.T):
        scores += query_terms[query_idx] * row_terms[row_idx]
    top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
        positions_within_runs(np.bincount(query_idx)) < k
    ]
    return query_idx[top_k], row_idx[top_k], scores[top_k]
