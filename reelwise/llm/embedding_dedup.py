"""Find near-duplicate embeddings by cosine similarity, using random hyperplane LSH.

Each hash table partitions the space with a few random hyperplanes (Charikar, 2002). The number of
planes grows with the row count to keep bucket sizes stable, and the number of tables is derived
from the target recall. Vectors in a bucket are compared exactly: against the centre for large
near-duplicate groups, and pairwise otherwise.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches, from_matrix, to_matrix
from reelwise.llm.cliques import FLOAT_TOLERANCE, find_cliques, with_cliques
from reelwise.llm.embeddings import validate_embeddings, infer_embedding_shape
from reelwise.llm.links import (
    REPORT,
    Tile,
    find_first_common_band,
    collapse_exact_duplicates,
    in_tiles,
    assign_clusters,
)
from reelwise.operators.frames import map_groups, union_all
from reelwise.sources.scratch import materialize, materialized, eager_shuffle_cleanup

THRESHOLD = 0.9
RECALL = 0.9999
BUCKET_ROWS = 256
MIN_PLANES = 4
TABLES_PER_PASS = 12

HashKeysFunction = Callable[[np.ndarray], np.ndarray]


class SignHashing(NamedTuple):
    """LSH parameters; two vectors are a candidate pair if they share a bucket in any table."""

    tables: int
    planes: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, n_rows: int) -> "SignHashing":
        """Choose the fewest tables that achieve ``recall`` with buckets of about `BUCKET_ROWS`."""
        if not (-1 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "threshold must lie between -1 and 1, and recall between 0 and 1"
            )
        planes = max(MIN_PLANES, math.ceil(math.log2(max(n_rows, 1) / BUCKET_ROWS)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** planes
        return cls(
            math.ceil(math.log(1 - recall) / math.log1p(-collision_prob)), planes
        )

    def draw(self, dimensions: int, seed: int) -> HashKeysFunction:
        """Sample the hyperplanes and return a function that hashes vectors to one key per table.

        The function expects the output of `_rescale_vectors`. It quantises values to integers, so
        floating-point error cannot give a vector different keys in different tasks.
        """
        rng = np.random.default_rng(seed)
        normals = np.rint(rng.normal(0, 2**10, (dimensions, math.prod(self))))

        def hash_keys(vectors: np.ndarray) -> np.ndarray:
            signs = np.rint(vectors * 2**20) @ normals > 0
            return signs.reshape(len(vectors), *self) @ (1 << np.arange(self.planes))

        return hash_keys


def find_cosine_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tables_per_pass: int = TABLES_PER_PASS,
    seed: int = 0,
) -> DataFrame:
    """Group embeddings into connected components by cosine similarity.

    Returns ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` per ``vec_id``.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives; a pair exactly at the threshold is found with probability ``recall``,
    and closer pairs with higher probability. Vectors that are null, zero, non-finite or not of the
    most common dimension are never linked. Rows with the same id count as one vector.

    Each vector is shuffled once per table, so ``tables_per_pass`` controls peak disk usage.
    """
    n_rows, dimensions = infer_embedding_shape(embeddings)
    lsh = SignHashing.for_recall(threshold, recall, n_rows)
    digest = F.array(*(F.xxhash64(F.lit(salt), "vector") for salt in range(2)))
    rows = validate_embeddings(embeddings, dimensions).select(
        F.col("vec_id").alias("id"),
        F.when(F.isnotnull("vector"), digest).alias("digest"),
        "vector",
    )

    hash_keys = lsh.draw(dimensions, seed)
    verify = partial(_verify_candidate_pairs, threshold, hash_keys)

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "keys", from_matrix(hash_keys(_rescale_vectors(batch["vector"])))
            )

    def search_tables(hashed: DataFrame, tables: range) -> DataFrame:
        per_table = hashed.withColumn("table", F.explode(F.lit(list(tables))))
        entries = per_table.withColumn("key", F.get("keys", "table")).drop("keys")
        tiles = in_tiles(entries, ["table", "key"]).groupBy(
            "table", "key", "left", "right"
        )
        return materialize(map_groups(tiles, verify, REPORT))

    with eager_shuffle_cleanup(embeddings.sparkSession):
        members, nodes = collapse_exact_duplicates(rows)
        with_keys = nodes.mapInArrow(
            add_keys, f"{nodes.schema.toDDL()}, keys array<bigint>"
        )
        with materialized(with_keys) as keyed:
            entries = keyed.select("*", F.posexplode("keys").alias("table", "key"))
            near_centre = partial(_is_near_centre, threshold)
            vectors = keyed.select("node", "digest", "vector")
            cliques = find_cliques(entries, ["table", "key"], vectors, near_centre)
            hashed = materialize(with_cliques(keyed.drop("digest"), cliques))
        tables = range(lsh.tables)
        passes = (
            tables[start : start + tables_per_pass]
            for start in tables[::tables_per_pass]
        )
        reports = union_all(
            search_tables(hashed, pass_tables) for pass_tables in passes
        )
        clusters = assign_clusters(members, nodes, reports.union(cliques))
    flagged = clusters.withColumn("kept", F.expr("id = class_id"))
    return flagged.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each row losslessly by a power of two so its squares do not overflow or underflow."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _is_near_centre(threshold: float, rows: pa.Table, n_founders: int) -> np.ndarray:
    """Flag rows within half the threshold angle of the median of the seed nodes' unit vectors."""
    vectors = _rescale_vectors(rows["vector"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre = np.median(unit_vectors[:n_founders], axis=0)
    min_cosine = math.cos(math.acos(threshold) / 2) + FLOAT_TOLERANCE
    return unit_vectors @ centre > min_cosine * np.linalg.norm(centre)


def _verify_candidate_pairs(
    threshold: float, hash_keys: HashKeysFunction, rows: pa.Table
) -> pa.Table:
    tile = Tile.of(rows)
    vectors = _rescale_vectors(tile.rows["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = vectors[tile.left] @ vectors[tile.right].T
    pairs = tile.pairs(
        dot_products / np.outer(norms[tile.left], norms[tile.right]) >= threshold
    )
    # Few vectors are linked, so rehashing them is cheaper than shuffling every vector's keys.
    linked_rows, pair_indices = np.unique(pairs, return_inverse=True)
    first_table = find_first_common_band(hash_keys(vectors[linked_rows]), pair_indices)
    return tile.report(pairs[:, first_table == rows["table"][0].as_py()])
