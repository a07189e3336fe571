"""Near-duplicate detection by Jaccard similarity of word n-gram sets, using MinHash LSH.

Only the band keys are shuffled for the full corpus. Buckets with more than one text are then
grouped by their smallest member (the leader), so a text is shuffled about once no matter how many
bands it collides in. Candidates are verified on their full n-gram sets: against the cluster centre
in large near-duplicate clusters, and pairwise otherwise.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import (
    Batches,
    from_matrix,
    flatten_lists,
    to_arrow_array,
)
from reelwise.llm.cliques import FLOAT_TOLERANCE, find_cliques, with_cliques
from reelwise.llm.links import (
    REPORT,
    Tile,
    find_first_common_band,
    collapse_exact_duplicates,
    in_tiles,
    assign_clusters,
)
from reelwise.llm.texts import (
    WORD_PATTERN,
    chunk_batches,
    split_and_hash_words,
    select_id_and_text,
    materialize_distinct_ids,
    iter_ngram_hashes,
    run_indices,
    positions_within_runs,
    mix64,
)
from reelwise.operators.frames import map_groups
from reelwise.operators.joins import skew_aware_join
from reelwise.sources.scratch import materialize, eager_shuffle_cleanup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 192
BLOCK_SHINGLES = 400_000
COLUMNS_AT_ONCE = 4096

_SKETCH = "id bigint, digest binary, n_shingles bigint, keys array<bigint>"


class Banding(NamedTuple):
    """LSH parameters: texts are candidates if all ``rows`` MinHashes match in any of ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` within ``max_hashes``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot find {recall} of the pairs at {threshold}"
        )

    def chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def find_jaccard_clusters(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per ``doc_id`` with ``n_links``, ``class_id`` (the smallest id in its connected
    component) and ``kept``.

    Documents are linked if the Jaccard similarity of their lower-case word n-gram sets is at least
    ``threshold``. Pairs below it are never linked; a pair exactly at it is found with probability
    ``recall``, and more similar pairs with higher probability. A text shorter than an n-gram counts
    as one n-gram, and a text without words is never linked. Rows are deduplicated by id, keeping
    the text with the smallest `text_digest`.

    If ``count_links`` is false, ``n_links`` is omitted and large clusters need fewer comparisons.
    """
    banding = Banding.for_recall(threshold, recall)
    digest = text_digest(F.col("text")).alias("digest")
    texts = select_id_and_text(docs).select(F.col("doc_id").alias("id"), digest, "text")

    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = texts.mapInArrow(
            partial(_compute_minhash_bands, shingle_words, banding), _SKETCH
        )
        members, nodes = collapse_exact_duplicates(sketches)
        candidates = materialize(_group_by_bucket_leader(nodes).join(nodes, "node"))
        candidate_ids = materialize_distinct_ids(candidates, "node")
        load = F.col("n_shingles") / BLOCK_SHINGLES
        candidate_texts = materialize(
            texts.withColumnRenamed("id", "node").join(candidate_ids, "node", "semi")
        )
        is_near_centre = partial(_is_near_centre, shingle_words, threshold, count_links)
        cliques = find_cliques(
            candidates, ["leader"], candidate_texts, is_near_centre, load
        )
        tiles = in_tiles(with_cliques(candidates, cliques), ["leader"], load)
        tiles_with_text = tiles.join(candidate_texts, ["node", "digest"])
        verify = partial(_verify_candidate_pairs, shingle_words, threshold)
        link_summaries = map_groups(
            tiles_with_text.groupBy("leader", "left", "right"), verify, REPORT
        )
        clusters = assign_clusters(members, nodes, link_summaries.union(cliques))
    clusters = clusters.withColumn("kept", F.expr("id = class_id")).withColumnRenamed(
        "id", "doc_id"
    )
    return clusters if count_links else clusters.drop("n_links")


def text_digest(text: Column) -> Column:
    """Return the exact-deduplication key: the SHA-256 of the text, or null if it has no words."""
    return F.when(text.rlike(WORD_PATTERN), F.unhex(F.sha2(text, 256)))


def _group_by_bucket_leader(nodes: DataFrame) -> DataFrame:
    """Collect the ``bands`` in which each ``node`` collides, grouped by the bucket's ``leader``."""
    band_keys = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    by_leader = skew_aware_join(band_keys, shared_buckets, "key").groupBy(
        "node", "leader"
    )
    return by_leader.agg(F.collect_list("band").alias("bands"))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    words = split_and_hash_words(texts)
    *_, hashes = iter_ngram_hashes(
        words.vocabulary[words.indexes], words.bounds, shingle_words
    )
    n_skipped = np.clip(words.lengths - 1, 0, shingle_words - 1)
    is_complete = positions_within_runs(words.lengths) >= np.repeat(
        n_skipped, words.lengths
    )
    return hashes[is_complete], words.lengths - n_skipped


def _compute_minhash_bands(
    shingle_words: int, banding: Banding, batches: Batches
) -> Batches:
    seeds = mix64(np.arange(math.prod(banding), dtype=np.uint64)).reshape(banding)
    for chunk in chunk_batches(batches):
        shingles, n_shingles = _hash_shingles(chunk["text"], shingle_words)
        starts = (np.cumsum(n_shingles) - n_shingles)[n_shingles > 0]
        # The hashes are already well mixed, so multiplying by an odd factor works as a permutation.
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        keys = np.zeros((len(chunk), banding.bands), np.uint64)
        for band, band_seeds in enumerate(seeds):
            key = np.full(len(starts), band_seeds[0])
            for factor in band_seeds.astype(np.uint32) | 1:
                np.multiply(values, factor, out=permuted)
                key = mix64(key + np.minimum.reduceat(permuted, starts))
            keys[n_shingles > 0, band] = key
        columns = {
            "id": chunk["id"],
            "digest": chunk["digest"],
            "n_shingles": n_shingles.astype(np.int64),
            "keys": from_matrix(keys.view(np.int64)),
        }
        yield pa.record_batch(columns)


def _build_shingle_sets(
    rows: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, row index) pairs in ascending order, as two arrays."""
    shingles, n_shingles = _hash_shingles(to_arrow_array(rows["text"]), shingle_words)
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    pair_keys = np.sort(shingle_ids * len(rows) + run_indices(n_shingles))
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(rows))


def _is_near_centre(
    shingle_words: int,
    threshold: float,
    count_links: bool,
    rows: pa.Table,
    n_founders: int,
) -> np.ndarray:
    """Return a mask of the rows close enough to the cluster centre to form a clique.

    The centre is the set of shingles found in most seed rows (the first ``n_founders`` rows).

    If links are not counted, nodes only need to be in the same cluster to be treated as a clique.
    A link to the most central seed row is then enough, which allows up to twice the radius.
    """
    shingle_ids, row_indices = _build_shingle_sets(rows, shingle_words)

    def compute_jaccard(shingle_mask: np.ndarray) -> np.ndarray:
        intersections = np.bincount(row_indices, shingle_mask[shingle_ids])
        return intersections / (
            np.bincount(row_indices) + shingle_mask.sum() - intersections
        )

    centre_similarity = compute_jaccard(
        np.bincount(shingle_ids, row_indices < n_founders) > n_founders / 2
    )
    if count_links:
        return centre_similarity > (1 + threshold) / 2 + FLOAT_TOLERANCE
    central_row = centre_similarity[:n_founders].argmax()
    return (
        compute_jaccard(np.bincount(shingle_ids, row_indices == central_row) > 0)
        >= threshold
    )


def _verify_candidate_pairs(
    shingle_words: int, threshold: float, rows: pa.Table
) -> pa.Table:
    tile = Tile.of(rows)
    n_texts = len(tile.rows)
    shingle_ids, row_indices = _build_shingle_sets(tile.rows, shingle_words)
    set_sizes = np.bincount(row_indices, minlength=n_texts)

    # Intersection sizes are dot products of binary rows, with one column per shingle that occurs
    # in at least two texts.
    is_shared = np.bincount(shingle_ids) > 1
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    row_indices = row_indices[is_shared[shingle_ids]]
    intersections = np.zeros((len(tile.left), len(tile.right)))
    for start in range(0, is_shared.sum(), COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(col_indices, [start, start + COLUMNS_AT_ONCE]))
        incidence = np.zeros((n_texts, col_indices[chunk][-1] - start + 1), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        intersections += incidence[tile.left] @ incidence[tile.right].T
    unions = np.add.outer(set_sizes[tile.left], set_sizes[tile.right]) - intersections
    pairs = tile.pairs(intersections / unions >= threshold)
    return tile.report(pairs[:, _is_first_shared_bucket(tile.rows, pairs)])


def _is_first_shared_bucket(rows: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to this group's leader."""
    keys = flatten_lists(rows["keys"])[1].reshape(len(rows), -1)
    is_leader_bucket = np.zeros(keys.shape, bool)
    is_leader_bucket[flatten_lists(rows["bands"])] = True
    first_band = find_first_common_band(keys, pairs)
    return (first_band >= 0) & is_leader_bucket[pairs[0], first_band]
