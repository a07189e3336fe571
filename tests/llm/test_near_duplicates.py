"""Test near-duplicate clustering against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from reelwise.llm import embedding_dedup, jaccard_join, links, queries
from reelwise.llm.embedding_dedup import SignHashing, find_cosine_components
from reelwise.llm.jaccard_join import Banding, find_jaccard_clusters
from tests.comparison import assert_same_rows
from tests.llm import corpus


def reference_clusters(adjacency: np.ndarray) -> list[tuple]:
    """Return (zero-based id, degree, cluster id, kept flag) per node of an adjacency matrix."""
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return [
        (n, row.sum() - 1, labels[n], labels[n] == n) for n, row in enumerate(adjacency)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the searches' tile assignments as one pandas DataFrame per pass."""
    captured = []

    def capture_tiles(entries, group_cols, *args):
        tiled_df = links.in_tiles(entries, group_cols, *args)
        captured.append(
            tiled_df.select("node", "clique", "block", "left", "right").toPandas()
        )
        return tiled_df

    for module in (jaccard_join, embedding_dedup):
        monkeypatch.setattr(module, "in_tiles", capture_tiles)
    return captured


def test_selects_strictest_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999)
    assert (
        banding.chance(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).chance(0.8)
    )
    assert (
        banding.chance(0.3) < 0.05 and Banding.for_recall(0.8, 0.9).rows > banding.rows
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.9999)


def test_text_query_matches_reference_sql(spark, medium_dir):
    clusters = queries.near_duplicate_texts(spark, medium_dir)
    corpus.assert_matches_sql(clusters, queries.NEAR_DUPLICATE_TEXTS_SQL, medium_dir)


def test_finds_all_edges_in_large_text_clusters_and_chains(
    spark, monkeypatch, salted_joins
):
    monkeypatch.setattr(links, "MAX_BLOCK_NODES", 40)
    monkeypatch.setattr(jaccard_join, "COLUMNS_AT_ONCE", 50)
    rng = random.Random(1)
    original = corpus.generate_text(150, 1)
    prefix = corpus.generate_text(70, 2)
    chain = [corpus.generate_text(100, 3)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [*[original] * 150, *chain, *chain[:5], original.upper()]
    texts += [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(200)]
    texts += [
        f"{prefix} {corpus.generate_text(rng.randint(1, 60), seed)}"
        for seed in range(9, 99)
    ]
    rng.shuffle(texts)

    sets = [set(zip(*(text.lower().split()[i:] for i in range(5)))) for text in texts]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in sets] for a in sets]
    )
    assert_same_rows(
        find_jaccard_clusters(corpus.documents(spark, texts)),
        reference_clusters(adjacency),
    )


@pytest.mark.parametrize(
    "count_links, n_words, n_edits", [(True, 110, 1), (False, 190, 2)]
)
def test_dense_text_cluster_forms_one_clique_and_keeps_peripheral_edges(
    spark, tiles, count_links, n_words, n_edits
):
    rng = random.Random(2)
    original = corpus.generate_text(n_words, 1)
    texts = [apply_random_edits(original, n_edits, rng) for _ in range(1200)]
    texts += [
        *texts[:40],
        *(apply_random_edits(original, rng.randint(2, 4), rng) for _ in range(60)),
    ]

    sets = [set(zip(*(text.split()[i:] for i in range(5)))) for text in texts]
    shingle_ids = {shingle: i for i, shingle in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(shingle_ids)), np.float32)
    for row, shingles in zip(incidence, sets):
        row[[shingle_ids[shingle] for shingle in shingles]] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    adjacency = 5 * overlaps >= 4 * (np.add.outer(sizes, sizes) - overlaps)

    docs = corpus.documents(spark, texts)
    expected = [
        row if count_links else (row[0], *row[2:])
        for row in reference_clusters(adjacency)
    ]
    assert_same_rows(
        find_jaccard_clusters(docs, recall=1 - 1e-8, count_links=count_links), expected
    )
    assert (tiles[0].query("node < 1200")["clique"] == 0).all()


def test_tiling_skips_comparisons_within_a_clique(spark):
    entries = spark.range(20_000).selectExpr(
        "id AS node", "id % 2 AS bucket", "if(id IN (3, 5, 7), NULL, id % 2) AS clique"
    )
    rows = links.in_tiles(entries, ["bucket"]).toPandas()
    clique_rows = rows.dropna()
    non_clique_rows = rows[rows["clique"].isna()]
    assert sorted(clique_rows["node"]) == [1, *range(9, 20_000, 2)]
    assert (clique_rows["left"] < clique_rows["block"]).all()
    pairs = clique_rows.merge(non_clique_rows, on=["bucket", "left", "right"])
    assert (
        len(pairs)
        == len(pairs.drop_duplicates(["node_x", "node_y"]))
        == 3 * len(clique_rows)
    )


def test_threshold_is_inclusive_and_short_texts_require_identical_tokens(spark):
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        "x y",
        "X\ty ",
        "x y z",
    ]
    clusters = find_jaccard_clusters(corpus.documents(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters, enumerate([0, 0, 2, 3, 3, 5]))


def test_handles_edge_case_documents_and_empty_input(spark):
    singletons = [
        (key, 0, key, True) for key, _ in corpus.EDGE_CASE_TEXTS if key not in (5, 6)
    ]
    expected = [*singletons, (5, 1, 5, True), (6, 1, 5, False)]
    assert_same_rows(
        find_jaccard_clusters(corpus.make_edge_case_documents(spark)), expected
    )
    assert find_jaccard_clusters(corpus.documents(spark, [])).isEmpty()


def test_hyperplanes_and_hash_tables_grow_with_row_count():
    small, large = (SignHashing.for_recall(0.9, 0.99, n_rows) for n_rows in (0, 10**7))
    assert small.planes < large.planes and small.tables < large.tables


def test_finds_all_edges_in_large_vector_clusters_and_chains(
    spark, monkeypatch, salted_joins
):
    monkeypatch.setattr(links, "MAX_BLOCK_NODES", 60)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(0, 0.3, (200, 16))
    angles = np.arange(12) * 0.4
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    parts = [
        cluster,
        np.tile(cluster[0], (100, 1)),
        7 * arc,
        arc[:3],
        rng.normal(size=(300, 16)),
    ]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32).astype(np.float64)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = corpus.make_embeddings(spark, enumerate(vectors.tolist()))
    result = find_cosine_components(embeddings, recall=1 - 1e-8)
    assert_same_rows(result, reference_clusters(unit_vectors @ unit_vectors.T >= 0.9))


def test_dense_vector_cluster_forms_one_clique_and_keeps_peripheral_edges(spark, tiles):
    rng = np.random.default_rng(2)
    noise_scales = np.append(np.full(1500, 0.03), rng.uniform(0.1, 0.6, 200))[:, None]
    cluster = rng.normal(size=16) + noise_scales * rng.normal(
        size=(len(noise_scales), 16)
    )
    vectors = np.vstack([cluster, cluster[:40], rng.normal(size=(300, 16))])

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = corpus.make_embeddings(spark, enumerate(vectors.tolist()), "double")
    result = find_cosine_components(embeddings, recall=1 - 1e-8, tables_per_pass=100)
    assert_same_rows(result, reference_clusters(unit_vectors @ unit_vectors.T >= 0.9))
    assert (tiles[0].query("node < 1500")["clique"] == 0).all()


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1], [1, 1, 1]] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1, 1]),
        (22, [1, 1]),
        (None, [1, 1]),
    ]
    result = find_cosine_components(
        corpus.make_embeddings(spark, [*enumerate(invalid), *valid], "double")
    )
    singletons = [(key, 0, key, True) for key in range(len(invalid))]
    assert_same_rows(
        result, singletons + [(key, 2, 20, key == 20) for key in (20, 21, 22)]
    )
    assert find_cosine_components(corpus.make_embeddings(spark, [])).isEmpty()


def test_embedding_query_keeps_distinct_vectors(spark, sample_dir):
    vectors = np.stack(
        corpus.read(sample_dir, "embeddings").sort_values("vec_id")["embedding"]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result = queries.near_duplicate_embeddings(spark, sample_dir)
    assert_same_rows(result, reference_clusters(unit_vectors @ unit_vectors.T >= 0.9))
