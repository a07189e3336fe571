"""Test the accuracy of the toxicity and quality classifiers on held-out documents."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.labelled import select_binary_labels
from reelwise.llm.quality import co_train, score_quality
from reelwise.llm.quality_views import build_quality_views
from reelwise.llm.toxicity import fit_toxicity
from reelwise.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm import corpus

# Synthetic insults mapped to their misspellings.
INSULTS = {"zorkwit": "zorkwitt", "blarghead": "Blarrghead!", "snivtoad": "snivt0ad"}
EDGE_CASE_IDS = sorted(doc_id for doc_id, _ in corpus.EDGE_CASE_TEXTS)
EDGE_CASE_LABELS = [
    (1, 0),
    (4, 0),
    (5, 1),
    (5, 1),
    (6, None),
    (3, 7),
    (None, 1),
    (2**63 - 1, 0),
    (99, 1),
]


def read_documents_and_labels(spark, data_dir: str) -> list:
    return [
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    ]


def insert_words(text: str, extra_words: list[str], rng: random.Random) -> str:
    words = [*text.split(), *rng.choices(extra_words, k=3)]
    return " ".join(rng.sample(words, len(words)))


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert sorted(scores["doc_id"]) == sorted(
        corpus.read(large_dir, "documents")["doc_id"]
    )
    buckets = scores["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4)
    assert (scores["held_out"] == (buckets == 2)).all() and scores["score"].between(
        0, 1
    ).all()
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores[scores["held_out"]].merge(corpus.read(large_dir, "labels"))
    true_pos = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_pos > 0.9 * held_out["toxic"].sum()
        and true_pos > 0.9 * held_out["predicted"].sum()
    )


def test_toxicity_generalizes_to_misspellings_regardless_of_partitioning(spark):
    rng = random.Random(1)
    clean = [corpus.generate_text(80, seed) for seed in range(260)]
    texts = [insert_words(text, list(INSULTS), rng) for text in clean[:40]] + clean[
        40:200
    ]
    docs = corpus.documents(spark, texts)
    labels = corpus.make_labels(spark, "toxic", [(i, int(i < 40)) for i in range(200)])
    misspelt = [
        insert_words(text, list(INSULTS.values()), rng) for text in clean[200:230]
    ]
    test_docs = corpus.documents(spark, misspelt + clean[230:])

    scores = fit_toxicity(docs, labels, max_training_docs=150).score(test_docs)
    assert [score >= 0.3 for _, score in collect_sorted_rows(scores)] == [True] * 30 + [
        False
    ] * 30
    refit_model = fit_toxicity(
        docs.repartition(3), labels.repartition(2), max_training_docs=150
    )
    assert_same_rows(refit_model.score(test_docs), scores)


def test_toxicity_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    model = fit_toxicity(docs, corpus.make_labels(spark, "toxic", EDGE_CASE_LABELS))
    rows = collect_sorted_rows(model.score(docs))
    scores = dict(rows)
    assert [key for key, _ in rows] == EDGE_CASE_IDS and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[1] == scores[2] == scores[3] and scores[5] == scores[6] > scores[4]
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("known, expected", [([], 0.5), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_classifiers_handle_empty_or_single_class_labels(spark, known, expected):
    docs = corpus.documents(spark, ["a b", "c d"])
    labels = corpus.make_labels(spark, "mark", known)
    toxicity = fit_toxicity(docs, labels, "mark").score(docs)
    for scores in (toxicity, score_quality(docs, labels, "mark")):
        assert [row.score for row in scores.collect()] == pytest.approx(
            [expected] * 2, abs=0.15
        )


def test_rejects_low_quality_documents_and_keeps_clean_ones(spark, medium_dir):
    docs, labels = read_documents_and_labels(spark, medium_dir)
    scores = score_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    keep_rate = held_out.groupby("quality")["kept"].mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.02
    assert queries.document_quality(spark, medium_dir).count() == docs.count()


def test_co_training_reduces_error_with_few_labels(spark, medium_dir):
    docs, labels = read_documents_and_labels(spark, medium_dir)
    views = materialize(build_quality_views(docs))
    train = select_binary_labels(labels.where("doc_id < 150"), "quality")

    def mean_squared_error(model) -> float:
        held_out = model.score(views).join(labels.where("doc_id >= 150"), "doc_id")
        return held_out.agg(F.avg((F.col("score") - F.col("quality")) ** 2)).first()[0]

    baseline = co_train(views, train, rounds=0)
    co_trained = co_train(views, train, rounds=3, per_class=20)
    assert set(baseline.n_pseudo_labels.values()) == {0}
    assert all(3 * 20 < n <= 3 * 2 * 20 for n in co_trained.n_pseudo_labels.values())
    assert mean_squared_error(co_trained) < mean_squared_error(baseline)


def test_quality_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    labels = corpus.make_labels(spark, "quality", EDGE_CASE_LABELS)
    rows = collect_sorted_rows(
        score_quality(docs, labels).select("doc_id", "score", "kept")
    )
    assert [key for key, *_ in rows] == EDGE_CASE_IDS
    assert [row for row in rows if not 0 < row[1] < 1] == [
        (key, 0, False) for key in (1, 2, 3)
    ]
    assert score_quality(docs.select("doc_id", "text").limit(0), labels).isEmpty()
