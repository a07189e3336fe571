"""Test that source mixing meets its targets exactly and stays proportional across the schedule."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelwise.llm import mixing, queries
from reelwise.llm.mixing import allocate_capped_budget, mix_sources
from tests.comparison import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize(
    "sizes, weights, budget, expected",
    [
        ([50, 50], [3, 1], 100, [75, 25]),
        ([1, 12, 87], [5, 2, 3], 100, [3, 36, 61]),
        ([0, 10, 10], [5, 0, 1], 20, [0, 0, 20]),
        ([1, 2], [1, 1], 100, [3, 6]),
        ([], [], 0, []),
    ],
)
def test_redistributes_unused_budget_from_capped_sources(
    sizes, weights, budget, expected
):
    targets = allocate_capped_budget(
        np.array(sizes), np.array(weights, float), budget, max_epochs=3
    )
    assert list(targets) == pytest.approx(expected)


def test_sources_meet_their_targets(spark, sample_dir):
    mix = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    docs = corpus.read(sample_dir, "documents").set_index("doc_id").sort_index()
    assert list(mix["size"]) == [len(text.encode().split()) for text in docs["text"]]
    sources = mix.groupby(["source", "source_size", "target"], as_index=False).sum()
    assert list(sources["size"]) == list(sources["source_size"])
    assert list(sources["taken"]) == list(sources["target"].round())
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    target_per_weight = sources["target"] / np.resize([5, 2, 1], len(sources))
    is_capped = sources["target"] == 3 * sources["size"]
    assert np.allclose(target_per_weight[~is_capped], target_per_weight.max())
    assert (mix["taken"] <= 3 * mix["size"]).all()


def test_schedule_interleaves_sources_proportionally(spark):
    docs = corpus.documents(
        spark, ["w " * (n % 40) for n in range(900)], sources="aaaabc"
    )
    weights = {"a": 2, "b": 3, "c": 1}
    mix = mix_sources(docs, weights, block_size=25)
    rows = mix.schedule.toPandas().sort_values(["slot", "offset"])
    assert (
        rows.groupby("slot")["length"].cumsum() - rows["length"] == rows["offset"]
    ).all()
    slots = rows.groupby(["slot", "source"], as_index=False)["length"].sum()
    assert slots["slot"].is_unique and (slots["length"] != 25).sum() <= len(weights)
    source_one_hot = pd.get_dummies(slots["source"]).astype(int)
    assert (source_one_hot - source_one_hot.mean()).cumsum().abs().max().max() < 4

    by_doc_epoch = rows.sort_values("start").groupby(["doc_id", "epoch"])
    assert (by_doc_epoch["length"].cumsum() - rows["length"]).eq(rows["start"]).all()
    epoch_0, epoch_1 = (
        rows.query(f"source == 'b' and epoch == {n}")["doc_id"] for n in (0, 1)
    )
    assert set(epoch_0) == set(epoch_1) and list(epoch_0.unique()) != list(
        epoch_1.unique()
    )
    rerun = mix_sources(docs.repartition(5), weights, block_size=25)
    assert_same_rows(rerun.schedule, mix.schedule)


def test_handles_edge_case_rows(spark):
    mix = mix_sources(
        corpus.make_edge_case_documents(spark), queries.SOURCE_WEIGHTS
    ).documents
    rows = {row.doc_id: row for row in mix.collect()}
    assert {key: row.size for key, row in rows.items()} == {
        key: len(text.encode().split()) for key, text in corpus.EDGE_CASE_TEXTS
    }
    assert [rows[key].taken for key in (1, 2, 3, 4, 5)] == [0, 0, 0, 3, 180]
    assert (rows[1].source, rows[1].source_size, rows[1].target) == (None, 60, 180)


def test_supports_custom_size_and_skips_unweighted_sources(spark):
    docs = corpus.documents(spark, ["abcd", "ef", None, "gh"], sources="ab")
    mix = mix_sources(
        docs, {"a": 1}, size=F.length("text"), budget_share=0.75
    ).documents
    assert_same_rows(mix.select("doc_id", "taken"), [(0, 6), (1, 0), (2, 0), (3, 0)])


@pytest.mark.parametrize("texts", [[], [""]])
def test_empty_input_produces_empty_schedule(spark, texts):
    mix = mix_sources(corpus.documents(spark, texts), {"a": 1})
    assert mix.schedule.isEmpty() and mix.documents.count() == len(texts)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(corpus.documents(spark, "xyz", sources="abc"), {})
