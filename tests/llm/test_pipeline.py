"""Test that each pipeline stage is applied to the full output of the previous stage."""

from hashlib import sha256

import pandas as pd
import pytest

import corpus_pipeline
from reelwise.llm.stages import drop_near_duplicates, mix_to_weights, run_stages
from reelwise.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.test_secret_scan import plain_findings
from tests.llm.test_tokens import assert_contiguous_packing, library
from tests.test_physical_plans import get_executed_plan


def capture_stage_inputs_and_result(spark, data_dir: str) -> list[pd.DataFrame]:
    """Run the pipeline and return each stage's input, followed by the final output."""
    stage_inputs = []

    def with_input_capture(stage):
        def run(session, docs, input_dir):
            stage_inputs.append(docs.toPandas())
            return stage(session, docs, input_dir)

        return run

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    result = run_stages(spark, data_dir, stages).toPandas()
    return [*stage_inputs, result]


def test_each_stage_produces_expected_output(spark, medium_dir):
    *stage_inputs, packed = capture_stage_inputs_and_result(spark, medium_dir)
    raw, clean, deduped, masked, mixed = stage_inputs
    assert all(df.dtypes.equals(raw.dtypes) for df in stage_inputs)

    labels = corpus.read(medium_dir, "labels")
    keep_rate = labels["doc_id"].isin(clean["doc_id"]).groupby(labels["quality"]).mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.02
    assert (
        deduped["text"].is_unique
        and 0.8 * len(clean) < len(deduped) < clean["text"].nunique()
    )

    joined = deduped.merge(masked, on="doc_id", validate="1:1")
    had_secret = joined["text_x"].map(plain_findings).astype(bool)
    assert len(joined) == len(deduped) and had_secret.any()
    assert (had_secret == (joined["text_x"] != joined["text_y"])).all()
    assert not any(map(plain_findings, masked["text"]))
    assert (masked["n_chars"] == masked["text"].str.len()).all()

    repeat_counts = (
        mixed["doc_id"].value_counts().reindex(masked["doc_id"], fill_value=0)
    )
    n_words = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert (repeat_counts.min(), repeat_counts.max()) == (0, 3)
    assert n_words.iloc[0::3].mean() / n_words.iloc[2::3].mean() == pytest.approx(
        5, rel=0.1
    )

    n_tokens = mixed["text"].map(library()).str.len() + 1
    assert (
        packed.groupby("doc_id")["length"]
        .sum()
        .equals(n_tokens.groupby(mixed["doc_id"]).sum())
    )
    assert_contiguous_packing(packed, 1024)


@pytest.mark.parametrize("n_rows", [0, len(corpus.EDGE_CASE_ROWS)])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, stage, n_rows
):
    corpus.make_labels(spark, "quality", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = corpus.make_edge_case_documents(spark).limit(n_rows)
    result = stage(spark, docs, str(tmp_path))
    expected = {
        "quality": [4, 5, 5, 6],
        "near_duplicates": [1, 2, 3, 4, 5],
        "secrets": [1, 2, 3, 4, 5, 5, 6],
        # Small sources repeat for three epochs; the long text alone fills the remaining budget.
        "mixing": [-(2**63), -(2**63), 4, 4, 4, 5, 5, 5],
    }
    expected_ids = [-(2**63), *expected[name], 2**63 - 1] if n_rows else []
    assert result.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in result.collect()) == expected_ids


def test_stages_keep_the_evaluated_row_when_ids_collide(spark):
    compared, other = sorted(
        ["a b", "c d"], key=lambda text: sha256(text.encode()).digest()
    )
    rows = [(1, other, "a"), (1, None, "a"), (1, compared, "a"), (2, other, "a")]
    docs = small_table(spark, rows, "doc_id bigint, text string, source string")
    assert_same_rows(drop_near_duplicates(spark, docs, ""), rows[2:])

    rows = [(1, "short", "b"), (1, "the longest text", "a"), (1, None, None)]
    docs = small_table(spark, rows, docs.schema.toDDL())
    assert_same_rows(mix_to_weights(spark, docs, ""), rows[1:2])


@pytest.mark.parametrize("n_rows, expected", [(0, []), (3, []), (4, [4])])
def test_pipeline_runs_when_few_or_no_documents_remain(
    spark, tmp_path, n_rows, expected
):
    corpus.make_labels(spark, "quality", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus.make_edge_case_documents(spark).limit(n_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == expected


def test_deduplication_does_not_shuffle_documents(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = corpus.documents(
        spark, [corpus.generate_text(40, seed) for seed in (1, 2, 1, 3)]
    )
    deduped = drop_near_duplicates(spark, docs, "")
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped)
    assert sorted(row.doc_id for row in deduped.collect()) == [0, 1, 3]
