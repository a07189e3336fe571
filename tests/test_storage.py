"""Tests for published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from reelwise.sources import files, published, scratch
from reelwise.sources.published import Table
from reelwise.sources.tables import small_table
from tests.comparison import collect_sorted_rows
from tests.faults import Stop, stop_before_commit

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: small_table(spark, values, SCHEMA).coalesce(1)


def local_files(df) -> list[Path]:
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_reading_table_without_versions_requires_schema(spark, output):
    assert Table(spark, output, schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_replace_preserves_previous_versions_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = Table(spark, str(tmp_path))
    first_version_df = table.replace(rows((1, "a")), {"author": "first"})
    assert collect_sorted_rows(table.replace(rows((2, "b")))) == [(2, "b")]
    assert (
        collect_sorted_rows(first_version_df)
        == collect_sorted_rows(table.read(version=1))
        == [(1, "a")]
    )
    assert (table.notes(1), table.notes()) == ({"author": "first"}, {})
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_writes_are_not_visible(spark, output, rows):
    table = Table(spark, output, key=["key"])
    table.merge(rows((1, "a")))
    with stop_before_commit("output"), pytest.raises(Stop):
        table.merge(rows((1, "lost"), (2, "lost")), batch=7)
    assert collect_sorted_rows(table.read()) == [(1, "a")] and not table.has_batch(7)
    table.merge(rows((2, "b")), batch=7)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_merge_is_idempotent_per_batch_id_and_skips_empty_input(spark, output, rows):
    table = Table(spark, output)
    for batch_id in (0, 1, 0, 1):
        table.merge(rows((1, "a")), batch_id)
    table.merge(rows())
    assert (collect_sorted_rows(table.read()), table.version()) == ([(1, "a")] * 2, 2)


def test_merge_skips_stale_batch_ids(spark, output, rows):
    table = Table(spark, output)
    for batch_id in (0, 5000, None, 0, 17):
        table.merge(rows((1, f"batch {batch_id}")), batch_id)
    assert [value for _, value in collect_sorted_rows(table.read())] == [
        "batch 0",
        "batch 5000",
        "batch None",
    ]


def test_key_lookup_prunes_buckets(spark, output, rows, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTS", 2)
    table = Table(spark, output, ["key"], bucketed=True)
    n_files = len(
        local_files(table.replace(rows(*((key, "old") for key in range(3000)))))
    )
    assert n_files == 8 and len(local_files(table.find(rows((7, ""))))) == 1
    for key in (7, 8, -1):
        table.merge(rows((key, "new")))
    matched_df = table.find(rows((7, ""), (9, ""), (-2, "")))
    assert (
        collect_sorted_rows(matched_df) == [(7, "new"), (9, "old")]
        and len(local_files(matched_df)) < n_files
    )
    assert collect_sorted_rows(table.find(rows((7, "")), version=1)) == [(7, "old")]
    assert table.find(rows()).isEmpty() and table.read().count() == 3001


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_preserves_rows_without_rewriting_large_base_files(
    spark, output, rows, monkeypatch, key
):
    monkeypatch.setattr(published, "MAX_PARTS", 3)
    table = Table(spark, output, key)
    written_rows = [(i, f"base {i * 7919}") for i in range(3000)]
    base_files = local_files(table.replace(rows(*written_rows)))
    for step in range(7):
        updates = [(step % 3, f"step {step}"), (-step - 1, "new")]
        table.merge(rows(*updates))
        written_rows += updates
    latest_df = Table(spark, output).read()
    assert collect_sorted_rows(latest_df) == sorted(
        dict(written_rows).items() if key else written_rows
    )
    assert collect_sorted_rows(table.changes(table.version())) == sorted(updates)
    assert len(local_files(latest_df)) <= 3 and set(base_files) < set(
        local_files(latest_df)
    )


def test_find_returns_latest_rows_from_other_writers(spark, output, rows):
    table = Table(spark, output, ["key"], SCHEMA)
    lookup_keys = rows((1, ""), (1, ""), (2, ""), (9, ""))
    assert table.find(lookup_keys).isEmpty()
    for updates in ([(1, "a"), (2, "a"), (3, "a")], [(1, "b")], [(1, "c"), (3, "c")]):
        Table(spark, output, ["key"]).merge(rows(*updates))
    assert collect_sorted_rows(table.find(lookup_keys)) == [(1, "c"), (2, "a")]


def test_merge_rejects_schema_mismatch(spark, output, rows):
    table = Table(spark, output)
    table.merge(rows((1, "a")))
    with pytest.raises(ValueError):
        table.merge(rows((2, "b")).drop("value"))


def test_create_json_does_not_overwrite_existing_file(spark, output):
    files.create_json(spark, f"{output}/record.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, f"{output}/record.json", {"writer": 2})
    assert files.read_json(spark, f"{output}/record.json") == {"writer": 1}


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    outer_df = scratch.materialize(rows((1, "a")))
    with scratch.scratch_scope(spark):
        (inner_file,) = local_files(scratch.materialize(outer_df))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_file.exists()
    assert collect_sorted_rows(outer_df) == [(1, "a")]


def test_materialized_context_deletes_temp_files_and_keeps_derived_data(spark, rows):
    with scratch.materialized(rows((1, "a"))) as temp_df:
        derived_df = scratch.materialize(temp_df)
    assert not any(path.exists() for path in local_files(temp_df))
    assert collect_sorted_rows(derived_df) == [(1, "a")]


def test_loop_state_deletes_previous_state_on_advance(spark, rows):
    state = scratch.LoopState(spark)
    initial_df = state.advance(rows((1, "a")))
    assert collect_sorted_rows(state.advance(initial_df)) == [(1, "a")]
    assert not any(path.exists() for path in local_files(initial_df))


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
