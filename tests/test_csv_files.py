"""Test that CSV files parse identically from disk and from a table, regardless of input splits."""

import gzip

import pytest
from pyspark.sql import functions as F
from reelwise.plans.preparation import IngestTables, ingest_lines
from reelwise.sources import csv_files
from tests import tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.faults import Stop, stop_before_commit

# Large synthetic CSV with blank and invalid lines at known positions.
LARGE_CSV_BODY = "﻿userId,rating,movieId\r\n" + "".join(
    "\r\n" if line_no % 97 == 0 else f"{line_no},{line_no % 7},5\r\n"
    for line_no in range(2, 5000)
)


def lines_from_table(spark, bodies: dict[str, str]):
    rows = [(name, tables.FEED_START, body) for name, body in bodies.items()]
    return csv_files.split_bodies_into_lines(
        tables.make_input_df(spark, "rating_files", rows)
    )


def test_files_split_across_partitions_match_table_input(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "4001")
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 300)
    bodies = {
        f"{n}.csv": body
        for n, body in enumerate([LARGE_CSV_BODY, *tables.CSV_BODIES.values()])
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(LARGE_CSV_BODY.encode()))

    file_lines_df = csv_files.read_file_lines(spark, str(tmp_path))
    file_lines_df = file_lines_df.withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    table_lines_df = lines_from_table(spark, bodies | {"packed.csv.gz": LARGE_CSV_BODY})
    for transform in (csv_files.parse_ratings, csv_files.infer_columns):
        assert_same_rows(transform(file_lines_df), transform(table_lines_df))
    valid_df = csv_files.parse_ratings(file_lines_df).filter(
        "file_name = '0.csv' AND status = 'ok'"
    )
    expected = [(n, n) for n in range(2, 5000) if n % 97 and 1 <= n % 7 <= 5]
    assert collect_sorted_rows(valid_df.select("line_no", "user_id")) == expected


def test_ingest_resumes_after_failure_and_appends_only_new_files(spark, output):
    initial_files = {"a.csv": f"{tables.HEADER}\n1,4,7\n1,4,7\n1,nine,7\n"}
    with stop_before_commit("quarantine"), pytest.raises(Stop):
        ingest_lines(lines_from_table(spark, initial_files), output)
    for _ in range(2):
        assert ingest_lines(lines_from_table(spark, initial_files), output).count() == 3
    ingest_tables = IngestTables(spark, output)
    assert collect_sorted_rows(ingest_tables.quarantine.read()) == [
        ("a.csv", 4, "bad_rating", "1,nine,7")
    ]
    assert ingest_tables.ratings.version() == 1

    all_files = initial_files | {"b.csv": initial_files["a.csv"]}
    assert ingest_lines(lines_from_table(spark, all_files), output).count() == 6


def test_ingest_rejects_previously_loaded_file_with_changed_content(spark, output):
    body = f"{tables.HEADER}\n1,4,7\n"
    ingested_rows = collect_sorted_rows(
        ingest_lines(lines_from_table(spark, {"a.csv": body}), output)
    )
    with pytest.raises(ValueError, match="a.csv"):
        ingest_lines(
            lines_from_table(spark, {"a.csv": f"{body}2,5,7\n3,six,7\n"}), output
        )
    assert collect_sorted_rows(IngestTables(spark, output).all_lines()) == ingested_rows
