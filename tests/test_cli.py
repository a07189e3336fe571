"""Test the CLI end to end, from CSV input to printed tables."""

import pytest

from reelwise.cli import main
from reelwise.sources.published import Table
from reelwise.sources.tables import small_table
from tests import tables

FAST_TRAINING_ARGS = ["--factor-rank", "3", "--max-iter", "3"]


@pytest.fixture
def from_csv(spark, tmp_path) -> list[str]:
    """Return CLI options for a synthetic ratings CSV with CRLF line endings and a malformed row."""
    lines = [
        f"{abs(movie_id)},{rating},{user_id}"
        for user_id, movie_id, rating in tables.make_low_rank_ratings()
    ]
    (tmp_path / "ratings.csv").write_bytes(
        "\r\n".join([tables.HEADER, *lines, "1,ten,1"]).encode()
    )
    return ["--ratings", str(tmp_path / "ratings.csv"), "--format", "csv"]


def test_study_runs_on_csv_input(spark, from_csv, output, capsys):
    stage_args = ["--stages", "recommendations", "profile", "--split-seed", "42"]
    main(["study", *from_csv, "--output", output, "--users", "0", "11", *stage_args])
    comparison = Table(spark, f"{output}/recommendations/comparison").read().collect()
    assert {row.user_id: row.status for row in comparison} == {
        0: "ok",
        11: "no_history",
    }
    main(["show", output])
    stdout = capsys.readouterr().out
    assert "profile/activity_bands" in stdout and "1,ten,1" in stdout


def parse_printed_rows(text: str) -> list[list[str]]:
    rows = (
        line.strip("|").split("|") for line in text.splitlines() if line.startswith("|")
    )
    return [[cell.strip() for cell in row] for row in rows][1:]


def test_study_applies_options_and_prints_report_in_order(
    spark, from_csv, output, capsys
):
    def run_study(threshold: str) -> list[list[str]]:
        grid_args = ["--factor-rank", "1", "3", "--reg-param", "0.1", "--max-iter", "4"]
        study_args = [
            "--threshold",
            threshold,
            "--length",
            "3",
            "--train-percents",
            "90",
            "60",
        ]
        main(
            [
                "study",
                *from_csv,
                "--output",
                output,
                "--users",
                "0",
                *study_args,
                *grid_args,
            ]
        )
        return parse_printed_rows(capsys.readouterr().out)

    rows = run_study("4")
    assert [int(row[0]) for row in rows] == list(range(1, 17))
    assert [(section, float(item)) for _, section, item, *_ in rows] == [
        *(("distribution", half_stars / 2) for half_stars in range(1, 11)),
        *(
            ("split", 9),
            ("split", 6),
            ("threshold", 4),
            ("grid", 3),
            ("grid", 1),
            ("lists", 3),
        ),
    ]
    assert rows[-1][3] == "3"
    low_threshold_rows = run_study("2")
    assert (
        int(low_threshold_rows.pop(12)[3]) > int(rows.pop(12)[3])
        and low_threshold_rows == rows
    )
    assert Table(spark, f"{output}/report").notes()["metrics"] == {"threshold": 2}
    assert Table(spark, f"{output}/tuning/results").version() == 1
    main(["show", f"{output}/tuning/results"])
    assert [row[0] for row in parse_printed_rows(capsys.readouterr().out)] == ["3", "1"]


def test_downstream_commands_accept_trained_model(spark, from_csv, tmp_path, capsys):
    def run_command(command: str, *options: str) -> str:
        main([command, *from_csv, "--output", str(tmp_path / command), *options])
        return capsys.readouterr().out

    feed_path = str(tmp_path / "feed")
    tables.make_input_df(
        spark, "rating_feed", [tables.make_event(1, 0, 0, 4.0)]
    ).write.parquet(feed_path)
    model_args = ["--model", str(tmp_path / "train" / "model")]
    assert "features" in run_command("train", *FAST_TRAINING_ARGS)
    assert "F1 Score" in run_command("score", *model_args)
    assert "test_rmse" in run_command("refine", *model_args, "--iterations", "1")
    assert "promoted" in run_command(
        "promote", *model_args, "--feed", feed_path, *FAST_TRAINING_ARGS
    )
    assert "place" in run_command(
        "recommend", "--model", str(tmp_path / "promote"), "--length", "2"
    )
    assert "n_likes" in run_command("implicit", *FAST_TRAINING_ARGS)
    main(
        [
            "segment",
            *model_args,
            "--segments",
            "3",
            "--output",
            str(tmp_path / "segment"),
        ]
    )
    assert Table(spark, str(tmp_path / "segment" / "segments")).read().count() == 3
    assert "avg_rating" in run_command("merge-feed", "--feed", feed_path)
    run_command(
        "stream",
        "scoring",
        *model_args,
        "--inbox",
        str(tmp_path / "inbox"),
        "--backfill",
        feed_path,
    )
    assert (
        Table(spark, str(tmp_path / "stream" / "scores")).read().first().status
        == "scored"
    )
    with pytest.raises(SystemExit, match="--model"):
        run_command("stream", "requests", "--inbox", feed_path)


@pytest.mark.parametrize(
    "command, column",
    [
        (["clean"], "is_conflict"),
        (["index"], "dense_id"),
        (["split"], "n_scorable"),
        (["nightly", *FAST_TRAINING_ARGS], "score"),
        (["tune", *FAST_TRAINING_ARGS, "--reg-param", "0.1", "0.2"], "cv_rmse"),
    ],
)
def test_jobs_read_ingested_ratings(
    from_csv, tmp_path, output, capsys, command, column
):
    main(["ingest", "--files", from_csv[1], "--output", str(tmp_path / "loaded")])
    source_args = [
        "--ratings",
        str(tmp_path / "loaded" / "ratings"),
        "--format",
        "published",
    ]
    main([*command, *source_args, "--output", output])
    assert column in capsys.readouterr().out


def test_reads_ratings_from_catalog(spark, output):
    small_table(
        spark, [(4, 1, 7)], "rating int, movie_id int, user_id int"
    ).createTempView("stars")
    main(["clean", "--ratings", "stars", "--format", "catalog", "--output", output])
    assert tuple(Table(spark, f"{output}/ratings").read().first()) == (
        7,
        1,
        4.0,
        1,
        False,
    )


def test_query_command_publishes_results(spark, sample_dir, output):
    main(["query", "popular_movies", "--data", sample_dir, "--output", output])
    assert Table(spark, output).read().count() == 10
