"""Test that streaming output is independent of event order, batching and restarts."""

import os
import random
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from reelwise.functions.ratings import RATING_COLUMNS
from reelwise.operators import vector_search
from reelwise.operators.factor_model import FactorModel
from reelwise.queries import inputs, streams
from reelwise.queries.sql_parts import EVENTS_CTE, VALID_RATING_PREDICATE
from reelwise.streaming import job as stream_job
from reelwise.streaming.csv_folder import CsvFolderLoader
from reelwise.streaming.job import StreamJob
from reelwise.streaming.learning import OnlineLearning
from reelwise.streaming.ratings import (
    DailyDistribution,
    LatestRatings,
    TrendingMovies,
    UserProfiles,
)
from reelwise.streaming.serving import DailyError, EventScoring, RequestServing
from tests import brute_force, tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.faults import Stop, stop_before_commit

# Each entry: (job class, extra input loaders, table whose commit fails, reference SQL).
JOBS = [
    (LatestRatings, (), "pairs", streams.STREAM_CURRENT_RATINGS_SQL),
    (UserProfiles, (inputs.ratings,), "profiles", streams.STREAM_USER_PROFILES_SQL),
    (DailyDistribution, (), "late_events", streams.STREAM_DAILY_DISTRIBUTION_SQL),
    (TrendingMovies, (), "lists", streams.STREAM_TRENDING_MOVIES_SQL),
    (EventScoring, (inputs.saved_model,), "scores", streams.STREAM_SCORING_SQL),
    (DailyError, (inputs.saved_model,), "days", streams.STREAM_DAILY_ERROR_SQL),
    (
        RequestServing,
        (inputs.saved_model, inputs.ratings),
        "answers",
        streams.STREAM_REQUEST_SERVING_SQL,
    ),
]


def run_until_commit_fails(job: StreamJob, input_dir: str, table_name: str) -> None:
    with stop_before_commit(table_name), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.run(input_dir)


def run_until_published(job: StreamJob, input_dir: str) -> None:
    """Fail the job after it publishes a batch but before Spark commits that batch to the checkpoint."""
    original_publish = job.publish_batch

    def publish_and_stop(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise Stop()

    job.publish_batch = publish_and_stop
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.run(input_dir)


@pytest.mark.parametrize(
    "job_class, needs, table, sql", JOBS, ids=[job[2] for job in JOBS]
)
def test_handles_reordering_duplicates_and_restarts(
    spark, awkward_dir, tmp_path, job_class, needs, table, sql
):
    def create_job() -> StreamJob:
        extra_inputs = (load(spark, awkward_dir) for load in needs)
        return job_class(spark, str(tmp_path / "output"), *extra_inputs)

    input_dir = str(tmp_path / "inbox")
    events = tables.make_edge_case_tables()[job_class.input_table]
    random.Random(1).shuffle(events)
    midpoint = len(events) // 2

    create_job().deliver(
        tables.make_input_df(spark, job_class.input_table, events[:midpoint]), input_dir
    )
    run_until_commit_fails(create_job(), input_dir, table)
    create_job().run(input_dir)
    create_job().deliver(
        tables.make_input_df(spark, job_class.input_table, events[midpoint - 40 :]),
        input_dir,
    )
    run_until_published(create_job(), input_dir)
    job = create_job()
    job.run(input_dir)

    assert_matches_sql(job.result(), sql, awkward_dir)
    if job_class is LatestRatings:
        valid_predicate = f"{VALID_RATING_PREDICATE} OR withdrawn AND user_id IS NOT NULL AND movie_id IS NOT NULL"
        rejected_sql = f"SELECT DISTINCT event_id FROM rating_feed WHERE ({valid_predicate}) IS NOT TRUE"
        assert_matches_sql(
            job.quarantine.read().select("event_id"), rejected_sql, awkward_dir
        )
    if job_class is DailyDistribution:
        late_events_sql = f"WITH {EVENTS_CTE} FROM given WHERE received_at > rated_at + INTERVAL 24 HOUR"
        assert_matches_sql(job.late_events.read(), late_events_sql, awkward_dir)


def test_csv_folder_loader_ingests_each_file_exactly_once(
    spark, tmp_path, output, monkeypatch, configure
):
    configure("spark.sql.streaming.fileSource.log.compactInterval", "2")
    monkeypatch.setattr(stream_job, "FILES_PER_BATCH", 2)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_file(name: str, content: str) -> None:
        Path(tmp_path, "draft").write_text(content)
        Path(tmp_path, "draft").rename(input_dir / name)

    write_input_file("a b+c%.csv", f"{tables.HEADER}\n1,4,7\nbroken\n")
    run_until_commit_fails(CsvFolderLoader(spark, output), str(input_dir), "receipts")
    write_input_file("second.csv", "userId,movieId,rating\n8,2,1\n8,3,2")
    os.utime(input_dir / "second.csv", (0, 0))
    write_input_file("header.csv", tables.HEADER)
    write_input_file("_hidden.csv", "")
    loader = CsvFolderLoader(spark, output)
    with loader.running(str(input_dir), interval="100 milliseconds") as query:
        query.processAllAvailable()
        write_input_file("empty.csv", "")
        query.processAllAvailable()

    assert collect_sorted_rows(loader.result()) == [
        ("a b+c%.csv", 1, 1, 4.0),
        ("empty.csv", 0, 0, None),
        ("header.csv", 0, 0, None),
        ("second.csv", 2, 0, 1.5),
    ]
    assert collect_sorted_rows(
        loader.loaded.ratings.read().select(*RATING_COLUMNS)
    ) == [
        (7, 1, 4.0),
        (8, 2, 1.0),
        (8, 3, 2.0),
    ]
    assert collect_sorted_rows(loader.loaded.quarantine.read()) == [
        ("a b+c%.csv", 3, "field_count", "broken")
    ]


def test_serving_broadcasts_movies_once_across_batches(spark, awkward_dir):
    with mock.patch.object(
        vector_search, "_broadcast", wraps=vector_search._broadcast
    ) as spy:
        streams.stream_request_serving(spark, awkward_dir)
    assert spy.call_count == 1


def test_rejects_tables_from_another_checkpoint(spark, output):
    job = LatestRatings(spark, output)
    job.pairs.replace(spark.range(1), {"stream": "an earlier one"})
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.replay(
            tables.make_input_df(
                spark, "rating_feed", [tables.make_event(1, 1, 1, 3.0)]
            )
        )


def test_stream_preserves_session_config(spark, empty_dir):
    original_conf = dict(spark.conf.getAll)
    streams.stream_scoring(spark, empty_dir)
    assert dict(spark.conf.getAll) == original_conf


def test_online_learning_has_lower_rmse_than_saved_model(spark, sample_dir):
    first_batch, *later_batches = sorted(
        streams.stream_model_update(spark, sample_dir).collect()
    )
    n_events = tables.query_duckdb(sample_dir, f"WITH {EVENTS_CTE} FROM given").shape[0]
    assert sum(row.n_events for row in (first_batch, *later_batches)) == n_events
    assert first_batch.live_rmse == pytest.approx(first_batch.saved_rmse)
    assert len(later_batches) == 2 and all(
        row.live_rmse < row.saved_rmse for row in later_batches
    )


def test_online_learning_applies_batch_once_to_affected_vectors_only(
    spark, tmp_path, output
):
    users = {1: [1.0, 1.0], 2: [2.0, 0.0]}
    movies = {10: [1.0, 2.0], 11: [2.0, 0.5]}
    model = FactorModel(
        tables.make_input_df(spark, "user_factors", users.items()),
        tables.make_input_df(spark, "movie_factors", movies.items()),
        rank=2,
    )
    history = [(1, 10, 3.0), (2, 11, 4.0)]
    new_ratings = [(1, 11, 5.0), (3, 11, 1.0), (3, 12, 2.0), (4, 13, 3.0)]
    input_dir = str(tmp_path / "inbox")

    def create_job() -> OnlineLearning:
        return OnlineLearning(
            spark, output, model, tables.make_input_df(spark, "ratings", history)
        )

    events = [
        tables.make_event(event_id, *rating)
        for event_id, rating in enumerate(new_ratings)
    ]
    create_job().deliver(
        tables.make_input_df(spark, "rating_feed", events * 2), input_dir
    )
    run_until_commit_fails(create_job(), input_dir, "model")
    run_until_published(create_job(), input_dir)
    job = create_job()
    job.run(input_dir)

    user_ratings = pd.DataFrame(history[:1] + new_ratings[:2], columns=RATING_COLUMNS)
    expected_users = users | brute_force.fit_ridge_vectors(
        user_ratings, "user_id", "movie_id", movies
    )
    movie_ratings = pd.DataFrame(history[1:] + new_ratings[:3], columns=RATING_COLUMNS)
    expected_movies = movies | brute_force.fit_ridge_vectors(
        movie_ratings, "movie_id", "user_id", expected_users
    )
    live_model = job.live_model()
    for factors_df, expected in (
        (live_model.users, expected_users),
        (live_model.movies, expected_movies),
    ):
        assert_same_rows(
            factors_df.drop("moments"), [(key, list(v)) for key, v in expected.items()]
        )
    assert job.model.version() == 2
    assert collect_sorted_rows(
        job.result().select("batch_no", "n_events", "users_updated")
    ) == [(1, 4, 2)]
