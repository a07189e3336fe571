"""Test batch job outputs, idempotency and failure recovery."""

import pytest

from reelwise.functions.metrics import rmse
from reelwise.functions.ratings import STATUS_OK, event_status
from reelwise.operators.profile import build_activity_histogram
from reelwise.operators.splitting import train_test_split
from reelwise.operators.vector_search import flatten
from reelwise.plans import models, preparation
from reelwise.plans.current_ratings import CurrentRatings, run_feed_merge
from reelwise.queries import inputs
from reelwise.queries.preparation import MOVIE_SUMMARY_REFRESH_SQL, RATINGS_UPSERT_SQL
from reelwise.queries.recommendations import RECOMMEND_UNSEEN_MOVIES_SQL
from reelwise.sources.deliveries import split_by_arrival_time
from reelwise.sources.published import Table
from reelwise.sources.tables import read_table, small_table
from tests import tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.faults import Stop, stop_before_commit


def read_published_table(spark, output_dir: str, table_name: str):
    return Table(spark, f"{output_dir}/{table_name}").read()


def test_histogram_puts_identical_activity_counts_in_middle_bin(spark):
    users_df = small_table(spark, [(3,), (3,)], "n_ratings bigint")
    expected = [(n + 1, 2.5 + n / 20, 2.55 + n / 20, 2 * (n == 10)) for n in range(20)]
    assert_same_rows(build_activity_histogram(users_df), expected)


def test_feed_merge_handles_out_of_order_batches_replays_and_failures(
    spark, awkward_dir, output
):
    ratings_df = inputs.ratings(spark, awkward_dir)
    feed_df = inputs.feed(spark, awkward_dir)
    first_batch_df, second_batch_df = split_by_arrival_time(feed_df, "received_at", 2)
    current_ratings = CurrentRatings(spark, output)
    current_ratings.start_from(ratings_df)
    current_ratings.merge(second_batch_df)
    with stop_before_commit("pairs"), pytest.raises(Stop):
        current_ratings.merge(first_batch_df)
    with stop_before_commit("movie_totals"), pytest.raises(Stop):
        current_ratings.refresh_movie_totals()

    current_ratings = run_feed_merge(ratings_df, feed_df, output, n_batches=2)
    assert current_ratings.pairs.version() == 3
    assert_matches_sql(current_ratings.ratings(), RATINGS_UPSERT_SQL, awkward_dir)
    assert_matches_sql(
        current_ratings.movie_drift(), MOVIE_SUMMARY_REFRESH_SQL, awkward_dir
    )
    rejected_df = feed_df.filter(event_status() != STATUS_OK).distinct()
    assert_same_rows(current_ratings.quarantine.read().drop("status"), rejected_df)


def test_stale_event_does_not_restore_withdrawn_rating(spark, output):
    events = [
        tables.make_event(1, 7, 1, 5.0, day=2, withdrawn=True),
        tables.make_event(2, 7, 1, 4.0, day=1, delay_hours=200),
    ]
    ratings_df = tables.make_input_df(
        spark, "ratings", [(7, 1, 2.0), (7, 2, 1.0), (7, 2, 2.0)]
    )
    current_ratings = run_feed_merge(
        ratings_df, tables.make_input_df(spark, "rating_feed", events), output, 2
    )
    assert collect_sorted_rows(current_ratings.ratings()) == [(7, 2, 1.5, None)]
    assert collect_sorted_rows(current_ratings.movie_drift()) == [
        (1, 1, 2.0, 0, None),
        (2, 1, 1.5, 1, 1.5),
    ]


def test_extend_id_index_is_idempotent(spark, output):
    preparation.extend_id_index(
        tables.make_input_df(spark, "ratings", [(50, 2**40, None)]), output
    )
    new_ratings_df = tables.make_input_df(
        spark, "ratings", [(50, None, 1.0), (9, -1, 1.0), (70, -1, 1.0)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            preparation.extend_id_index(new_ratings_df, output)
        ) == [
            ("movie", -1, 1, True),
            ("movie", 2**40, 0, False),
            ("user", 9, 1, True),
            ("user", 50, 0, False),
            ("user", 70, 2, True),
        ]


def test_published_splits_match_reported_row_counts(spark, awkward_dir, output):
    preparation.publish_splits(inputs.ratings(spark, awkward_dir), output)
    split_buckets = tables.read_valid_ratings(awkward_dir)["digit"]
    split_sizes = collect_sorted_rows(read_published_table(spark, output, "sizes"))
    for (_, *reported_counts), cutoff in zip(split_sizes, (7, 8), strict=True):
        actual_counts = [
            read_published_table(spark, output, f"split_{cutoff}0_{subset}").count()
            for subset in ("train", "test")
        ]
        assert (
            reported_counts
            == actual_counts
            == [(split_buckets < cutoff).sum(), (split_buckets >= cutoff).sum()]
        )
