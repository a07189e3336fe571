"""Test that approximate statistics stay within their documented error bounds."""

import numpy as np
import pytest

from reelwise.functions.ratings import PAIR_KEY
from reelwise.queries import evaluation, profile
from reelwise.queries.sql_parts import EVENTS_CTE, PREDICTIONS_CTE
from tests import tables
from tests.comparison import collect_sorted_rows

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]


def is_within_tolerance(estimate, exact, rel_tol: float = 0.05, abs_tol: int = 2):
    return np.abs(estimate - exact) <= np.maximum(rel_tol * exact, abs_tol)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_overview_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings_pdf = tables.read_valid_ratings(data_dir)
    (row,) = profile.approx_overview(spark, data_dir).collect()
    assert row.n_ratings == len(ratings_pdf)
    assert is_within_tolerance(row.n_users, ratings_pdf["user_id"].nunique())
    assert is_within_tolerance(row.n_movies, ratings_pdf["movie_id"].nunique())
    assert is_within_tolerance(row.n_pairs, len(ratings_pdf.drop_duplicates(PAIR_KEY)))
    assert row.sparsity == pytest.approx(
        1 - row.n_ratings / (row.n_users * row.n_movies)
    )
    assert row.median_rating == ratings_pdf["rating"].quantile(
        0.5, interpolation="lower"
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings_pdf = tables.read_valid_ratings(data_dir)
    rows = collect_sorted_rows(profile.approx_activity_quantiles(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 20
    for measure, q, n_values, estimate in rows:
        entity, statistic = measure.split("_")
        values = ratings_pdf.groupby(f"{entity}_id")["rating"].agg(statistic)
        assert n_values == len(values) and np.isclose(values, estimate).any()
        assert (values < estimate - 1e-12).mean() <= q + 0.001
        assert (values <= estimate + 1e-12).mean() >= q - 0.001


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_movie_reach_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_pdf = tables.query_duckdb(
        data_dir,
        f"""WITH {EVENTS_CTE}, weekly AS (SELECT *, date_trunc('week', rated_at) AS week FROM given)
        SELECT movie_id, week, count(*) AS n_events, count(DISTINCT user_id) AS week_users, (
            SELECT count(DISTINCT user_id) FROM weekly
            WHERE movie_id = w.movie_id AND week <= w.week) AS users_to_date
        FROM weekly w GROUP BY movie_id, week ORDER BY movie_id, week""",
    )
    approx_pdf = (
        profile.approx_movie_reach(spark, data_dir)
        .orderBy("movie_id", "week_start")
        .toPandas()
    )
    assert list(approx_pdf["week_start"]) == list(exact_pdf["week"].dt.date)
    assert approx_pdf[["movie_id", "n_events"]].equals(
        exact_pdf[["movie_id", "n_events"]]
    )
    for column in ("week_users", "users_to_date"):
        assert is_within_tolerance(approx_pdf[column], exact_pdf[column]).all()


def test_rmse_confidence_interval_matches_bootstrap(spark, sample_dir):
    sql = f"WITH {PREDICTIONS_CTE} SELECT (rating - prediction) ** 2 AS squared FROM predicted"
    squared_errors = np.sort(tables.query_duckdb(sample_dir, sql)["squared"])
    bootstrap_rmses = np.sqrt(
        np.random.default_rng(0)
        .choice(squared_errors, (2000, len(squared_errors)))
        .mean(axis=1)
    )
    low, high = np.quantile(bootstrap_rmses, [0.025, 0.975])
    (row,) = evaluation.rmse_confidence_interval(spark, sample_dir).collect()
    assert (row.n_scored, row.rmse) == (
        len(squared_errors),
        pytest.approx(np.sqrt(squared_errors.mean())),
    )
    assert (row.rmse_low, row.rmse_high) == pytest.approx(
        (low, high), abs=(high - low) / 15
    )


def test_approx_queries_handle_empty_input(spark, empty_dir):
    assert collect_sorted_rows(profile.approx_overview(spark, empty_dir)) == [
        (0, 0, 0, 0, None, None)
    ]
    quantiles = collect_sorted_rows(profile.approx_activity_quantiles(spark, empty_dir))
    assert [row[2:] for row in quantiles] == [(0, None)] * 20
    assert profile.approx_movie_reach(spark, empty_dir).isEmpty()
