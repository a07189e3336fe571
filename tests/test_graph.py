"""Test the k-core and connected components of the rating graph."""

import random

import pandas as pd
import pytest

from reelwise.functions.ratings import RATING_COLUMNS
from reelwise.operators import graph
from reelwise.queries.profile import min_support_core, rating_graph_components
from tests import brute_force, tables
from tests.comparison import assert_same_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def make_chain_ratings(start_id: int, n_users: int) -> list[tuple]:
    """Build a path graph in which user ``i`` rates movies ``i`` and ``i + 1``."""
    return [
        (user_id, user_id + offset, 3.0)
        for user_id in range(start_id, start_id + n_users)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_k_core_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.k_core(tables.read_valid_ratings(data_dir))
    assert_same_rows(min_support_core(spark, data_dir), expected)


@pytest.mark.parametrize("tail_length", [1, 2000])
def test_k_core_prunes_tail_and_preserves_cycle(spark, tail_length):
    cycle_edges = [*make_chain_ratings(0, 3), (3, 3, 3.0), (3, 0, 3.0), (3, 0, 1.0)]
    tail_edges = [(9, 0, 3.0), (9, 10, 3.0), *make_chain_ratings(10, tail_length)]
    core_df = graph.find_k_core(
        tables.make_input_df(spark, "ratings", cycle_edges + tail_edges), min_pairs=2
    )
    expected = [("user", n, 2, 2) for n in range(4)] + [
        ("movie", n, 2, 2) for n in (1, 2, 3)
    ]
    assert_same_rows(core_df, [*expected, ("movie", 0, 2, 3)])


@pytest.mark.parametrize("n_links", [1000, 1080])
def test_lookahead_pruning_preserves_k_core(spark, monkeypatch, n_links):
    monkeypatch.setattr(graph, "PASSES_PER_LOOK_AHEAD", 1)
    rng = random.Random(n_links)
    rows = [(rng.randrange(300), rng.randrange(300), 3.0) for _ in range(n_links)]
    expected = brute_force.k_core(
        pd.DataFrame(rows, columns=RATING_COLUMNS), min_pairs=3
    )
    assert_same_rows(
        graph.find_k_core(tables.make_input_df(spark, "ratings", rows), min_pairs=3),
        expected,
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_connected_components_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.connected_components(tables.read_valid_ratings(data_dir))
    assert_same_rows(rating_graph_components(spark, data_dir), expected)


def test_connected_components_converge_on_long_paths(spark):
    permuted_chain = [
        (user_id, movie_id * 37 % 101, rating)
        for user_id, movie_id, rating in make_chain_ratings(0, 100)
    ]
    overlapping_id_edges = [(5000, 7000, 1.0), (7000, 5000, 1.0), (7000, 5000, 1.0)]
    rows = permuted_chain + make_chain_ratings(200, 700) + overlapping_id_edges
    expected = brute_force.connected_components(
        pd.DataFrame(rows, columns=RATING_COLUMNS)
    )
    assert len(expected) == 4
    assert_same_rows(
        graph.summarize_components(tables.make_input_df(spark, "ratings", rows)),
        expected,
    )
