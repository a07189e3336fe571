"""Tests for hyperparameter tuning and the five-stage study, including interruptions and restarts."""

import time
from itertools import product
from statistics import fmean
from unittest import mock

import pandas as pd
import pytest
from reelwise.operators.vector_search import flatten
from reelwise.plans import models
from reelwise.queries import models as queries
from reelwise.queries.sql_parts import TARGETS_CTE
from reelwise.sources.published import Table
from tests import brute_force, tables

SMALL_GRID = {"factor_rank": (1, 3), "reg_param": (0.05, 0.9), "max_iter": (2, 4)}


def read(spark, output_dir: str, table_name: str) -> pd.DataFrame:
    return Table(spark, f"{output_dir}/{table_name}").read().toPandas()


def spy_on(target_class: type, method_name: str):
    return mock.patch.object(
        target_class,
        method_name,
        autospec=True,
        side_effect=getattr(target_class, method_name),
    )


@pytest.fixture(scope="module")
def train(sample_dir) -> pd.DataFrame:
    return tables.read_valid_ratings(sample_dir).query("digit < 8")


@pytest.fixture(scope="module")
def plain_errors(train) -> dict[tuple, float]:
    """Return reference cross-validation RMSEs for hyperparameters insensitive to random initialization."""
    return {
        params: fmean(
            map(
                brute_force.root_mean_square,
                brute_force.cross_validated_errors(train, *params),
            )
        )
        for params in product((5, 10, 15), (0.1, 0.5), (10, 15))
    }


def test_study_report_matches_reference_models(spark, sample_dir, train):
    report = queries.study_report(spark, sample_dir).toPandas()
    assert list(report["line_no"]) == list(range(1, len(report) + 1))
    section_groups = report.groupby("section", sort=False)
    sections = {name: rows.values[:, 2:].tolist() for name, rows in section_groups}
    assert list(sections) == ["distribution", "split", "threshold", "grid", "lists"]

    def make_expected_row(item: int, *errors) -> list:
        mean_rmse = fmean(map(brute_force.root_mean_square, errors))
        return [item, sum(map(len, errors)), pytest.approx(mean_rmse, rel=0.2)]

    ratings = tables.read_valid_ratings(sample_dir)
    counts = ratings["rating"].value_counts().sort_index().items()
    expected_distribution = [
        [rating, n, pytest.approx(100 * n / len(ratings))] for rating, n in counts
    ]
    assert sections["distribution"] == expected_distribution
    factors = {
        cutoff: brute_force.fit(ratings[ratings["digit"] < cutoff])
        for cutoff in (6, 8, 9)
    }
    held_out = {cutoff: ratings[ratings["digit"] >= cutoff] for cutoff in factors}
    assert sections["split"] == [
        make_expected_row(c, brute_force.prediction_errors(held_out[c], *factors[c]))
        for c in (6, 9)
    ]
    relevant = brute_force.filter_scorable(held_out[8], train).query("rating >= 4")
    recall = (
        relevant["rating"] - brute_force.prediction_errors(relevant, *factors[8]) >= 4
    ).mean()
    assert sections["threshold"] == [[4, len(relevant), pytest.approx(recall, rel=0.3)]]
    expected_grid = [
        make_expected_row(rank, *brute_force.cross_validated_errors(train, rank))
        for rank in (6, 8, 12)
    ]
    assert sorted(sections["grid"]) == expected_grid
    assert sections["grid"] == sorted(sections["grid"], key=lambda row: row[2])
    target_ids = tables.query_duckdb(sample_dir, f"WITH {TARGETS_CTE} FROM targets")[
        "user_id"
    ]
    assert sections["lists"][0][:2] == [5, 5 * target_ids.isin(train["user_id"]).sum()]
