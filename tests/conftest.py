"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelwise.operators import joins
from reelwise.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def salted_joins(configure, monkeypatch) -> None:
    """Force the large-table join path: disable automatic broadcasts and salt hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)


@pytest.fixture
def long_catalogue(salted_joins, monkeypatch) -> None:
    """Force the large-catalogue join path, which broadcasts only the popular movies."""
    monkeypatch.setattr(joins, "MIN_ROWS_TO_PICK_POPULAR", 100)
    monkeypatch.setattr(joins, "MAX_POPULAR_MOVIES", 20)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough for approximate and exact results to differ."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with ties, extreme values, nulls, duplicates and malformed files."""
    return tables.write_data_dir(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    return tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})
