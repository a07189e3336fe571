"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with enough training labels in every language."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
