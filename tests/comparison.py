"""Helpers for comparing results with each other and with their reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelwise.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "STRUCT(movie_id BIGINT, score DOUBLE)[]": "array<struct<movie_id:bigint,score:double>>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(plain, df.collect()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or row lists contain the same rows, ignoring order."""
    left, right = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(plain, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert _is_close(
            left_row, right_row, tolerance
        ), f"found {left_row}, wanted {right_row}"
    assert len(left) == len(right), f"found {len(left)} rows, wanted {len(right)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows returned by ``sql`` on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
        ]
        assert df.dtypes == columns, f"found {df.dtypes}, wanted {columns}"
        assert_same_rows(df, result.fetchall())
