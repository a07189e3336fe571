"""Explicit schemas and readers for the rating service's input tables. Columns resolve by name."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Timestamps are timezone-naive UTC, so day and week boundaries ignore the session time zone.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double",
    "rating_files": "file_name string, delivered_at timestamp_ntz, body string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, withdrawn boolean, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "imported_ratings": "viewer string, title string, rating double",
    "target_users": "user_id bigint",
    "rec_requests": "request_id bigint, user_id bigint, num_recs int, requested_at timestamp_ntz",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``path`` with the schema of ``table_name``, ignoring other columns."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
