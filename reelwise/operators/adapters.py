"""Adapters that convert source data to the common ratings schema: user_id, movie_id, rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelwise.functions.ratings import RATING_COLUMNS, rating_status
from reelwise.operators.joins import skew_aware_join

# An order line has 1 to 50 units; the rating is one star per ten units, rounded up.
QUANTITY_RANGE = (1, 50)
UNITS_PER_STAR = 10


def to_ratings(
    df: DataFrame, user_col: str, movie_col: str, rating_col: str = "rating"
) -> DataFrame:
    """Select the user, movie and rating columns and cast them to the ratings schema.

    Adds a ``status`` column, which is ``bad_id`` if an id is not a 64-bit integer and
    ``bad_rating`` if the rating is not numeric. Values that fail the cast become null, and ``text``
    preserves the row's raw values as JSON.
    """
    raw_cols = [df[name] for name in (user_col, movie_col, rating_col)]
    typed_cols = [
        _try_cast_exact_bigint(df, user_col),
        _try_cast_exact_bigint(df, movie_col),
        raw_cols[2].try_cast("double"),
    ]
    cast_failed = [
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_cols, typed_cols)
    ]
    error_status = F.when(cast_failed[0] | cast_failed[1], "bad_id").when(
        cast_failed[2], "bad_rating"
    )
    raw_json = F.when(error_status.isNotNull(), F.to_json(F.struct(*raw_cols)))
    validated = df.select(*typed_cols, error_status, raw_json).toDF(
        *RATING_COLUMNS, "status", "text"
    )
    return validated.withColumn("status", F.coalesce("status", rating_status()))


def _try_cast_exact_bigint(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.select(col_name).schema[0].dataType, IntegralType):
        return df[col_name].cast("bigint")
    decimal_value = df[col_name].cast("string").try_cast("decimal(38, 18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def purchases_to_ratings(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive an integer star rating per (customer, part) from the maximum order line quantity."""
    valid_lines = order_lines.filter(
        F.col("l_partkey").isNotNull() & F.col("l_quantity").between(*QUANTITY_RANGE)
    )
    valid_orders = orders.dropna(subset="o_custkey").withColumnRenamed(
        "o_orderkey", "l_orderkey"
    )
    ratings = (
        skew_aware_join(valid_lines, valid_orders, "l_orderkey")
        .groupBy("o_custkey", "l_partkey")
        .agg(F.ceil(F.max("l_quantity") / UNITS_PER_STAR).cast("int"))
    )
    return ratings.toDF(*RATING_COLUMNS)
