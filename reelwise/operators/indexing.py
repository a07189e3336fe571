"""Map 64-bit or string keys to dense 32-bit ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import zero_if_null
from reelwise.functions.ratings import explode_sides
from reelwise.operators.ordering import with_row_index
from reelwise.operators.quality import INT32_RANGE

INDEX_KEY = ["side", "source_id"]
INDEX_SCHEMA = "side string, source_id bigint, dense_id int, is_added boolean"


def _as_int32(value: Column) -> Column:
    overflow_error = F.raise_error("more keys than 32-bit numbers")
    return F.when(value <= INT32_RANGE[1], value).otherwise(overflow_error).cast("int")


def index_new_ids(index: DataFrame, df: DataFrame) -> DataFrame:
    """Assign dense ids to the user and movie ids in ``df`` that are missing from ``index``.

    Each side continues after its highest ``dense_id``, in ascending order of the new ids.
    """
    ids = df.select(explode_sides()).dropna().distinct()
    new_ids = with_row_index(
        ids.join(index, INDEX_KEY, "left_anti"), "offset", ["source_id"], ["side"]
    )
    side_sizes = index.groupBy("side").agg(
        (F.max("dense_id").cast("bigint") + 1).alias("size")
    )
    dense_id = _as_int32(zero_if_null("size") + F.col("offset"))
    joined = new_ids.join(F.broadcast(side_sizes), "side", "left")
    return joined.select(*INDEX_KEY, dense_id.alias("dense_id"))


def assign_dense_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Assign a zero-based ``id_col`` to each distinct ``key`` in order; strings sort by code point."""
    keys = with_row_index(df.select(key).distinct(), id_col, [key])
    return keys.withColumn(id_col, _as_int32(F.col(id_col)))
