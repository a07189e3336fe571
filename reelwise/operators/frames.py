"""Helpers for combining DataFrames and building fixed-shape reports."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with any callable, wrapped in the annotated function Spark requires."""

    def apply_to_group(table: pa.Table) -> pa.Table:
        return func(table)

    return groups.applyInArrow(apply_to_group, schema)


def combine_aggregates(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, including rows for empty groups."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))
