"""Top-N selection, running totals and row numbering without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on DataFrames known to be small."""
    return Window.partitionBy()


def top_rows(df: DataFrame, n: int, order: SortOrder) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(global_window().orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def top_rows_per(
    df: DataFrame, keys: Sequence[str], n: int | Column, order: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``.

    For a literal ``n`` Spark applies the limit before the shuffle too, so a hot key shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order: SortOrder,
    within: Sequence[str] = (),
    section: Column | None = None,
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    Each ``within`` group is split into consecutive sections that are summed in parallel; only the
    section totals are combined in one task. If given, ``section`` must have bounded cardinality and
    be non-decreasing along ``order``. Otherwise the rows are range-partitioned, which adapts to any
    distribution, and materialized so that the sampled range boundaries cannot change on a retry.
    """
    if section is None:
        partitioned = df.repartitionByRange(*within, *order)
        df = materialize(partitioned.withColumn("_section", F.spark_partition_id()))
    else:
        df = df.withColumn("_section", F.zeroifnull(section))

    keys = [*within, "_section"]
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    section_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    section_totals = df.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    offsets = section_totals.select(
        *keys,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(col).over(running_window)
        for name, col in measures.items()
    }
    return df.join(offsets, keys).withColumns(running_totals).drop("_section")


def with_row_index(
    df: DataFrame, name: str, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add the column ``name`` with each row's zero-based index in its group by ``order``."""
    numbered = with_running_totals(df, {"rows": F.lit(1)}, order, within)
    return numbered.select(*df.columns, (F.col("running_rows") - 1).alias(name))
