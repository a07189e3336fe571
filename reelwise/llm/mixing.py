"""Weighted source mixing that maintains the target proportions throughout the output.

Each source's documents are shuffled once per epoch and concatenated into a stream, which is split
into fixed-size blocks. A golden-ratio low-discrepancy sequence, mapped through the cumulative
proportions, assigns a source to each output slot, and a source's n-th slot gets its n-th block.
The sequence is uniform enough that no source is ever more than a few blocks off its target share.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.llm.texts import word_count
from reelwise.operators.ordering import with_running_totals
from reelwise.session import task_count
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import small_table

BLOCK_SIZE = 2048
MAX_EPOCHS = 3
# Weights are configuration, so the source list is held on the driver and broadcast.
MAX_SOURCES = 100_000

# The fractional part of the golden ratio, in units of 2 ** -64.
_GOLDEN_STEP = 0x9E3779B97F4A7C15
_SOURCES = (
    "source_index int, source_name string, source_size bigint, target double, quota bigint, "
    "first_block bigint"
)

Weights = Mapping[str | None, float]


class SourceMix(NamedTuple):
    """A data mixture, described by its read schedule and per-document usage.

    ``schedule`` has one row per document segment: ``length`` units of ``doc_id`` from ``start``,
    placed at ``offset`` in block ``slot``, for the given zero-based ``epoch``.
    ``documents`` has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
    """

    schedule: DataFrame
    documents: DataFrame


def make_cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to sources in order, cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_budget(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: int
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap to the rest."""
    caps = np.where(weights > 0, sizes * float(max_epochs), 0.0)
    is_capped = caps == 0
    while not is_capped.all():
        allocations = (
            (budget - caps[is_capped].sum()) * weights / weights[~is_capped].sum()
        )
        if not (exceeds_cap := ~is_capped & (allocations > caps)).any():
            return np.where(is_capped, caps, allocations)
        is_capped |= exceeds_cap
    return caps


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> SourceMix:
    """Mix sources by weight, with a budget of ``budget_share`` times the total corpus size.

    ``weights`` may be a callable, which receives the sources sorted by code point, nulls last. A
    null source is treated like any other, and a source without a weight contributes nothing.
    ``size`` measures a row and defaults to its word count; null or negative sizes count as 0, and
    such rows are never sampled. Rows are deduplicated by ``doc_id``, keeping the largest. Each
    source meets its target to the nearest unit, and no document is used more than ``max_epochs``
    times. The result is deterministic for the given rows and seed.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        _compute_doc_sizes(docs, word_count() if size is None else size)
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = np.array([weight_by_source.get(name, 0) for name in names], float)
    targets = allocate_capped_budget(
        sizes, source_weights, budget_share * sizes.sum(), max_epochs
    )
    quotas = np.rint(targets).astype(np.int64)
    block_bounds = np.append(0, np.cumsum(-(-quotas // block_size)))

    source_stats = (
        column.tolist() for column in (sizes, targets, quotas, block_bounds)
    )
    sources = small_table(spark, zip(range(len(names)), names, *source_stats), _SOURCES)
    docs_with_quotas = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("source_name"))
    )
    segments = _split_into_blocks(
        _build_source_streams(docs_with_quotas, seed), block_size
    )
    slots = _rank_slots(spark, block_bounds)
    # A source may get slightly fewer slots than blocks. Its remaining blocks go at the end.
    overflow_slot = int(block_bounds[-1]) + F.col("first_block") + F.col("block")
    schedule = (
        segments.join(slots, ["source_index", "block"], "left")
        .withColumn("slot", F.coalesce("slot", overflow_slot))
        .select("slot", "offset", "source", "doc_id", "epoch", "start", "length")
    )
    schedule = materialize(schedule)
    doc_usage = schedule.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    documents = docs_with_quotas.join(doc_usage, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )
    return SourceMix(schedule, documents)


def _compute_doc_sizes(docs: DataFrame, size: Column) -> DataFrame:
    size_and_source = F.struct(
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.col("source").cast("string").alias("source"),
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), size_and_source.alias("row")
    ).dropna()
    return (
        rows.groupBy("doc_id").agg(F.max("row").alias("row")).select("doc_id", "row.*")
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], np.ndarray]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighing them"
        )
    return [row.source for row in rows], np.array([row.size for row in rows], np.int64)


def _build_source_streams(docs_with_quotas: DataFrame, seed: int) -> DataFrame:
    """Return each sampled document per epoch, with ``begin`` and ``end`` in its source's stream."""
    n_buckets = task_count(docs_with_quotas.sparkSession)
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    doc_epochs = (
        docs_with_quotas.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "doc_id"), 32)
        )
    )
    bucket = F.col("epoch") * n_buckets + F.shiftright(F.col("draw") * n_buckets, 32)
    sort_cols = ["epoch", "draw", "doc_id"]
    running_totals = with_running_totals(
        doc_epochs, {"units": F.col("size")}, sort_cols, ["source_index"], bucket
    )
    bounds = {
        "begin": F.expr("running_units - size"),
        "end": F.least("running_units", "quota"),
    }
    return running_totals.withColumns(bounds).filter(F.col("begin") < F.col("end"))


def _split_into_blocks(streams: DataFrame, block_size: int) -> DataFrame:
    blocks = F.expr(f"sequence(`begin` div {block_size}, (`end` - 1) div {block_size})")
    block_begin = F.col("block") * block_size
    segment_begin = F.greatest("begin", block_begin)
    return streams.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": segment_begin - block_begin,
            "start": segment_begin - F.col("begin"),
            "length": F.least("end", block_begin + block_size) - segment_begin,
        }
    )


def _rank_slots(spark: SparkSession, block_bounds: np.ndarray) -> DataFrame:
    """Return each ``slot`` with its ``source_index`` and ``block``, its rank within that source."""
    n_slots = int(block_bounds[-1])
    n_tasks = task_count(spark)
    slots = spark.range(n_slots, numPartitions=n_tasks).mapInArrow(
        partial(_assign_sources, block_bounds), "slot bigint, source_index int"
    )
    bucket = F.expr(f"slot div {max(1, math.ceil(n_slots / n_tasks))}")
    ranked = with_running_totals(
        slots, {"slots": F.lit(1)}, ["slot"], ["source_index"], bucket
    )
    return ranked.select(
        "slot", "source_index", (F.col("running_slots") - 1).alias("block")
    )


def _assign_sources(block_bounds: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        points = (
            (batch["id"].to_numpy().astype(np.uint64) + 1)
            * np.uint64(_GOLDEN_STEP)
            / 2.0**64
        )
        source_indices = np.searchsorted(
            block_bounds[1:-1] / block_bounds[-1], points, side="right"
        )
        yield pa.record_batch(
            {"slot": batch["id"], "source_index": source_indices.astype(np.int32)}
        )
