"""Process feed events that add, update or withdraw ratings, including late and duplicate events."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import (
    PAIR_KEY,
    RATING_COLUMNS,
    to_decimal_rating,
    is_valid_rating,
)
from reelwise.functions.vectors import Batches
from reelwise.operators.frames import union_all
from reelwise.operators.quality import collapse_pairs

RATING_SUM_TYPE = "decimal(36, 16)"


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows that share ``key`` are identical.

    Batch queries deduplicate map-side automatically. Streaming queries do not, so each Arrow batch
    is deduplicated before the shuffle to keep a burst of redeliveries from overloading one task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    prefiltered = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prefiltered.dropDuplicates([key])


def get_valid_rating_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated, non-withdrawal events with a valid rating. ``feed`` may be a stream."""
    return deduplicate_by_key(
        feed.filter(~F.col("withdrawn") & is_valid_rating()), "event_id"
    )


def latest_event() -> Column:
    """Aggregate to the latest event by ``rated_at``, breaking ties by the highest event id."""
    return F.max(F.struct("rated_at", "event_id", "withdrawn", "rating", "received_at"))


def effective_rating() -> Column:
    """Return the event's rating, or null for a withdrawal."""
    return F.when(~F.col("withdrawn"), F.col("rating")).alias("rating")


def build_initial_pair_state(ratings: DataFrame) -> DataFrame:
    """Initialize each user-movie pair's state with its mean rating and null event fields."""
    return collapse_pairs(ratings).select(
        *RATING_COLUMNS,
        F.lit(None).cast("bigint").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("rated_at"),
        F.lit(None).cast("double").alias("previous_rating"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the `latest_event` for each user-movie pair."""
    return (
        events.groupBy(*PAIR_KEY)
        .agg(latest_event().alias("event"))
        .select(*PAIR_KEY, "event.*")
    )


def compute_pair_changes(pairs: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Return the new state and ``previous_rating`` of each pair updated by ``latest_events``.

    A withdrawn pair remains as a tombstone with a null rating, so an older, late-arriving rating
    cannot restore it. Events that were already applied are ignored.
    """
    version = F.struct("rated_at", "event_id")
    current = pairs.select(
        *PAIR_KEY, F.col("rating").alias("previous_rating"), version.alias("applied")
    )
    return (
        latest_events.join(current, PAIR_KEY, "left")
        .filter(F.isnull("applied.event_id") | (version > F.col("applied")))
        .select(
            *PAIR_KEY, effective_rating(), "event_id", "rated_at", "previous_rating"
        )
    )


def compute_movie_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate pair ``changes`` into per-movie deltas for ``n_ratings`` and ``stars``.

    Ratings are summed as decimals, so a withdrawal cancels its rating exactly, in any order.
    """
    old_rating, new_rating = (
        F.zeroifnull(to_decimal_rating(F.col(c))) for c in ("previous_rating", "rating")
    )
    return changes.groupBy("movie_id").agg(
        (F.count("rating") - F.count("previous_rating")).alias("n_ratings"),
        F.sum(new_rating - old_rating).cast(RATING_SUM_TYPE).alias("stars"),
    )


def add_to_totals(
    totals: DataFrame, deltas: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add ``deltas`` to ``totals`` by key, summing every non-key column of ``deltas``."""
    value_types = {name: dtype for name, dtype in deltas.dtypes if name not in key_cols}
    sums = [F.sum(name).cast(dtype).alias(name) for name, dtype in value_types.items()]
    return union_all([deltas, totals]).groupBy(*key_cols).agg(*sums)
