"""Skew-aware joins between a fact table and lookup tables that have few rows per join key."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.frames import union_all
from reelwise.session import task_count
from reelwise.sources.scratch import materialize

SAMPLE_FRACTION = 0.001
# A key is hot if its row count exceeds both this value and half the average rows per task.
MIN_HOT_ROWS = 50_000
# Skip sampling if the input fits the broadcast threshold this many times; its skew is harmless.
TOO_SMALL_TO_SAMPLE = 10
GATHERED_ROWS_PER_TASK = 500_000
# Maximum movies to broadcast from a large catalogue, and minimum fact rows to make it worthwhile.
MAX_POPULAR_MOVIES = 100_000
MIN_ROWS_TO_PICK_POPULAR = 1_000_000


def is_broadcastable(df: DataFrame, times: int = 1) -> bool:
    """Return whether Spark's size estimate multiplied by ``times`` fits the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(size_bytes) * times <= threshold


class SkewAwareLookup:
    """Skew-aware joins on one join key, for rows with the same key distribution as ``facts``.

    A small lookup table is broadcast to avoid a shuffle. Otherwise ``facts`` is sampled once to
    detect hot keys. Rows with hot keys are salted across tasks, and only their lookup rows are
    replicated. Sampling affects partitioning but never the result; any skew it misses is left to
    adaptive query execution.
    """

    def __init__(self, facts: DataFrame, on: str | Sequence[str]) -> None:
        self._keys = [on] if isinstance(on, str) else list(on)
        self._facts = facts

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup_df``. Supports inner, left, semi and anti joins."""
        if is_broadcastable(lookup_df) or not (salt_counts := self._salts_needed):
            return rows.join(lookup_df, self._keys, how)
        n_salts = F.when(self._is_hot(), max(salt_counts.values())).otherwise(1)
        # Salt by partition id: unlike a row hash, it spreads exact duplicates, and unlike a random
        # number, it is stable across task retries.
        salted = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated = lookup_df.withColumn(
            "_salt", F.explode_outer(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def gather(self, rows: DataFrame) -> list[DataFrame]:
        """Split ``rows`` into DataFrames with disjoint keys, partitioned for grouping by the key.

        Map-side aggregation barely reduces rare keys, yet each task holds and shuffles one buffer
        per row. These rows are therefore repartitioned first, into partitions of bounded size.
        Hot keys do benefit from map-side aggregation, so their rows are not repartitioned.
        """
        n_sampled, _ = self._sample
        if not n_sampled:
            return [rows]
        n_partitions = math.ceil(n_sampled / SAMPLE_FRACTION / GATHERED_ROWS_PER_TASK)
        n_partitions = max(n_partitions, task_count(rows.sparkSession))
        if not self._salts_needed:
            return [rows.repartition(n_partitions, *self._keys)]
        is_hot = self._is_hot()
        return [
            rows.filter(~is_hot).repartition(n_partitions, *self._keys),
            rows.filter(is_hot),
        ]

    def estimated_rows(self) -> float:
        """Return the estimated row count of ``facts``, or 0 if it is too small to sample."""
        return self._sample[0] / SAMPLE_FRACTION

    def _is_hot(self) -> Column:
        return self._digest().isin(list(self._salts_needed))

    def _digest(self) -> Column:
        dtypes = dict(self._facts.dtypes)
        return F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in self._keys))

    @cached_property
    def _salts_needed(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, indexed by key hash."""
        n_sampled, key_counts = self._sample
        n_tasks = task_count(self._facts.sparkSession)
        threshold = max(MIN_HOT_ROWS * SAMPLE_FRACTION, n_sampled / n_tasks / 2)
        return {
            key_hash: 2 * math.ceil(count / threshold)
            for key_hash, count in key_counts
            if count > threshold
        }

    @cached_property
    def _sample(self) -> tuple[int, list[tuple[int, int]]]:
        """The sample size, and (key hash, row count) pairs for the most frequent sampled keys."""
        if is_broadcastable(self._facts, times=TOO_SMALL_TO_SAMPLE):
            return 0, []
        sample = self._facts.select(*self._keys).sample(
            fraction=SAMPLE_FRACTION, seed=0
        )
        # The rollup adds a grand total row with the sample size, which sorts first.
        counts = sample.rollup(self._digest().alias("digest")).count()
        n_tasks = task_count(sample.sparkSession)
        # At most 2 * n_tasks keys can each have half the average rows per task.
        top_counts = counts.orderBy(F.desc("count"), "digest").take(2 * n_tasks + 1)
        if not top_counts:
            return 0, []
        (_, n_sampled), *key_counts = top_counts
        return n_sampled, key_counts


class PairLookup:
    """Joins user and movie lookup tables to rows with the same key distribution as ``facts``.

    Most rows reference a few popular movies, regardless of catalogue size. Those rows are shuffled
    only once, by user, and get their movie columns afterwards from a broadcast join. The remaining
    rows are joined to movies first. Sampling selects the popular movies but never affects results.
    """

    def __init__(self, facts: DataFrame) -> None:
        self._facts = facts
        self._by_user = SkewAwareLookup(facts, "user_id")
        self._by_movie = SkewAwareLookup(facts, "movie_id")

    def join(
        self, rows: DataFrame, users: DataFrame, movies: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``users`` and ``movies``. Supports inner and left joins."""
        return self.with_movies(
            rows, lambda df: self._by_user.join(df, users, how), movies, how
        )

    def with_movies(
        self,
        rows: DataFrame,
        user_transform: Callable[[DataFrame], DataFrame],
        movies: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Like `join`, but replace the user join with any transform that shuffles by user."""
        if (
            is_broadcastable(movies)
            or self._by_movie.estimated_rows() < MIN_ROWS_TO_PICK_POPULAR
        ):
            return self._by_movie.join(user_transform(rows), movies, how)
        packed = movies.select(
            "movie_id", F.struct(movies.drop("movie_id").columns).alias("_rare")
        )
        popular = materialize(
            packed.join(F.broadcast(self._popular_ids), "movie_id", "left_semi")
        )
        popular_rows, long_tail_rows = (
            rows.join(F.broadcast(popular.select("movie_id")), "movie_id", join_type)
            for join_type in ("left_semi", "left_anti")
        )
        combined = union_all(
            [popular_rows, self._by_movie.join(long_tail_rows, packed, how)]
        )
        return (
            user_transform(combined)
            .join(F.broadcast(popular.toDF("movie_id", "_popular")), "movie_id", "left")
            .withColumn("_movie", F.coalesce("_popular", "_rare"))
            .select("*", "_movie.*")
            .drop("_rare", "_popular", "_movie")
        )

    @cached_property
    def _popular_ids(self) -> DataFrame:
        fraction = min(1.0, MIN_ROWS_TO_PICK_POPULAR / self._by_movie.estimated_rows())
        sample = self._facts.select("movie_id").sample(fraction=fraction, seed=0)
        counts = sample.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id")
        return materialize(counts.limit(MAX_POPULAR_MOVIES).select("movie_id"))


def skew_aware_join(
    facts: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup_df``, salting hot keys where needed to avoid straggler tasks."""
    return SkewAwareLookup(facts, on).join(facts, lookup_df, how)


def skew_aware_join_all(
    facts: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join one lookup table per key column, detecting all hot keys on the original ``facts``."""
    joined = facts
    for key, lookup_df in lookups.items():
        joined = SkewAwareLookup(facts, key).join(joined, lookup_df, how)
    return joined
