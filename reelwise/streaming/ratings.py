"""Rating feed jobs: latest ratings, user profiles, daily distribution and trending movies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.metrics import percent
from reelwise.functions.ratings import DEFAULT_TOP_K, STATUS_OK, PAIR_KEY, event_status
from reelwise.operators.feed import (
    add_to_totals,
    get_valid_rating_events,
    latest_event,
    deduplicate_by_key,
    effective_rating,
)
from reelwise.operators.frames import union_all
from reelwise.operators.ordering import top_rows_per
from reelwise.operators.profile import (
    merge_rating_summaries,
    rating_summary_columns,
    aggregate_ratings_by,
)
from reelwise.sources.published import Table
from reelwise.streaming.job import StreamJob

LATE_AFTER_HOURS = 24
TRENDING_DAYS = 7


class LatestRatings(StreamJob):
    """Upserts the latest event per user-movie pair into ``pairs`` and quarantines invalid events.

    The latest events are held in streaming state, so a batch writes its changed pairs without
    reading the table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.pairs = self.table("pairs", key=tuple(PAIR_KEY))
        self.quarantine = self.table("quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        # Each invalid event gets its own group, so it reaches the sink exactly once.
        rejected_id = F.when(event_status() != STATUS_OK, F.col("event_id")).alias(
            "rejected_id"
        )
        return (
            deduplicate_by_key(stream, "event_id")
            .groupBy(*PAIR_KEY, rejected_id)
            .agg(F.count("*").alias("n_events"), latest_event().alias("event"))
        )

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        is_valid = F.isnull("rejected_id")
        valid_df = batch.filter(is_valid).select(*PAIR_KEY, "n_events", "event.*")
        rejected_df = batch.filter(~is_valid).select(*PAIR_KEY, "event.*")
        return {
            self.pairs: valid_df.select(
                *PAIR_KEY, "n_events", "event_id", "withdrawn", effective_rating()
            ),
            self.quarantine: rejected_df.withColumn("status", event_status()),
        }

    def result(self) -> DataFrame:
        return self.pairs.read()


class UserProfiles(StreamJob):
    """Maintains per-user rating statistics in ``profiles``, covering the export and the feed.

    Feed aggregates are held in streaming state and merged with the table's first version.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, ratings: DataFrame) -> None:
        super().__init__(spark, output)
        self.profiles = self.table("profiles", key=("user_id",), bucketed=True)
        if not self.profiles.version():
            n_new = F.lit(0).cast("bigint").alias("n_new")
            self.profiles.replace(
                ratings.groupBy("user_id").agg(n_new, *rating_summary_columns())
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            get_valid_rating_events(stream)
            .groupBy("user_id")
            .agg(*rating_summary_columns())
        )

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        def nest_stats(stats_df: DataFrame, alias: str) -> DataFrame:
            return stats_df.select("user_id", F.struct(*batch.columns[1:]).alias(alias))

        initial_df = self.profiles.find(batch, version=1)
        joined_df = nest_stats(batch, "new").join(
            nest_stats(initial_df, "old"), "user_id", "left"
        )
        n_new = F.col("new.n_ratings").alias("n_new")
        return {
            self.profiles: joined_df.select(
                "user_id", n_new, *merge_rating_summaries("new", "old")
            )
        }

    def result(self) -> DataFrame:
        return self.profiles.read()


class DailyDistribution(StreamJob):
    """Maintains the daily ``distribution`` of on-time ratings; late ones go to ``late_events``.

    Lateness is based on each event's own event time and arrival time. Unlike a watermark, this is
    deterministic regardless of ordering and batch boundaries.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.distribution = self.table(
            "distribution",
            key=("rated_day", "rating"),
            schema="rated_day date, rating double, n_ratings bigint, n_late bigint, pct double",
        )
        self.late_events = self.table("late_events")

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_rating_events(stream)

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        deadline = F.col("rated_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
        is_late = F.col("received_at") > deadline
        batch_counts = batch.groupBy(
            F.to_date("rated_at").alias("rated_day"), "rating"
        ).agg(
            F.count_if(~is_late).alias("n_ratings"), F.count_if(is_late).alias("n_late")
        )
        stored_counts = self.distribution.find(batch_counts, on=["rated_day"])
        counts = add_to_totals(stored_counts, batch_counts, self.distribution.key)
        daily_totals = counts.groupBy("rated_day").agg(
            F.sum("n_ratings").alias("on_time")
        )
        distribution_df = counts.join(daily_totals, "rated_day").select(
            *counts.columns, percent(F.col("n_ratings"), F.col("on_time")).alias("pct")
        )
        return {
            self.distribution: distribution_df,
            self.late_events: batch.filter(is_late),
        }

    def result(self) -> DataFrame:
        return self.distribution.read()


class TrendingMovies(StreamJob):
    """Maintains ``lists`` of the most rated movies per window, with windows sliding by one day.

    Counts only increase, so a movie can enter a list only in a batch that changes its count. It is
    therefore enough to re-rank the stored list together with the updated counts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: int = TRENDING_DAYS,
        length: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, output)
        self.days = days
        self.length = length
        self.lists = self.table(
            "lists",
            key=("window_start", "place"),
            schema=(
                "window_start date, place int, movie_id bigint, n_ratings bigint, avg_rating double"
            ),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        rated_day = F.to_date("rated_at")
        starts = F.array(
            *(F.date_sub(rated_day, offset) for offset in range(self.days))
        )
        windowed_df = get_valid_rating_events(stream).withColumn(
            "window_start", F.explode(starts)
        )
        return aggregate_ratings_by(windowed_df, "window_start", "movie_id")

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        stored_df = self.lists.find(batch, on=["window_start"])
        unchanged_df = stored_df.join(
            batch, ["window_start", "movie_id"], "left_anti"
        ).drop("place")
        order_by = [F.desc("n_ratings"), "movie_id"]
        ranked_df = top_rows_per(
            union_all([batch, unchanged_df]), ["window_start"], self.length, order_by
        )
        return {self.lists: ranked_df.select(stored_df.columns)}

    def result(self) -> DataFrame:
        return self.lists.read()
