"""Incrementally maintain the latest rating per user-movie pair and movie totals from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import STATUS_OK, PAIR_KEY, RATING_COLUMNS, event_status
from reelwise.operators.feed import (
    RATING_SUM_TYPE,
    add_to_totals,
    get_latest_events,
    compute_movie_deltas,
    compute_pair_changes,
    build_initial_pair_state,
)
from reelwise.sources.deliveries import N_DELIVERIES, split_by_arrival_time
from reelwise.sources.published import Table, merge_all
from reelwise.sources.scratch import materialize, scratch_scope


class CurrentRatings:
    """The ``pairs``, ``quarantine`` and ``movie_totals`` tables in an output directory.

    Every step is idempotent, so an interrupted job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.pairs = Table(spark, f"{output}/pairs", key=PAIR_KEY, bucketed=True)
        self.quarantine = Table(spark, f"{output}/quarantine", key=["event_id"])
        self.movie_totals = Table(
            spark,
            f"{output}/movie_totals",
            key=["movie_id"],
            schema=f"movie_id bigint, n_ratings bigint, stars {RATING_SUM_TYPE}",
            bucketed=True,
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize ``pairs`` from valid ``ratings`` if the table does not exist yet."""
        if not self.pairs.version():
            self.pairs.replace(build_initial_pair_state(ratings))

    def merge(self, events: DataFrame) -> None:
        """Upsert a batch of feed events into ``pairs`` and quarantine the invalid ones."""
        validated = events.withColumn("status", event_status())
        is_valid = F.col("status") == STATUS_OK
        with scratch_scope(events.sparkSession):
            # Materialize so Spark knows the batch size and can broadcast a small one in the join.
            latest_events = materialize(get_latest_events(validated.filter(is_valid)))
            changes = compute_pair_changes(
                self.pairs.find(latest_events), latest_events
            )
            merge_all(
                {
                    self.pairs: changes,
                    self.quarantine: validated.filter(~is_valid).distinct(),
                }
            )

    def refresh_movie_totals(self) -> None:
        """Apply the changes from each unprocessed version of ``pairs`` to the movie totals."""
        last_processed = self.movie_totals.notes().get("pairs_version", 0)
        for version in range(last_processed + 1, self.pairs.version() + 1):
            with scratch_scope(self.pairs.spark):
                deltas = materialize(compute_movie_deltas(self.pairs.changes(version)))
                totals = add_to_totals(
                    self.movie_totals.find(deltas), deltas, ["movie_id"]
                )
                self.movie_totals.merge(totals, notes={"pairs_version": version})

    def ratings(self) -> DataFrame:
        """Return the current non-null ratings, each with its source ``event_id``, if any."""
        return (
            self.pairs.read()
            .filter(F.isnotnull("rating"))
            .select(*RATING_COLUMNS, "event_id")
        )

    def movie_summary(self, version: int | None = None) -> DataFrame:
        """Return ``n_ratings`` and ``avg_rating`` per rated movie at a version (default: latest)."""
        totals = self.movie_totals.read(version).filter(F.col("n_ratings") > 0)
        mean = F.col("stars").cast("double") / F.col("n_ratings")
        return totals.select("movie_id", "n_ratings", mean.alias("avg_rating"))

    def movie_drift(self) -> DataFrame:
        """Return each movie's rating count and mean rating in the initial and latest versions."""
        before = self.movie_summary(version=1).toDF(
            "movie_id", "n_before", "avg_before"
        )
        after = self.movie_summary().toDF("movie_id", "n_after", "avg_after")
        return before.join(after, "movie_id", "full").fillna(0, ["n_before", "n_after"])


def run_feed_merge(
    ratings: DataFrame,
    feed: DataFrame,
    output: str,
    n_batches: int = N_DELIVERIES,
    with_movie_totals: bool = True,
) -> CurrentRatings:
    """Initialize from valid ``ratings``, then merge ``feed`` in batches by arrival time."""
    current = CurrentRatings(ratings.sparkSession, output)
    current.start_from(ratings)
    if with_movie_totals:
        current.refresh_movie_totals()
    for batch in split_by_arrival_time(feed, "received_at", n_batches):
        current.merge(batch)
        if with_movie_totals:
            current.refresh_movie_totals()
    return current
