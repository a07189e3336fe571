"""Measure whether users went on to rate the movies recommended to them.

Joining requests to events would pair every request of a shared account with all its events.
Instead, both are unioned into one timeline per user, and each request reads the running totals at
the start and end of its follow-up window.

To count hits, positions in a user's ranking are grouped as in a Fenwick tree: *span* s ends at
position s and its length is the lowest set bit of s. Any top-k list decomposes into a few spans,
and each event belongs to a few, so the cost is near-linear regardless of the requested lengths.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import PAIR_KEY, to_decimal_rating
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.feed import deduplicate_by_key
from reelwise.operators.frames import make_struct, union_all
from reelwise.operators.joins import skew_aware_join
from reelwise.operators.ordering import with_running_totals
from reelwise.operators.serving import requested_length
from reelwise.operators.vector_search import flatten
from reelwise.sources.scratch import materialize

FOLLOW_UP_DAYS = 7
# Sentinel span that contains every event, whether or not its movie was recommended.
ALL_EVENTS_SPAN = 0


def compute_follow_up_metrics(
    requests: DataFrame,
    events: DataFrame,
    model: FactorModel,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compute event and hit metrics over the ``days`` following each personalized request."""
    valid_requests = requests.withColumn("length", requested_length()).filter(
        F.col("length") >= 1
    )
    personalized = skew_aware_join(
        valid_requests, model.users.select("user_id"), "user_id", "left_semi"
    )
    valid_requests = materialize(deduplicate_by_key(personalized, "request_id"))
    # Boundary rows sort before events with the same timestamp, so they total strictly earlier ones.
    timeline = with_running_totals(
        union_all(
            [
                _explode_events_by_span(events, valid_requests, model),
                _build_window_boundaries(valid_requests, days),
            ]
        ),
        {"n": F.col("n"), "stars": F.zeroifnull("stars")},
        order=["moment", "n", "id"],
        within=["user_id", "span"],
    )

    def sum_in_window(total_col: str, span_filter: Column) -> Column:
        signed_total = F.when(F.col("is_end"), F.col(total_col)).otherwise(
            -F.col(total_col)
        )
        return F.sum(F.when(span_filter, signed_total))

    is_recommended = F.col("span") != ALL_EVENTS_SPAN
    n_hits = sum_in_window("running_n", is_recommended)
    hit_rating_sum = sum_in_window("running_stars", is_recommended).cast("double")
    return (
        timeline.filter(F.isnotnull("is_end"))
        .groupBy(F.col("id").alias("request_id"))
        .agg(
            sum_in_window("running_n", ~is_recommended).alias("n_events"),
            n_hits.alias("n_hits"),
            F.try_divide(hit_rating_sum, n_hits).alias("avg_hit_rating"),
        )
    )


def _explode_events_by_span(
    events: DataFrame, requests: DataFrame, model: FactorModel
) -> DataFrame:
    """Return one row per event and containing span for the users in ``requests``."""
    max_lengths = requests.groupBy("user_id").agg(F.max("length").alias("longest"))
    filtered_model = replace(model, users=model.users.join(max_lengths, "user_id"))
    positions = flatten(materialize(filtered_model.recommend(F.col("longest")))).select(
        *PAIR_KEY, "place"
    )
    requester_events = materialize(skew_aware_join(events, max_lengths, "user_id"))
    return skew_aware_join(requester_events, positions, PAIR_KEY, "left").select(
        "user_id",
        F.explode(_spans_containing(F.col("place"), F.col("longest"))).alias("span"),
        F.col("rated_at").alias("moment"),
        F.lit(1).alias("n"),
        F.col("event_id").alias("id"),
        to_decimal_rating(F.col("rating")).alias("stars"),
    )


def _build_window_boundaries(requests: DataFrame, days: int) -> DataFrame:
    """Build the follow-up window's start and end rows for each request and span of its list."""
    start = F.col("requested_at")
    boundaries = F.array(
        make_struct(moment=start, is_end=False),
        make_struct(moment=start + F.make_dt_interval(F.lit(days)), is_end=True),
    )
    return requests.withColumn(
        "span", F.explode(_spans_covering(F.col("length")))
    ).select(
        "user_id",
        "span",
        F.inline(boundaries),
        F.lit(0).alias("n"),
        F.col("request_id").alias("id"),
    )


def _spans(span_for_width: Callable[[Column], Column], max_length: Column) -> Column:
    """Return `ALL_EVENTS_SPAN` and the distinct spans up to ``max_length`` for power-of-two widths."""
    widths = F.slice(
        F.lit([2**bit for bit in range(32)]), 1, F.length(F.bin(max_length))
    )
    spans = F.filter(
        F.transform(widths, span_for_width), lambda span: span <= max_length
    )
    return F.array_union(F.lit([ALL_EVENTS_SPAN]), spans)


def _spans_containing(position: Column, max_length: Column) -> Column:
    """Return the spans containing ``position`` by rounding it up to a multiple of each width."""
    return _spans(lambda width: position + F.pmod(-position, width), max_length)


def _spans_covering(length: Column) -> Column:
    """Return disjoint spans covering 1 to ``length`` by rounding it down to a multiple of each width."""
    return _spans(lambda width: length - length % width, length)
