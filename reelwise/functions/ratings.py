"""Rating scale constants and validation rules for ratings and feed events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR_KEY, "rating"]

# Valid range in stars, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
RELEVANCE_THRESHOLD = 3.0

# Minimum ratings for a movie's statistics to be reliable, and the default top-k size.
MIN_SUPPORT = 10
DEFAULT_TOP_K = 10

# User activity bands by rating count; both bounds are inclusive.
ACTIVITY_BANDS = {
    "light": (1, 20),
    "moderate": (21, 50),
    "active": (51, 100),
    "super": (101, 10000),
}

STATUS_OK = "ok"


def is_in_rating_range(rating: Column) -> Column:
    """Check that a rating is in range. NaN fails because Spark orders it above every number."""
    return rating.between(MIN_RATING, MAX_RATING)


def has_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Check for non-null ids and an in-range rating; simple enough for predicate pushdown."""
    return has_ids() & is_in_rating_range(F.col("rating"))


def rating_status() -> Column:
    """Return ``ok`` for a valid row, otherwise its first validation failure."""
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~is_in_rating_range(F.col("rating")), "off_scale")
        .otherwise(STATUS_OK)
    )


def event_status() -> Column:
    """Return :func:`rating_status` for a feed event; deletes (``withdrawn``) need no rating."""
    return F.when(has_ids() & F.col("withdrawn"), STATUS_OK).otherwise(rating_status())


def explode_sides() -> Column:
    """Unpivot each row into two ``(side, source_id)`` rows: one for the user, one for the movie."""
    return F.stack(
        F.lit(2), F.lit("user"), F.col("user_id"), F.lit("movie"), F.col("movie_id")
    ).alias("side", "source_id")


def week_start(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the Monday of its week."""
    return F.trunc(F.to_date(timestamp_col), "week")


def format_rating(rating: Column) -> Column:
    """Format an in-range rating to one decimal place, rounding exact halves to even.

    Spark's rounding functions use the shortest decimal representation, so they treat 4.35 as a tie
    even though its stored value is slightly lower. Every in-range double is an integer multiple
    of 2**-53, which allows exact rounding with 64-bit integers.
    """
    scaled_tenths = (rating * float(2**53)).cast("bigint") * 10
    is_odd = F.shiftright(scaled_tenths, 53) % 2
    tenths = F.shiftright(scaled_tenths + (2**52 - 1) + is_odd, 53)
    return (tenths / 10).cast("string")


def to_decimal_rating(rating: Column) -> Column:
    """Cast a rating to decimal so totals stay exact when ratings are later subtracted."""
    return rating.cast("decimal(17, 16)")
