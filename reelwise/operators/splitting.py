"""Train/test splits, cross-validation folds and cold-start statistics for evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import percent
from reelwise.functions.ratings import PAIR_KEY
from reelwise.functions.splits import (
    COMPARISON_HOLDOUTS,
    N_FOLDS,
    DEFAULT_HOLDOUT,
    Holdout,
)
from reelwise.operators.frames import aggregate_to_rows, make_struct
from reelwise.operators.joins import skew_aware_join_all

# Maps a held-out rating's status to (user is in the training set, movie is in the training set).
COLD_START_STATUS = {
    "scorable": (True, True),
    "cold_user": (False, True),
    "cold_movie": (True, False),
    "cold_both": (False, False),
}


def side_column(holdout: Holdout) -> str:
    """Return the name of the column that `with_split_labels` adds for a split."""
    return f"split_{holdout.train_percent}"


def with_split_labels(
    ratings: DataFrame, holdouts: Sequence[Holdout] = COMPARISON_HOLDOUTS
) -> DataFrame:
    """Add one column per split, labelling each row as ``train`` or ``test``."""
    return ratings.withColumns(
        {side_column(holdout): holdout.side() for holdout in holdouts}
    )


def train_test_split(
    ratings: DataFrame, holdout: Holdout
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and test sets."""
    return ratings.filter(holdout.trains()), ratings.filter(~holdout.trains())


def assign_pair_splits(ratings: DataFrame, holdout: Holdout) -> DataFrame:
    """Return each distinct user-movie pair with its row count and train/test label."""
    pairs = ratings.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_rows"))
    return pairs.withColumn("side", holdout.side())


def assign_training_folds(
    ratings: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return the training rows with a cross-validation ``fold`` column."""
    return ratings.filter(holdout.trains()).withColumn("fold", holdout.fold())


def compute_split_sizes(
    ratings: DataFrame, holdouts: Sequence[Holdout] = COMPARISON_HOLDOUTS
) -> DataFrame:
    """Count the training and test rows in each split."""
    rows = [
        make_struct(
            split_ratio=holdout.label,
            train_count=F.count_if(holdout.trains()),
            test_count=F.count_if(~holdout.trains()),
        )
        for holdout in holdouts
    ]
    return aggregate_to_rows(ratings, rows)


def held_out_with_means(
    ratings: DataFrame, train_filters: Mapping[object, Column]
) -> DataFrame:
    """Return each split's held-out rows with the mean ratings of its training set.

    ``train_filters`` maps a split's name to the predicate that selects its training rows. The
    result has ``split``, ``rating``, ``global_mean``, ``user_mean`` and ``movie_mean``; a mean is
    null if it has no training rows. All splits share one aggregation and one join per entity (user
    and movie).
    """
    means = F.array(
        *(
            F.avg(F.when(condition, F.col("rating")))
            for condition in train_filters.values()
        )
    )
    train_flags = F.array(*train_filters.values())
    means_by_key = {
        f"{entity}_id": ratings.groupBy(f"{entity}_id").agg(
            means.alias(f"{entity}_means")
        )
        for entity in ("user", "movie")
    }
    return (
        skew_aware_join_all(
            ratings.filter(F.array_contains(train_flags, False)), means_by_key
        )
        .select("*", F.posexplode(train_flags).alias("at", "trains"))
        .filter(~F.col("trains"))
        .select(
            F.get(F.lit(list(train_filters)), "at").alias("split"),
            "rating",
            F.get(ratings.agg(means).scalar(), "at").alias("global_mean"),
            F.get("user_means", "at").alias("user_mean"),
            F.get("movie_means", "at").alias("movie_mean"),
        )
    )


def has_status(status: str) -> Column:
    """Return a predicate matching `held_out_with_means` rows with the given cold-start status."""
    user_in_train, movie_in_train = COLD_START_STATUS[status]
    return (F.isnotnull("user_mean") == user_in_train) & (
        F.isnotnull("movie_mean") == movie_in_train
    )


def summarize_cold_start_loss(
    ratings: DataFrame, holdouts: Sequence[Holdout] = COMPARISON_HOLDOUTS
) -> DataFrame:
    """Return the count and percentage of each split's test rows by cold-start status."""

    def build_status_row(label: str, status: str) -> Column:
        in_split = F.col("split") == label
        n_rows = F.count_if(in_split & has_status(status))
        pct = percent(n_rows, F.count_if(in_split))
        return make_struct(split_ratio=label, status=status, n_rows=n_rows, pct=pct)

    train_filters = {holdout.label: holdout.trains() for holdout in holdouts}
    rows = [
        build_status_row(label, status)
        for label in train_filters
        for status in COLD_START_STATUS
    ]
    return aggregate_to_rows(held_out_with_means(ratings, train_filters), rows)


def summarize_folds(ratings_with_folds: DataFrame) -> DataFrame:
    """Return each fold's validation, training and scorable row counts, and its mean rating.

    A row is scorable if both its user and its movie appear in the other folds.
    """

    def build_fold_row(fold: int) -> Column:
        in_fold = F.col("split") == fold
        return make_struct(
            fold=fold,
            n_validation=F.count_if(in_fold),
            n_fit=F.count_if(~in_fold),
            n_scorable=F.count_if(in_fold & has_status("scorable")),
            avg_rating=F.avg(F.when(in_fold, F.col("rating"))),
        )

    train_filters = {fold: F.col("fold") != fold for fold in range(N_FOLDS)}
    return aggregate_to_rows(
        held_out_with_means(ratings_with_folds, train_filters),
        map(build_fold_row, train_filters),
    )


def get_target_status(
    targets: DataFrame, ratings: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return each target user's ``n_ratings``, ``avg_rating`` and training-set ``status``.

    The status is ``no_history``, ``not_in_train`` or ``ok``.
    """
    user_stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.when(F.bool_or(holdout.trains()), "ok")
        .otherwise("not_in_train")
        .alias("status"),
    )
    target_status = targets.join(user_stats, "user_id", "left")
    return target_status.fillna({"status": "no_history", "n_ratings": 0})


def get_unserved_targets(target_status: DataFrame) -> DataFrame:
    """Return the users from `get_target_status` who get no recommendations, with the reason."""
    unserved = target_status.filter(F.col("status") != "ok")
    return unserved.select("user_id", F.col("status").alias("reason"), "n_ratings")
