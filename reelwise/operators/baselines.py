"""Mean-based baseline predictors for benchmarking factor models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.metrics import regression_metrics, sum_where
from reelwise.functions.ratings import week_start
from reelwise.functions.splits import COMPARISON_HOLDOUTS, N_FOLDS, Holdout
from reelwise.operators import grid_reports
from reelwise.operators.frames import aggregate_to_rows, make_struct, union_all
from reelwise.operators.joins import skew_aware_join
from reelwise.operators.splitting import has_status, held_out_with_means
from reelwise.sources.scratch import materialize

MEAN_PREDICTORS = ("global_mean", "movie_mean", "user_mean")
DAMPED_MEAN_GRID = {
    "damping": (0, 5, 25),
    "weight": (0.5, 0.75, 1.0),
    "min_support": (1, 10, 25),
}


def compare_mean_predictors(
    ratings: DataFrame, holdouts: Sequence[Holdout] = COMPARISON_HOLDOUTS
) -> DataFrame:
    """Evaluate the global, movie and user means on the held-out rows a factor model can score."""

    def build_metrics_row(label: str, predictor: str) -> Column:
        prediction = F.when(F.col("split") == label, F.col(predictor))
        label_cols = F.lit(label).alias("split_ratio"), F.lit(predictor).alias(
            "predictor"
        )
        return F.struct(*label_cols, *regression_metrics(prediction))

    train_filters = {holdout.label: holdout.trains() for holdout in holdouts}
    scorable = held_out_with_means(ratings, train_filters).filter(
        has_status("scorable")
    )
    rows = [
        build_metrics_row(label, predictor)
        for label in train_filters
        for predictor in MEAN_PREDICTORS
    ]
    return aggregate_to_rows(scorable, rows)


def cross_validate_damped_mean(
    ratings_with_folds: DataFrame, grid: Mapping[str, Sequence] = DAMPED_MEAN_GRID
) -> DataFrame:
    """Compute the ``cv_rmse`` of a damped movie mean for each parameter combination in ``grid``.

    Given the training folds' global mean g and a movie's count N and sum S, the prediction is
    ``g + weight * (S - N * g) / (N + damping)`` if N is at least ``min_support``, and g otherwise.
    It is constant per movie and fold, so the squared error follows from the ratings' count, mean
    and variance, and only those aggregates are expanded across the grid.
    """
    aggregates = F.count("*").alias("n"), F.sum("rating").alias("stars")
    fold_stats = materialize(
        ratings_with_folds.groupBy("movie_id", "fold").agg(
            *aggregates, F.var_pop("rating").alias("spread")
        )
    )
    train_filters = [F.col("fold") != fold for fold in range(N_FOLDS)]
    global_means = fold_stats.agg(
        F.array(
            *(
                F.try_divide(sum_where(cond, "stars"), sum_where(cond, "n"))
                for cond in train_filters
            )
        )
    )
    movie_window = Window.partitionBy("movie_id")
    fold_stats = fold_stats.withColumns(
        {
            "fit_n": F.sum("n").over(movie_window) - F.col("n"),
            "fit_stars": F.sum("stars").over(movie_window) - F.col("stars"),
            "overall": F.get(global_means.scalar(), "fold"),
        }
    )
    n = F.col("n")
    n_train = F.col("fit_n")
    global_mean = F.col("overall")
    bias = (
        F.col("weight")
        * (F.col("fit_stars") - n_train * global_mean)
        / (n_train + F.col("damping"))
    )
    prediction = F.when(n_train >= F.col("min_support"), global_mean + bias).otherwise(
        global_mean
    )
    squared_errors = n * (F.col("spread") + F.pow(F.col("stars") / n - prediction, 2))
    param_sets = F.array(
        *(make_struct(**params) for params in grid_reports.grid_points(grid))
    )
    return (
        fold_stats.filter(n_train > 0)
        .select("*", F.inline(param_sets))
        .groupBy(*grid, "fold")
        .agg(F.sqrt(F.sum(squared_errors) / F.sum(n)).alias("rmse"))
        .groupBy(*grid)
        .agg(F.avg("rmse").alias("cv_rmse"))
    )


def backtest_by_week(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each week's prediction error using the movie means as of the start of that week."""
    week = week_start("rated_at").alias("week_start")
    events = materialize(events.select("movie_id", "rating", week))
    # Exported ratings have a null week, which sorts before every week of the feed.
    weekly_totals = (
        union_all([ratings.select("movie_id", "rating"), events])
        .groupBy("movie_id", "week_start")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy(
        F.asc_nulls_first("week_start")
    )
    prior_weeks = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_mean = F.sum("stars").over(prior_weeks) / F.sum("n").over(prior_weeks)
    means = weekly_totals.select(
        "movie_id", "week_start", prior_mean.alias("prediction")
    )
    return (
        skew_aware_join(events, means, ["movie_id", "week_start"], "left")
        .groupBy("week_start")
        .agg(F.count("*").alias("n_events"), *regression_metrics())
    )
