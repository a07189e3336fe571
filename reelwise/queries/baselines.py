"""Train/test splits, cross-validation folds and baseline predictor evaluation."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.ratings import RATING_COLUMNS
from reelwise.functions.splits import Holdout
from reelwise.operators import baselines, grid_reports, splitting
from reelwise.operators.baselines import DAMPED_MEAN_GRID
from reelwise.operators.biases import fit_user_and_movie_biases
from reelwise.operators.neighborhood import predict_from_neighbors
from reelwise.operators.quality import collapse_pairs
from reelwise.plans.preparation import publish_folds, publish_splits
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    EVENTS_CTE,
    MAE,
    SPLIT_RATIO_VALUES,
    RMSE,
    TARGETS_CTE,
    VALID_RATINGS_CTE,
)
from reelwise.sources.scratch import materialize, new_folder

SPLIT_SEED = 42
COMPARED_DECIMALS = 6


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 70/30 and 80/20 splits and return each rating with both train/test labels."""
    return publish_splits(inputs.ratings(spark, data_dir), new_folder(spark, "splits"))


HOLDOUT_SPLIT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, if(digit < 7, 'train', 'test') AS split_70,
    if(digit < 8, 'train', 'test') AS split_80
FROM valid
"""


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign user-movie pairs to a seeded random 80/20 split, independent of partitioning."""
    return splitting.assign_pair_splits(
        inputs.ratings(spark, data_dir), Holdout(seed=SPLIT_SEED)
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three folds of the training set and report the scorable row count per fold."""
    return publish_folds(inputs.ratings(spark, data_dir), new_folder(spark, "folds"))


CROSS_VALIDATION_FOLDS_SQL = f"""
WITH {VALID_RATINGS_CTE}, train AS (SELECT * FROM valid WHERE digit < 8), marked AS (
    SELECT fold, rating,
        EXISTS (FROM train o WHERE o.user_id = t.user_id AND o.fold <> t.fold)
        AND EXISTS (FROM train o WHERE o.movie_id = t.movie_id AND o.fold <> t.fold) AS scorable
    FROM train t)
SELECT fold, count(rating) AS n_validation, (SELECT count(*) FROM train) - count(rating) AS n_fit,
    count(*) FILTER (scorable) AS n_scorable, avg(rating) AS avg_rating
FROM (VALUES (0), (1), (2)) folds(fold) LEFT JOIN marked USING (fold) GROUP BY fold
"""


def split_cold_start_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test ratings per split whose user or movie is missing from the training set."""
    return splitting.summarize_cold_start_loss(inputs.ratings(spark, data_dir))


_HELD_OUT = f"""{VALID_RATINGS_CTE}, held_out AS (
    SELECT split_ratio, rating,
        avg(trained) OVER (PARTITION BY split_ratio) AS global_mean,
        avg(trained) OVER (PARTITION BY split_ratio, user_id) AS user_mean,
        avg(trained) OVER (PARTITION BY split_ratio, movie_id) AS movie_mean
    FROM (SELECT *, if(digit < cut, rating, NULL) AS trained FROM valid, {SPLIT_RATIO_VALUES})
    QUALIFY digit >= cut)"""

SPLIT_COLD_START_LOSS_SQL = f"""
WITH {_HELD_OUT}, counts AS (
    SELECT split_ratio, status, (
        SELECT count(*) FROM held_out h
        WHERE h.split_ratio = ratios.split_ratio
            AND (user_mean IS NULL) = lacks_user AND (movie_mean IS NULL) = lacks_movie) AS n_rows
    FROM {SPLIT_RATIO_VALUES}, (VALUES ('scorable', false, false), ('cold_user', true, false),
        ('cold_movie', false, true), ('cold_both', true, true)) s(status, lacks_user, lacks_movie))
SELECT *, 100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY split_ratio), 0) AS pct FROM counts
"""


def cold_start_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target users missing from the 80% training split, with the cold-start reason."""
    targets = inputs.targets(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    return splitting.get_unserved_targets(splitting.get_target_status(targets, ratings))


COLD_START_TARGETS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TARGETS_CTE}
SELECT user_id, if(count(rating) = 0, 'no_history', 'not_in_train') AS reason,
    count(rating) AS n_ratings
FROM targets LEFT JOIN valid USING (user_id)
GROUP BY user_id HAVING count(*) FILTER (digit < 8) = 0
"""


def mean_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the global, movie and user mean baselines on both splits."""
    return baselines.compare_mean_predictors(inputs.ratings(spark, data_dir))


MEAN_BASELINE_COMPARISON_SQL = f"""
WITH {_HELD_OUT}, guesses AS (
    SELECT * FROM (FROM held_out WHERE user_mean IS NOT NULL AND movie_mean IS NOT NULL)
    UNPIVOT (prediction FOR predictor IN (global_mean, movie_mean, user_mean)))
SELECT split_ratio, predictor, count(prediction) AS n_scored, {RMSE} AS rmse, {MAE} AS mae
FROM (FROM {SPLIT_RATIO_VALUES}, (VALUES ('global_mean'), ('movie_mean'), ('user_mean')) p(predictor))
LEFT JOIN guesses USING (split_ratio, predictor) GROUP BY ALL
"""


def _cross_validate_damped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    train_folds = splitting.assign_training_folds(inputs.ratings(spark, data_dir))
    return baselines.cross_validate_damped_mean(train_folds)


def baseline_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 27 parameter combinations of the damped movie mean by cross-validated RMSE."""
    cv_results = _cross_validate_damped_mean(spark, data_dir)
    return grid_reports.ranked(cv_results, list(DAMPED_MEAN_GRID), COMPARED_DECIMALS)


_SEARCH = f"""{VALID_RATINGS_CTE}, train AS (SELECT * FROM valid WHERE digit < 8),
fitting AS (
    SELECT f.fold, movie_id, rating, avg(rating) OVER (PARTITION BY f.fold) AS g
    FROM (VALUES (0), (1), (2)) f(fold) JOIN train ON train.fold <> f.fold),
movies AS (SELECT fold, movie_id, g, count(*) AS n, sum(rating) AS s FROM fitting GROUP BY ALL),
guesses AS (
    SELECT *, if(n >= min_support, g + weight * (s - n * g) / (n + damping), g) AS prediction
    FROM train JOIN movies USING (fold, movie_id), (VALUES (0), (5), (25)) d(damping),
        (VALUES (0.5::DOUBLE), (0.75), (1)) w(weight), (VALUES (1), (10), (25)) m(min_support)),
errors AS (
    SELECT damping, weight, min_support, avg(rmse) AS cv_rmse
    FROM (SELECT damping, weight, min_support, fold, {RMSE} AS rmse FROM guesses GROUP BY ALL)
    GROUP BY ALL),
ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY round(cv_rmse, 6), damping, weight, min_support)::INT AS place,
        round(cv_rmse, 6) = min(round(cv_rmse, 6)) OVER () AS is_best
    FROM errors)"""

BASELINE_GRID_SEARCH_SQL = f"WITH {_SEARCH} SELECT * FROM ranked"


def baseline_best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best and five worst parameter combinations of the damped movie mean."""
    return grid_reports.best_and_worst(baseline_grid_search(spark, data_dir))


BASELINE_BEST_AND_WORST_SQL = f"""
WITH {_SEARCH}
SELECT if(place <= 5, 'best', 'worst') AS standing, * FROM ranked WHERE place NOT BETWEEN 6 AND 22
"""


def baseline_parameter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the damped movie mean's RMSE per parameter value and per (damping, weight) pair."""
    groupings = [*([name] for name in DAMPED_MEAN_GRID), ["damping", "weight"]]
    return grid_reports.parameter_impact(
        _cross_validate_damped_mean(spark, data_dir), groupings
    )


BASELINE_PARAMETER_IMPACT_SQL = f"""
WITH {_SEARCH}
SELECT label, avg(cv_rmse) AS avg_rmse
FROM errors, unnest([
    printf('damping=%d', damping), printf('weight=%g', weight),
    printf('min_support=%d', min_support), printf('damping=%d,weight=%g', damping, weight)
]) labels(label)
GROUP BY label
"""


def baseline_error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the damped movie mean's RMSE into a weight-by-damping matrix for a heat map."""
    cv_results = _cross_validate_damped_mean(spark, data_dir)
    return grid_reports.error_matrix(
        cv_results, "weight", "damping", DAMPED_MEAN_GRID["damping"]
    )


BASELINE_ERROR_MATRIX_SQL = f"""
WITH {_SEARCH}
SELECT weight, avg(cv_rmse) FILTER (damping = 0) AS damping_0,
    avg(cv_rmse) FILTER (damping = 5) AS damping_5, avg(cv_rmse) FILTER (damping = 25) AS damping_25
FROM errors GROUP BY weight
"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie rating biases, each adjusted for the other."""
    return fit_user_and_movie_biases(inputs.ratings(spark, data_dir))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie mean baseline on each week of the feed, using only earlier ratings."""
    ratings = inputs.ratings(spark, data_dir)
    events = inputs.load_events(spark, data_dir)
    return baselines.backtest_by_week(ratings, events)


WEEKLY_BACKTEST_SQL = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE},
weekly AS (SELECT movie_id, rating, date_trunc('week', rated_at)::DATE AS week_start FROM given),
known AS (FROM weekly UNION ALL SELECT movie_id, rating, '-infinity'::DATE FROM valid),
guesses AS (
    SELECT *, (
        SELECT avg(k.rating) FROM known k
        WHERE k.movie_id = w.movie_id AND k.week_start < w.week_start) AS prediction
    FROM weekly w)
SELECT week_start, count(*) AS n_events, count(prediction) AS n_scored, {RMSE} AS rmse, {MAE} AS mae
FROM guesses GROUP BY week_start
"""


def neighbor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out 20% of user-movie pairs with item-based collaborative filtering."""
    pair_ratings = materialize(
        collapse_pairs(inputs.ratings(spark, data_dir)).select(*RATING_COLUMNS)
    )
    return predict_from_neighbors(*splitting.train_test_split(pair_ratings, Holdout()))


NEIGHBOR_PREDICTIONS_SQL = f"""
WITH {VALID_RATINGS_CTE}, pairs AS (
    SELECT user_id, movie_id, digit, avg(rating) AS rating FROM valid GROUP BY ALL),
train AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS mean, rating - mean AS deviation
    FROM pairs WHERE digit < 8),
movies AS (
    SELECT movie_id, min(mean) AS mean, sqrt(sum(deviation ** 2)) AS norm FROM train GROUP BY ALL),
neighbors AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
        round(sum(a.deviation * b.deviation) / nullif(min(x.norm * y.norm), 0), 9) AS similarity
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    JOIN movies x ON x.movie_id = a.movie_id JOIN movies y ON y.movie_id = b.movie_id
    GROUP BY ALL HAVING count(*) >= 10 AND similarity > 0),
test AS (FROM pairs SEMI JOIN train USING (user_id) WHERE digit >= 8),
taken AS (
    SELECT t.user_id, t.movie_id, similarity, deviation
    FROM test t JOIN train own USING (user_id)
    JOIN neighbors n ON n.movie_id = t.movie_id AND n.similar_id = own.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY t.user_id, t.movie_id ORDER BY similarity DESC, similar_id) <= 20)
SELECT user_id, movie_id, rating, count(similarity)::INT AS n_neighbors,
    min(mean) + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS prediction
FROM test JOIN movies USING (movie_id) LEFT JOIN taken USING (user_id, movie_id) GROUP BY ALL"""
