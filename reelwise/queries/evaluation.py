"""Evaluation metrics for the saved model's rating predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import evaluation
from reelwise.plans.assessment import run_scoring
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    ACTIVITY_BAND_VALUES,
    MAE,
    PREDICTIONS_CTE,
    RMSE,
    confusion_metrics_sql,
)
from reelwise.sources.scratch import new_folder


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rating predictions with actual and predicted relevance labels."""
    ratings = inputs.ratings(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return run_scoring(ratings, model, new_folder(spark, "scoring"))


SAVED_MODEL_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT *, (rating >= 3)::INT AS actual, (prediction >= 3)::INT AS predicted FROM predicted
"""


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSE, RMSE, MAE, precision, recall and F1, one metric per row."""
    return evaluation.summary_table(
        evaluation.all_metrics(inputs.load_predictions(spark, data_dir))
    )


METRIC_SUMMARY_SQL = f"""
WITH {PREDICTIONS_CTE}, totals AS (SELECT {RMSE} AS rmse, {MAE} AS mae, {confusion_metrics_sql()} FROM predicted)
SELECT unnest(['MSE', 'RMSE', 'MAE']) AS metric, unnest([rmse * rmse, rmse, mae]) AS metric_value,
    'Regression' AS metric_type
FROM totals
UNION ALL
SELECT unnest(['Precision', 'Recall', 'F1 Score']),
    unnest([precision_score, recall_score, f1_score]), 'Classification'
FROM totals
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of actual vs. predicted relevance, with row and column totals."""
    return evaluation.confusion_table(
        evaluation.all_metrics(inputs.load_predictions(spark, data_dir))
    )


CONFUSION_MATRIX_SQL = f"""
WITH {PREDICTIONS_CTE}, labels(label) AS (VALUES ('positive'), ('negative'), ('all'))
SELECT a.label AS actual, p.label AS predicted, (
    SELECT count(*) FROM predicted
    WHERE a.label IN ('all', if(rating >= 3, 'positive', 'negative'))
        AND p.label IN ('all', if(prediction >= 3, 'positive', 'negative'))) AS n_rows
FROM labels a, labels p
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 in 0.25-star steps to tune the recommendation threshold."""
    return evaluation.sweep_cutoffs(inputs.load_predictions(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT cutoff, {confusion_metrics_sql("cutoff")}
FROM (SELECT quarters / 4 AS cutoff FROM range(2, 21) steps(quarters)) LEFT JOIN predicted ON true
GROUP BY cutoff
"""


def relevance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and mean per-user ROC AUC for predicting relevance."""
    return evaluation.area_under_curve(inputs.load_predictions(spark, data_dir))


def _rank_sum_auc_sql(scope: str) -> str:
    return f"""
        SELECT count(*) FILTER (rating >= 3) AS liked, count(*) - liked AS other,
            (sum(mid_rank) FILTER (rating >= 3) - liked * (liked + 1) / 2)
                / nullif(liked * other, 0) AS area
        FROM (
            SELECT {scope} AS scope, rating, rank() OVER (PARTITION BY {scope} ORDER BY prediction)
                + (count(*) OVER (PARTITION BY {scope}, prediction) - 1) / 2 AS mid_rank
            FROM predicted)
        GROUP BY scope"""


RELEVANCE_AUC_SQL = f"""
WITH {PREDICTIONS_CTE}, overall AS ({_rank_sum_auc_sql("true")}), users AS ({_rank_sum_auc_sql("user_id")})
SELECT count(*) FILTER (rating >= 3) AS n_relevant, count(*) FILTER (rating < 3) AS n_other,
    (SELECT area FROM overall) AS auc, (SELECT count(area) FROM users) AS n_users,
    (SELECT avg(area) FROM users) AS mean_user_auc
FROM predicted
"""


def error_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error per activity band to check accuracy for low-activity users."""
    scored_ratings = inputs.saved_model(spark, data_dir).score(
        inputs.ratings(spark, data_dir)
    )
    return evaluation.error_by_band(scored_ratings)


ERROR_BY_ACTIVITY_BAND_SQL = f"""
WITH {PREDICTIONS_CTE}, users AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)
SELECT band,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM users WHERE n BETWEEN fewest AND most) AS n_ratings,
    count(prediction) AS n_scored, {RMSE} AS rmse, {MAE} AS mae
FROM {ACTIVITY_BAND_VALUES} LEFT JOIN (FROM predicted JOIN users USING (user_id)) ON n BETWEEN fewest AND most
GROUP BY band, fewest, most
"""


def error_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error per movie to find where the model over- or underpredicts."""
    return evaluation.error_per_movie(inputs.load_predictions(spark, data_dir))


ERROR_BY_MOVIE_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT movie_id, count(*) AS n_scored, avg(rating) AS avg_rating, avg(prediction) AS avg_predicted,
    {RMSE} AS rmse, {MAE} AS mae
FROM predicted GROUP BY movie_id HAVING count(*) >= 10
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean actual and predicted ratings in half-star prediction bins."""
    return evaluation.calibration(inputs.load_predictions(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT greatest(0, least(5, floor(prediction * 2) / 2)) AS predicted_level, count(*) AS n_rows,
    avg(prediction) AS avg_predicted, avg(rating) AS avg_rating,
    avg((rating >= 3)::INT) AS relevant_share
FROM predicted GROUP BY predicted_level
"""


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE with a 95% confidence interval to distinguish real differences from noise."""
    return evaluation.rmse_interval(inputs.load_predictions(spark, data_dir))
