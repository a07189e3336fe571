"""Regression and classification metrics over the ``rating`` and ``prediction`` columns.

All are plain aggregate expressions, so they can be computed in one pass with map-side aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.ratings import RELEVANCE_THRESHOLD


def _residual(prediction: Column | str, label_col: str = "rating") -> Column:
    return F.col(label_col) - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def squared_error(
    prediction: Column | str = "prediction", label_col: str = "rating"
) -> Column:
    """Return the per-row squared error."""
    error = _residual(prediction, label_col)
    return error * error


def mse(prediction: Column | str = "prediction", label_col: str = "rating") -> Column:
    """Return the mean squared error, or null for empty input."""
    return F.avg(squared_error(prediction, label_col))


def rmse(prediction: Column | str = "prediction", label_col: str = "rating") -> Column:
    """Return the root mean squared error, or null for empty input."""
    return F.sqrt(mse(prediction, label_col))


def mae(prediction: Column | str = "prediction") -> Column:
    """Return the mean absolute error, or null for empty input."""
    return F.avg(F.abs(_residual(prediction)))


def regression_metrics(prediction: Column | str = "prediction") -> list[Column]:
    """Return ``n_scored``, ``rmse`` and ``mae`` over rows with a non-null prediction."""
    return [
        F.count(prediction).alias("n_scored"),
        rmse(prediction).alias("rmse"),
        mae(prediction).alias("mae"),
    ]


def confusion_counts(threshold: float = RELEVANCE_THRESHOLD) -> list[Column]:
    """Return ``tp``, ``fp``, ``tn`` and ``fn``; values at or above ``threshold`` are positive."""
    relevant = F.col("rating") >= threshold
    positive = F.col("prediction") >= threshold
    return [
        F.count_if(relevant & positive).alias("tp"),
        F.count_if(~relevant & positive).alias("fp"),
        F.count_if(~relevant & ~positive).alias("tn"),
        F.count_if(relevant & ~positive).alias("fn"),
    ]


def classification_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the confusion counts; undefined metrics are 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision_score": zero_if_null(F.try_divide(tp, tp + fp)),
        "recall_score": zero_if_null(F.try_divide(tp, tp + fn)),
        "f1_score": zero_if_null(F.try_divide(2 * tp, 2 * tp + fp + fn)),
    }


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over rows matching ``condition``; return 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(value_col))))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)
