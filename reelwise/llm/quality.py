"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses a document's content view and another its page view. In each
round, both score all unlabelled documents, and each model's most confident predictions become
pseudo-labels for the other. Finally, both are calibrated on held-out labels and their log odds are
averaged.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches, to_arrow_array
from reelwise.llm.labelled import select_binary_labels, sample_labels
from reelwise.llm.quality_views import VIEWS, build_quality_views, view_to_matrix
from reelwise.operators.ordering import top_rows_per
from reelwise.sources.scratch import materialize

MAX_TRAINING_DOCS = 20_000
CO_TRAINING_ROUNDS = 3
PSEUDO_LABELS_PER_CLASS = 500
PSEUDO_LABEL_CONFIDENCE = 0.95
PRESELECTION_BUCKETS = 256
QUALITY_THRESHOLD = 0.5
CALIBRATION_MODULUS = 5
L2_PENALTY = 0.005
CALIBRATION_PENALTY = 1.0
NEWTON_STEPS = 25

_LOG_ODDS_SCHEMA = ", ".join(f"{view}_log_odds double" for view in VIEWS)


class LinearModel(NamedTuple):
    """A linear model of log odds over a view's features. The default predicts log odds of 0."""

    weights: np.ndarray | float = 0.0
    bias: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.bias


class QualityModel(NamedTuple):
    """The calibrated model for each view and the number of pseudo-labels it was trained on."""

    models: dict[str, LinearModel]
    n_pseudo_labels: dict[str, int]

    def score(
        self, views: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``score``, ``kept`` and per-view scores for `build_quality_views` rows."""
        log_odds = {view: F.col(f"{view}_log_odds") for view in VIEWS}
        combined = 1 / (1 + F.exp(-sum(log_odds.values()) / len(VIEWS)))
        score = F.when(F.col("has_words"), combined).otherwise(0.0)
        return _with_log_odds(views, self.models).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).alias("kept"),
            *(
                (1 / (1 + F.exp(-logit))).alias(f"{view}_score")
                for view, logit in log_odds.items()
            ),
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    threshold: float = QUALITY_THRESHOLD,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``kept``, ``content_score`` and ``page_score`` for every row.

    The score is the probability of label 1, and ``kept`` is true at or above ``threshold``. Rows
    are not deduplicated, and text without words scores 0. If no label is 0 or 1, all other texts
    score 0.5; if the labels contain only one class, they are assigned to that class.
    """
    views = materialize(build_quality_views(docs))
    model = co_train(
        views, select_binary_labels(labels, label_column), max_training_docs
    )
    return model.score(views, threshold)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    rounds: int = CO_TRAINING_ROUNDS,
    per_class: int = PSEUDO_LABELS_PER_CLASS,
) -> QualityModel:
    """Co-train on materialized `build_quality_views` output and `select_binary_labels` labels.

    Each model is trained on at most ``max_training_docs`` labelled documents, plus at most
    ``per_class`` documents per class that the other view pseudo-labels in each round.
    """
    sampled_labels = sample_labels(
        labels.join(views, "doc_id", "left_semi"), max_training_docs
    )
    sample = _collect_examples(views.join(sampled_labels, "doc_id"))
    if not len(sample):
        return QualityModel(
            dict.fromkeys(VIEWS, LinearModel()), dict.fromkeys(VIEWS, 0)
        )
    is_held_out = np.arange(1, len(sample) + 1) % CALIBRATION_MODULUS == 0
    labelled = sample.filter(~is_held_out)
    held_out = sample.filter(is_held_out)

    unlabelled = materialize(
        views.filter("has_words").join(labels, "doc_id", "left_anti")
    )
    examples = dict.fromkeys(VIEWS, labelled)
    models = {view: _fit_view(examples[view], view) for view in VIEWS}
    for _ in range(rounds):
        pseudo_labels = _select_pseudo_labels(unlabelled, models, per_class)
        if not len(pseudo_labels):
            break
        for student in VIEWS:
            new_examples = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() != student
            ).drop_columns("teacher")
            examples[student] = pa.concat_tables(
                [examples[student], new_examples.cast(labelled.schema)]
            )
            models[student] = _fit_view(examples[student], student)
        used_ids = views.sparkSession.createDataFrame(pseudo_labels.select(["doc_id"]))
        unlabelled = unlabelled.join(F.broadcast(used_ids), "doc_id", "left_anti")

    calibrated = {view: _calibrate(models[view], held_out, view) for view in VIEWS}
    return QualityModel(
        calibrated, {view: len(examples[view]) - len(labelled) for view in VIEWS}
    )


def _collect_examples(df: DataFrame, *extra_keys: str) -> pa.Table:
    """Collect a bounded set of labelled rows in id order, deduplicated by id and ``extra_keys``."""
    deduplicated = df.groupBy("doc_id", *extra_keys).agg(
        F.min(F.struct("label", *VIEWS)).alias("row")
    )
    return (
        deduplicated.select("doc_id", *extra_keys, "row.*").toArrow().sort_by("doc_id")
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, LinearModel], per_class: int
) -> pa.Table:
    """Select the most confidently classified documents per ``teacher`` view and ``label``.

    Both views must agree, since one is often confident about an outlier whose defect its features
    do not capture.
    """
    views_agree = math.prod(F.col(f"{view}_log_odds") for view in VIEWS) > 0
    predictions = F.array(
        *(
            F.struct(F.lit(v).alias("teacher"), F.col(f"{v}_log_odds").alias("odds"))
            for v in VIEWS
        )
    )
    confident = (
        _with_log_odds(unlabelled, models)
        .filter(views_agree)
        .select("doc_id", *VIEWS, F.inline(predictions))
        .filter(
            F.abs("odds")
            >= math.log(PSEUDO_LABEL_CONFIDENCE / (1 - PSEUDO_LABEL_CONFIDENCE))
        )
        .withColumn("label", (F.col("odds") > 0).cast("int"))
    )
    order_by = [F.abs("odds").desc(), "doc_id"]
    group_keys = ["teacher", "label"]
    # Take the top k per bucket of partitions first, to bound the final stage for any task count.
    bucketed = confident.withColumn(
        "heat", F.spark_partition_id() % PRESELECTION_BUCKETS
    )
    candidates = top_rows_per(bucketed, [*group_keys, "heat"], per_class, order_by)
    return _collect_examples(
        top_rows_per(candidates, group_keys, per_class, order_by), "teacher"
    )


def _with_log_odds(views: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    add_log_odds = partial(_add_log_odds, dict(models))
    return views.mapInArrow(add_log_odds, f"{views.schema.toDDL()}, {_LOG_ODDS_SCHEMA}")


def _add_log_odds(models: dict[str, LinearModel], batches: Batches) -> Batches:
    for batch in batches:
        for view in VIEWS:
            log_odds = models[view].log_odds(view_to_matrix(batch[view]))
            batch = batch.append_column(f"{view}_log_odds", pa.array(log_odds))
        yield batch


def _fit_view(examples: pa.Table, view: str) -> LinearModel:
    return _fit_logistic_regression(
        view_to_matrix(to_arrow_array(examples[view])),
        examples["label"].to_numpy(),
        L2_PENALTY,
    )


def _calibrate(model: LinearModel, held_out: pa.Table, view: str) -> LinearModel:
    """Apply Platt scaling, regularized towards the identity to avoid overfitting to a few labels."""
    if not len(held_out):
        return model
    log_odds = model.log_odds(view_to_matrix(to_arrow_array(held_out[view])))
    labels = held_out["label"].to_numpy()
    correction = _fit_logistic_regression(
        log_odds[:, None], labels, CALIBRATION_PENALTY, start=log_odds
    )
    slope = 1 + correction.weights[0]
    return LinearModel(slope * model.weights, slope * model.bias + correction.bias)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    start: np.ndarray | float = 0.0,
) -> LinearModel:
    """Fit ridge logistic regression by damped Newton steps, with ``start`` as a log-odds offset."""
    design = np.column_stack([features, np.ones(len(features))])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = start + design @ weights
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh((start + design @ weights) / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], weights[-1])
