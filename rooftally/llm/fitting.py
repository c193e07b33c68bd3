"""Bounded sampling of training data and fitting of small linear models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.documents import select_texts
from rooftally.plans.checkpoints import materialise_as_parquet
from rooftally.plans.shapes import union_by_name

_NEWTON_STEPS = 50


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per label, returning ``text``, ``label`` and a pseudo-random ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored. An id with
    both labels counts as 1, and an id with several texts uses the one that sorts last. The sample does not depend on
    the partitioning.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).toDF("doc_id", "label")
    doc_labels = (
        doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(
        select_texts(docs).select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    candidates = matched_labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled = union_by_name(
        candidates.filter(F.col("label") == label).orderBy("draw").limit(rows_per_class)
        for label in (0, 1)
    )
    texts = select_texts(docs).join(F.broadcast(sampled), "doc_id")
    return materialise_as_parquet(
        texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
    ).frame


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights followed by the intercept."""

    def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize_newton(features, labels, penalty, logistic_loss)


def fit_svm(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights followed by the intercept."""

    def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimize_newton(features, labels, penalty, squared_hinge_loss)


def _minimize_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float, loss_fn
) -> np.ndarray:
    """Minimise a convex margin loss by damped Newton steps. ``loss_fn`` returns it and its first two derivatives."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * (2.0 * labels - 1)[:, None]
    )
    l2_penalties = np.append(np.full(features.shape[1], penalty), penalty / 100)

    def objective(weights: np.ndarray) -> float:
        return (
            loss_fn(signed_features @ weights)[0].sum() + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(len(l2_penalties))
    for _ in range(_NEWTON_STEPS):
        _, gradient, curvature = loss_fn(signed_features @ weights)
        weighted_features = (
            signed_features[curvature > 0] * np.sqrt(curvature[curvature > 0])[:, None]
        )
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.diag(l2_penalties),
            signed_features.T @ gradient + l2_penalties * weights,
        )
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
