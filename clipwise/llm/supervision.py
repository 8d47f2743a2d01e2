"""Label cleaning, bounded sampling and small-scale logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import doc_id

_MAX_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-6


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and ids whose labels conflict."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows using a hash of their values."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Minimise logistic loss with an L2 penalty centred on ``prior``, using Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + penalty / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(prior)), gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
