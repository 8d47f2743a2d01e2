"""Score held-out data and report model evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.functions.numbers import threshold_label
from clipwise.models.base import Model
from clipwise.operators.metrics import (
    compute_grouped_auc,
    compute_confusion_matrix,
    compute_ranking_metrics,
    to_label_counts,
)
from clipwise.schemas import FEATURES
from clipwise.sources.scratch import materialize

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingMetrics:
    """Overall AUC and mean AUC across the groups that contain both classes."""

    n_rows: int
    positives: int
    auc: float | None
    scored_groups: int
    mean_auc: float | None


@dataclass(frozen=True)
class ClassificationMetrics:
    """Overall AUC, and accuracy at a threshold of 0.5."""

    auc: float | None
    accuracy: float | None


def score_table(model: Model, df: DataFrame) -> DataFrame:
    """Add ``score``, drop the feature columns and materialize the result for computing metrics."""
    return materialize(model.score(df).drop(*FEATURES))


def with_predicted_class(scored_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class column by thresholding ``score``."""
    return scored_df.withColumn("predicted", threshold_label(F.col("score")))


def report_ranking_metrics(
    title: str, scored_df: DataFrame, group_col: str = "merchant_id"
) -> RankingMetrics:
    """Log and return the overall AUC and the mean per-group AUC (per merchant by default)."""
    metrics = RankingMetrics(
        **compute_ranking_metrics(to_label_counts(scored_df), group_col)
        .first()
        .asDict()
    )
    _LOG.info(
        "%s: AUC %s, mean AUC by %s %s", title, metrics.auc, group_col, metrics.mean_auc
    )
    return metrics


def evaluate_model(
    title: str, model: Model, validation_df: DataFrame
) -> RankingMetrics:
    """Score a labelled table and report its ranking metrics without returning the scores."""
    scored_df = model.score(validation_df).select("merchant_id", "label", "score")
    return report_ranking_metrics(title, materialize(scored_df))


def report_classification_metrics(
    title: str, scored_df: DataFrame
) -> ClassificationMetrics:
    """Log and return the overall AUC and the accuracy."""
    auc = compute_grouped_auc(to_label_counts(scored_df)).first().auc
    accuracy = compute_confusion_matrix(scored_df).first().accuracy
    _LOG.info("%s: AUC %s, accuracy %s", title, auc, accuracy)
    return ClassificationMetrics(auc, accuracy)
