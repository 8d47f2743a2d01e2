"""Evaluation reports for historical model predictions with known outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.functions.numbers import is_finite, threshold_label
from clipwise.models.calibration import fit_sigmoids
from clipwise.operators import metrics
from clipwise.operators.ordering import add_global_row_number
from clipwise.operators.scores import minmax_scale, rank_top_users
from clipwise.operators.sketches import approx_auc
from clipwise.sources.tables import read_table

TOP_K = 10
_MODEL_KEYS = ("model_name",)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return metrics.compute_roc_points(_read_label_counts(spark, data_dir), _MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact overall AUC."""
    return metrics.compute_grouped_auc(_read_label_counts(spark, data_dir), _MODEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 in a single scan, without shuffling the scores."""
    return approx_auc(_read_evaluable_scores(spark, data_dir), _MODEL_KEYS)


def merchant_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model and merchant."""
    return metrics.compute_grouped_auc(
        _read_label_counts(spark, data_dir), (*_MODEL_KEYS, "merchant_id")
    )


def coupon_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model and coupon."""
    label_counts = _read_label_counts(spark, data_dir).filter(
        F.col("coupon_id").isNotNull()
    )
    return metrics.compute_grouped_auc(label_counts, (*_MODEL_KEYS, "coupon_id"))


def mean_grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's unweighted mean AUC across merchants and, separately, across coupons."""
    return metrics.compute_mean_grouped_auc(
        _read_label_counts(spark, data_dir), ("merchant_id", "coupon_id"), _MODEL_KEYS
    )


def threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy at a threshold of 0.5."""
    return metrics.compute_confusion_matrix(
        _read_evaluable_scores(spark, data_dir), _MODEL_KEYS
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration per model to map raw scores to probabilities."""
    return fit_sigmoids(_read_evaluable_scores(spark, data_dir), _MODEL_KEYS)


def scaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale finite scores to [0, 1] per model and add the predicted class."""
    scaled = minmax_scale(
        _read_finite_scores(spark, data_dir), "score", "scaled_score", _MODEL_KEYS
    )
    return scaled.withColumn("predicted", threshold_label(F.col("scaled_score")))


def top_users_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users per model and coupon."""
    scores = _read_finite_scores(spark, data_dir).filter(F.col("coupon_id").isNotNull())
    return rank_top_users(scores, (*_MODEL_KEYS, "coupon_id"), TOP_K)


def sorted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prediction a global row number, ordered by user and label."""
    scores = read_table(spark, data_dir, "past_scores")
    numbered = add_global_row_number(
        scores, ["user_id", F.asc_nulls_last("label")], "sort_position"
    )
    return numbered.select("sort_position", *scores.columns)


def _read_finite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores").filter(is_finite(F.col("score")))


def _read_evaluable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_evaluable_rows(read_table(spark, data_dir, "past_scores"))


def _read_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_label_counts(_read_evaluable_scores(spark, data_dir))
