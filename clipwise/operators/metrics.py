"""Exact ranking and classification metrics for groups of any size.

The ranking metrics take *label counts*: rows with a ``score`` and the number of ``positives`` and
``negatives`` they represent. They read their input twice, first to split the scores into ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.functions.numbers import CLASS_THRESHOLD, is_finite, threshold_label
from clipwise.operators.ordering import (
    RANGE_COLUMN,
    compute_running_totals,
    so_far,
    fit_range_bucketizer,
)

_LABEL_COUNT_COLUMNS = ("positives", "negatives")


def filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    """Return rows with a 0/1 label and a finite score."""
    return scored.filter(F.col("label").isin(0, 1) & is_finite(F.col("score")))


def to_label_counts(scored: DataFrame) -> DataFrame:
    """Add ``positives`` and ``negatives`` counts derived from each row's 0/1 ``label``."""
    label = F.col("label")
    return scored.withColumns({"positives": label, "negatives": 1 - label})


def sum_label_counts(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum positives and negatives per key."""
    return label_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _LABEL_COUNT_COLUMNS)
    )


def compute_roc_points(
    label_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute one ROC curve point per group and distinct score."""
    points = compute_running_totals(
        label_counts, group_cols, "score", _LABEL_COUNT_COLUMNS, descending=True
    )
    return points.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def compute_grouped_auc(
    label_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group; AUC is null for a single class.

    AUC is the fraction of positive-negative pairs that are concordant (the positive scores higher),
    with ties counting half. Pairs are counted without being materialized: first within each score
    range, then across ranges.
    """
    points = fit_range_bucketizer(label_counts, "score").transform(
        sum_label_counts(label_counts, [*group_cols, "score"])
    )
    ranges = _merge_concordant_counts(
        points.withColumn("wins", _label_pair_count() / 2),
        [*group_cols, RANGE_COLUMN],
        "score",
    )
    auc = F.try_divide("wins", _label_pair_count()).alias("auc")
    return _merge_concordant_counts(ranges, group_cols, RANGE_COLUMN).select(
        *group_cols, *_LABEL_COUNT_COLUMNS, auc
    )


def compute_mean_grouped_auc(
    label_counts: DataFrame, group_cols: Sequence[str], model_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean of per-group AUCs, grouping by each of ``group_cols`` separately.

    Rows with a null in the grouping column and single-class groups are excluded from the mean.
    """
    unpivoted_df = label_counts.unpivot(
        [*model_cols, "score", *_LABEL_COUNT_COLUMNS],
        list(group_cols),
        "grouped_by",
        "group",
    )
    auc = F.when(F.col("group").isNotNull(), F.col("auc"))
    return (
        compute_grouped_auc(unpivoted_df, [*model_cols, "grouped_by", "group"])
        .groupBy(*model_cols, "grouped_by")
        .agg(
            F.count("group").alias("n_groups"),
            F.count(auc).alias("scored_groups"),
            F.avg(auc).alias("mean_auc"),
        )
    )


def compute_ranking_metrics(
    label_counts: DataFrame, group_col: str, model_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``positives``, overall ``auc`` and mean per-group AUC for each model."""
    is_overall = F.col("overall")
    exploded_df = label_counts.withColumn(
        "overall", F.explode(F.lit([True, False]))
    ).withColumn("group", F.when(~is_overall, F.col(group_col)))
    group_auc = F.when(F.col("group").isNotNull(), F.col("auc"))
    return (
        compute_grouped_auc(exploded_df, [*model_cols, "overall", "group"])
        .groupBy(*model_cols)
        .agg(
            F.max(F.when(is_overall, F.col("positives") + F.col("negatives"))).alias(
                "n_rows"
            ),
            F.max(F.when(is_overall, F.col("positives"))).alias("positives"),
            F.max(F.when(is_overall, F.col("auc"))).alias("auc"),
            F.count(group_auc).alias("scored_groups"),
            F.avg(group_auc).alias("mean_auc"),
        )
        .fillna(0, ["n_rows", "positives"])
    )


def compute_confusion_matrix(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = CLASS_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix counts and ``accuracy`` at a score threshold."""
    prediction = threshold_label(F.col("score"), threshold)
    predicted_positive = prediction == 1
    is_correct = prediction == F.col("label")
    return scored.groupBy(*group_cols).agg(
        F.count_if(predicted_positive & is_correct).alias("true_positives"),
        F.count_if(predicted_positive & ~is_correct).alias("false_positives"),
        F.count_if(~predicted_positive & is_correct).alias("true_negatives"),
        F.count_if(~predicted_positive & ~is_correct).alias("false_negatives"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _label_pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _merge_concordant_counts(
    partial_counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial counts per key; a row's positives also outrank all preceding rows' negatives."""
    negatives_below = F.sum("negatives").over(so_far(keys, order_col)) - F.col(
        "negatives"
    )
    return (
        partial_counts.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*_LABEL_COUNT_COLUMNS, "wins")))
    )
