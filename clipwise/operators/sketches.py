"""Single-pass approximate aggregations with known error bounds that shuffle only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.functions.events import has_coupon, has_purchase
from clipwise.operators.ordering import so_far

# The rank error of a quantile is at most 1/accuracy of the row count.
_QUANTILE_ACCURACY = 2_000
_AUC_ACCURACY = 5_000
_AUC_POINTS = 1_000
# 2**13 HyperLogLog registers give a standard error of 1.1%; small cardinalities are almost exact.
_DISTINCT_PRECISION = 13
# The error of a frequency estimate is at most 3.5/8192 of the row count.
_MAX_TRACKED_KEYS = 6_144
_MERGE_GROUPS = 256


def approx_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact label counts and an AUC within 0.0014 of the exact value, per group.

    Each label's scores are summarized by 1,000 evenly spaced quantiles, which shifts their CDF by
    at most 0.0007 at any point, ties included. The two sets of quantiles are then ranked exactly.
    """
    midpoints = F.expr(
        "array("
        + ", ".join(f"{(i + 0.5) / _AUC_POINTS}D" for i in range(_AUC_POINTS))
        + ")"
    )
    sketches = scored.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", midpoints, _AUC_ACCURACY).alias("scores"),
    )
    label = F.col("label")
    negatives_below = (
        F.sum("negative_points").over(so_far(group_cols, "score"))
        - F.col("negative_points") / 2
    )
    pair_count = F.sum("positive_points") * F.sum("negative_points")
    return (
        sketches.select(*group_cols, "label", "n", F.explode("scores").alias("score"))
        .repartition(*group_cols)
        .groupBy(*group_cols, "score")
        .agg(
            F.sum(label).alias("positive_points"),
            F.sum(1 - label).alias("negative_points"),
            F.max(label * F.col("n")).alias("positives"),
            F.max((1 - label) * F.col("n")).alias("negatives"),
        )
        .withColumn("wins", F.col("positive_points") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            F.try_divide(F.sum("wins"), pair_count).alias("auc"),
        )
    )


def approx_percentiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per feature and percentile, with a rank error of at most 0.05% of the rows."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = [
        F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in features
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*estimates).alias("estimates"))
        .select("n_rows", F.inline("estimates"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .select(
            "feature", "pct", "n_rows", F.get("at", "position").alias("quantile_value")
        )
    )


def approx_reach(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and approximate distinct counts of coupon receivers and buyers per key."""

    def approx_distinct_users(condition: Column) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(condition, F.col("user_id")), _DISTINCT_PRECISION
        )
        return F.hll_sketch_estimate(sketch)

    return log.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        approx_distinct_users(has_coupon()).alias("receivers"),
        approx_distinct_users(has_purchase()).alias("buyers"),
    )


def approx_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the ids in each column whose estimated count is at least ``min_fraction`` of all rows.

    Estimates are within 0.043% of the row count. Sketches are merged in two stages, so no single
    task receives one from every input partition.
    """
    top_k = min(int(2 / min_fraction), _MAX_TRACKED_KEYS)
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {_MAX_TRACKED_KEYS})").alias(name)
            for name in columns
        ),
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n"),
        *(
            F.expr(f"approx_top_k_combine({name}, {_MAX_TRACKED_KEYS})").alias(name)
            for name in columns
        ),
    )
    return (
        merged_sketches.unpivot("n", list(columns), "key_name", "sketch")
        .select(
            "n", "key_name", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= min_fraction * F.col("n"))
        )
        .select("key_name", "item", "count")
        .toDF("key_name", "key_value", "estimated_rows")
    )
