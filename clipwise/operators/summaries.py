"""Exact summary statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.operators.ordering import compute_running_totals


def describe_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, zero count, minimum, exact median, mean and maximum per group.

    Each input row represents ``n`` occurrences of a non-null ``value``. The median uses running
    totals because Spark's built-in median would hold all of a group's distinct values in one task.
    """
    value, n = F.col("value"), F.col("n")

    def min_value_where(condition: Column) -> Column:
        return F.min(F.when(condition, value))

    twice_running_count = 2 * F.col("running_n")
    total = F.col("total_n")
    median = (
        min_value_where(twice_running_count >= total) / 2
        + min_value_where(twice_running_count > total) / 2
    )
    return (
        compute_running_totals(counts, group_cols, "value", ["n"])
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(F.when(value == 0, n).otherwise(0)).alias("zero_rows"),
            F.min(value).alias("min_value"),
            median.alias("median_value"),
            (F.sum(value * n) / F.sum(n)).alias("mean_value"),
            F.max(value).alias("max_value"),
        )
    )
