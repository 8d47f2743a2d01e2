"""Rescaling and ranking of scored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwise.functions.numbers import is_finite, safe_divide
from clipwise.operators.skew import salted_join
from clipwise.sources.scratch import materialize


def minmax_scale(
    df: DataFrame, input_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: ``input_col`` min-max scaled to [0, 1] per group, or 0 if constant."""
    bound_exprs = [
        F.min(input_col).alias("_lowest"),
        F.max(input_col).alias("_highest"),
    ]
    if group_cols:
        # Materialized bounds have a known size, so Spark broadcasts them if small, avoiding a shuffle.
        with_bounds_df = salted_join(
            df, materialize(df.groupBy(*group_cols).agg(*bound_exprs)), group_cols
        )
    else:
        bounds = df.agg(*bound_exprs).first().asDict()
        with_bounds_df = df.withColumns(
            {name: F.lit(x).cast("double") for name, x in bounds.items()}
        )
    value = F.col(input_col)
    min_value = F.col("_lowest")
    max_value = F.col("_highest")
    scaled = F.when(
        is_finite(max_value - min_value),
        safe_divide(value - min_value, max_value - min_value),
    ).otherwise(safe_divide(value / 2 - min_value / 2, max_value / 2 - min_value / 2))
    return with_bounds_df.withColumn(output_col, scaled).drop("_lowest", "_highest")


def rank_top_users(
    scored: DataFrame, group_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` users per group by ``best_score``, breaking ties by lowest user id.

    Spark also applies the limit on ``place`` before the shuffle, so each task shuffles at most
    ``top_n`` rows even for a large group.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("best_score"), "user_id"
    )
    return (
        scored.groupBy(*group_cols, "user_id")
        .agg(F.max("score").alias("best_score"))
        .select(
            *group_cols,
            F.row_number().over(rank_window).alias("place"),
            "user_id",
            "best_score"
        )
        .filter(F.col("place") <= top_n)
    )
