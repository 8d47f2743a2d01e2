"""Running totals and row numbers that avoid moving a whole group or table to a single partition.

Both split the sort order into ranges of similar size, compute within each range, and then add an
offset for the preceding ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clipwise.operators.skew import salt_source
from clipwise.schemas import INT, LONG, layout
from clipwise.session import get_num_slices, create_local_dataframe
from clipwise.sources.scratch import materialize

RANGE_COLUMN = "_range"
_PARTITION_COLUMN = "_part"
_SAMPLE_FRACTION = 0.05


def fit_range_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Fit a Bucketizer that adds ``RANGE_COLUMN``: ascending ranges with similar row counts.

    As in Spark's range partitioner, the boundaries are estimated; they only affect partitioning.
    """
    num_slices = get_num_slices(df.sparkSession)
    sample_df = df.select(column).sample(_SAMPLE_FRACTION, seed=0)
    quantiles = sample_df.approxQuantile(
        column, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    boundaries = sorted({0.0, *filter(math.isfinite, quantiles)})
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=RANGE_COLUMN,
    )


def so_far(group_cols: Sequence[str], order_col: Column | str) -> WindowSpec:
    """Return a cumulative window from the first row of a group through the current row."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Sum ``sum_cols`` per group and distinct non-null ``order_col`` value, with running totals.

    Each summed column ``a`` comes with ``running_a``, which includes the current row, and the
    group's ``total_a``. The input is read twice.
    """
    direction = F.desc if descending else F.asc
    sums = [F.sum(name).alias(name) for name in sum_cols]
    bucketed_df = fit_range_bucketizer(df, order_col).transform(
        df.groupBy(*group_cols, order_col).agg(*sums)
    )
    range_window = so_far(group_cols, direction(RANGE_COLUMN))
    value_window = so_far([_PARTITION_COLUMN], direction(order_col))
    offset_exprs = {}
    total_exprs = {}
    running_exprs = {}
    for name in sum_cols:
        offset_exprs[f"before_{name}"] = F.sum(name).over(range_window) - F.col(name)
        total_exprs[f"total_{name}"] = F.sum(name).over(Window.partitionBy(*group_cols))
        running_exprs[f"running_{name}"] = F.col(f"before_{name}") + F.sum(name).over(
            value_window
        )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, RANGE_COLUMN)
        .agg(*sums)
        .withColumns(offset_exprs | total_exprs)
    )
    # Wrap the join keys in a struct to make the join null-safe.
    join_key = F.struct(*group_cols, RANGE_COLUMN).alias(_PARTITION_COLUMN)
    bucketed_df = bucketed_df.select("*", join_key)
    offsets_df = offsets_df.select(join_key, *offset_exprs, *total_exprs)
    return (
        bucketed_df.join(offsets_df, _PARTITION_COLUMN)
        .withColumns(running_exprs)
        .drop(RANGE_COLUMN, _PARTITION_COLUMN, *offset_exprs)
    )


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based global row number ordered by ``order_cols``.

    Ties are salted across range partitions. The sorted rows are materialized before the partitions
    are counted, so the row numbers stay stable if an executor is lost.
    """
    sorted_df = materialize(
        df.withColumn("_tie", salt_source())
        .repartitionByRange(*order_cols, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(RANGE_COLUMN).agg(F.count("*"), F.min(output_col)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets_df = create_local_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, _, min_id), start in zip(
                partition_stats, starts, strict=False
            )
        ],
        layout(**{RANGE_COLUMN: INT}, _shift=LONG),
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), RANGE_COLUMN)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(RANGE_COLUMN, "_shift")
    )
