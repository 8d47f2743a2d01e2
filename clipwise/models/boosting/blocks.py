"""Aggregate, bin and partition training rows into bounded-size blocks for boosting."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clipwise.functions.numbers import finite_or_null
from clipwise.models.base import MissingLabelError
from clipwise.models.boosting.binning import Binning
from clipwise.models.boosting.losses import compute_base_margin
from clipwise.models.boosting.model import arrow_to_matrix
from clipwise.models.boosting.settings import BoostingParams
from clipwise.models.boosting.tasks import Block, sum_training_folds
from clipwise.models.shipping import ship_package
from clipwise.operators.ordering import compute_running_totals
from clipwise.operators.tables import column
from clipwise.sources.scratch import materialize, release, scratch_table

# Tasks process one block at a time. Blocks are sized to fit in CPU cache.
BLOCK_ROWS = 1 << 16

_MAX_BYTES_PER_TASK = 192 << 20
# Below this workload (rows * models), the overhead of an extra task outweighs its benefit.
_MIN_BLOCK_WORK = 10_000
_PACKED_SCHEMA = "task int, keys binary, bins binary, counts binary"


class CountedRows:
    """Deduplicated feature rows with positive and negative label counts per fold.

    Duplicate rows always reach the same leaf, so they are trained as one weighted row. This reduces
    the work and prevents heavily duplicated rows from skewing a block. Derivatives are rounded to
    multiples of ``quantum``, which is just large enough for any sum to be exact as a double.
    """

    def __init__(
        self, train: DataFrame, features: Sequence[str], folds: int | None, bins: int
    ) -> None:
        self.spark = train.sparkSession
        self.features = tuple(features)
        ship_package(self.spark)
        self._values = [f"value_{i}" for i in range(len(features))]
        self._counts = [f"count_{i}" for i in range(2 * (folds or 1))]
        feature_cols = [
            finite_or_null(column(name).cast("double")) for name in features
        ]
        count_idx = 2 * (F.col("fold") if folds else F.lit(0)) + 1 - F.col("label")
        count_cols = [F.count_if(count_idx == i) for i in range(len(self._counts))]
        aggregated = train.groupBy(*feature_cols).agg(*count_cols)
        self._rows = materialize(aggregated.toDF(*self._values, *self._counts))
        self.size, totals, has_missing = self._rows.agg(
            F.count("*"),
            F.array(*map(F.sum, self._counts)),
            F.array(*(F.count(name) < F.count("*") for name in self._values)),
        ).first()
        if not self.size:
            raise MissingLabelError("there are no training rows")
        self.binning = Binning(self._cuts(bins), has_missing)
        self._label_counts = np.array(totals).reshape(-1, 2)
        self.quantum = 2.0 ** ((4 * len(features) * sum(totals)).bit_length() - 53)

    def __enter__(self) -> "CountedRows":
        return self

    def __exit__(self, *_) -> None:
        release(self._rows)

    def starts(self, model_params: Sequence[BoostingParams]) -> list[float]:
        """Return the base margin for each model."""
        return [
            compute_base_margin(
                p.loss,
                *sum_training_folds(self._label_counts, p.held_out_fold).tolist(),
            )
            for p in model_params
        ]

    def blocks(self, starts: Sequence[float], keyed: bool = True) -> RDD[Block]:
        """Build the block RDD with base margins from ``starts``, plus row hashes if ``keyed``."""
        cores = self.spark.sparkContext.defaultParallelism
        row_bytes = (
            len(self._values) + 2 * len(self._counts) + 8 * (keyed + len(starts))
        )
        tasks_per_core = math.ceil(self.size * row_bytes / _MAX_BYTES_PER_TASK / cores)
        tasks = min(
            cores * tasks_per_core,
            2 + self.size * max(len(starts), 1) // _MIN_BLOCK_WORK,
        )
        row_hash = F.xxhash64(
            *(F.coalesce(name, F.lit(math.nan)) for name in self._values)
        )
        packed = (
            self._rows.select(row_hash, F.array(*self._values), F.array(*self._counts))
            .toDF("key", "values", "counts")
            .mapInArrow(
                partial(_bin_and_pack_batches, self.binning, tasks, keyed),
                _PACKED_SCHEMA,
            )
            .repartitionById(tasks, "task")
            .drop("task")
        )
        return packed.rdd.mapPartitions(
            partial(unpack, len(self._values), list(starts))
        )

    def _cuts(self, bins: int) -> list[list[float]]:
        """Compute each feature's bin boundaries from exact value counts.

        If there are more distinct values than bins, the spacing gives equal weight to row quantiles
        and distinct-value ranks, so a few frequent values don't leave the tail without bins.
        """
        value_counts = (
            self._rows.select(
                F.posexplode(F.array(*self._values)).alias("feature", "value")
            )
            .filter(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.count("*").alias("rows"), F.lit(1).alias("values"))
        )
        cdfs = [
            F.col(f"running_{name}") / F.col(f"total_{name}")
            for name in ("rows", "values")
        ]
        exact_bin = F.when(F.col("total_values") <= bins, F.col("running_values"))
        with scratch_table(value_counts) as staged_counts:
            edges = (
                compute_running_totals(
                    staged_counts, ["feature"], "value", ["rows", "values"]
                )
                .groupBy("feature", exact_bin.otherwise(F.ceil(sum(cdfs) * bins / 2)))
                .agg(F.max("value").alias("value"))
                .collect()
            )
        features = range(len(self._values))
        return [
            sorted(edge.value for edge in edges if edge.feature == i)[:-1]
            for i in features
        ]


def _bin_and_pack_batches(
    binning: Binning, tasks: int, keyed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows before the shuffle and hash-partition each batch into one chunk per task."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        partition_ids = keys % tasks
        order = partition_ids.argsort()
        partition_ids, offsets = np.unique(partition_ids[order], return_index=True)
        columns = {
            "keys": keys if keyed else np.empty((len(keys), 0)),
            "bins": binning.apply(
                arrow_to_matrix(batch["values"], len(binning.cuts))
            ).T,
            "counts": batch["counts"].flatten().to_numpy().reshape(len(keys), -1),
        }
        chunks = {
            name: [chunk.tobytes() for chunk in np.split(values[order], offsets[1:])]
            for name, values in columns.items()
        }
        yield pa.record_batch({"task": partition_ids.astype(np.int32), **chunks})


def unpack(width: int, starts: list[float], pieces: Iterator[Row]) -> Iterator[Block]:
    """Merge serialised chunks of ``keys``, ``bins`` and ``counts`` into bounded-size blocks."""
    buffer, num_rows = [], 0
    for chunk in pieces:
        buffer.append(chunk)
        num_rows += len(chunk.bins) // width
        if num_rows >= BLOCK_ROWS:
            yield _build_block(buffer, num_rows, starts)
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_block(buffer, num_rows, starts)


def _build_block(pieces: Sequence[Row], num_rows: int, starts: list[float]) -> Block:
    """Build a block, downcasting counts to the smallest dtype that fits their sums across folds."""
    columns = map(b"".join, zip(*pieces, strict=True))
    keys, bins, counts = map(np.frombuffer, columns, (np.int64, np.uint8, np.int64))
    counts = counts.reshape(num_rows, -1, 2).transpose(1, 2, 0).copy()
    counts = counts.astype(np.min_scalar_type(counts.sum(axis=0).max()))
    return Block(
        keys,
        bins.reshape(num_rows, -1).T.copy(),
        counts,
        np.outer(starts, np.ones(num_rows)),
    )
