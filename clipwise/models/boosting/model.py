"""Fitted gradient-boosted model with Arrow-based batch scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipwise.functions.numbers import sigmoid
from clipwise.models.base import feature_array
from clipwise.models.boosting.binning import Binning
from clipwise.models.boosting.nodes import NODE_DTYPE, predict_tree
from clipwise.models.boosting.settings import LOG_LOSS
from clipwise.models.shipping import ship_package
from clipwise.session import create_local_dataframe

_SCORING_BLOCK_ROWS = 1 << 16
_MODEL_SCHEMA = (
    "features array<string>, cuts array<array<double>>, has_missing array<boolean>, "
    "loss string, start double, trees array<binary>"
)


def arrow_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, replacing nulls with NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def iter_binned_blocks(
    binning: Binning, batches: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    """Bin consecutive batches and merge them into blocks to amortise per-tree setup cost."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(binning.apply(arrow_to_matrix(batch, len(binning.cuts))))
        num_rows += len(batch)
        if num_rows >= _SCORING_BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.hstack(buffer)


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """An additive tree ensemble with a base margin. Null and non-finite values count as missing."""

    features: tuple[str, ...]
    binning: Binning
    loss: str
    start: float
    trees: tuple[np.ndarray, ...] = ()

    def first(self, num_trees: int) -> "BoostedModel":
        """Return a copy of the model truncated to the first ``num_trees`` trees."""
        return replace(self, trees=self.trees[:num_trees])

    def margins(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column of staged margins, one for each of ``tree_counts`` (ascending)."""
        binning = self.binning
        base_margin = self.start
        trees = self.trees[: tree_counts[-1]]
        stage_idx = {num_trees: i for i, num_trees in enumerate(tree_counts)}

        @F.arrow_udf("array<double>")
        def staged_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bins in iter_binned_blocks(binning, batches):
                margin = np.full(bins.shape[1], base_margin)
                staged = np.empty((len(margin), len(stage_idx)))
                for num_trees, tree in enumerate(trees, 1):
                    margin += predict_tree(binning, tree, bins)
                    if num_trees in stage_idx:
                        staged[:, stage_idx[num_trees]] = margin
                offsets = np.arange(0, staged.size + 1, len(stage_idx), np.int32)
                yield pa.ListArray.from_arrays(offsets, staged.ravel())

        return staged_margins(feature_array(self.features))

    def binned(self, values: Column) -> Column:
        """Encode a feature array as one-byte bin indices, the only input the trees need."""
        binning = self.binning

        @F.arrow_udf("binary")
        def feature_bins(batch: pa.Array) -> pa.Array:
            bins = binning.apply(arrow_to_matrix(batch, len(binning.cuts)))
            buffers = [None, pa.py_buffer(bins.T.tobytes())]
            return pa.Array.from_buffers(
                pa.binary(len(bins)), len(batch), buffers
            ).cast("binary")

        return feature_bins(values)

    def margins_by_size(
        self, tree_counts: range, bins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a block's staged margins for each of ``tree_counts`` (ascending)."""
        margin = np.full(bins.shape[1], self.start)
        for num_trees, tree in enumerate(self.trees[: tree_counts[-1]], 1):
            margin += predict_tree(self.binning, tree, bins)
            if num_trees in tree_counts:
                yield margin.copy()

    def prediction(self) -> Column:
        """Return the probability of label 1 for log loss, or the raw margin for other losses."""
        margin = self.margins([len(self.trees)])[0]
        return sigmoid(margin) if self.loss == LOG_LOSS else margin

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the prediction as column ``name``."""
        return rows.withColumn(name, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting ``path``."""
        binning_fields = [
            cuts.tolist() for cuts in self.binning.cuts
        ], self.binning.has_missing
        row = (
            self.features,
            *binning_fields,
            self.loss,
            self.start,
            [tree.tobytes() for tree in self.trees],
        )
        model_df = create_local_dataframe(
            spark, [row], StructType.fromDDL(_MODEL_SCHEMA)
        )
        model_df.coalesce(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a saved model from ``path``."""
        ship_package(spark)
        features, cuts, has_missing, loss, base_margin, raw_trees = spark.read.parquet(
            path
        ).first()
        trees = tuple(np.frombuffer(tree, NODE_DTYPE) for tree in raw_trees)
        return cls(
            tuple(features), Binning(cuts, has_missing), loss, base_margin, trees
        )
