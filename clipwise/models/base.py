"""Common model interface and input preparation helpers."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.operators.skew import ensure_min_parallelism
from clipwise.operators.tables import column


class Model(Protocol):
    """A fitted model."""

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add column ``name`` with the probability of label 1, or a ranking or regression score."""


class MissingLabelError(ValueError):
    """Raised when the training data lacks a label that the model requires."""


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return F.array(*(column(name).cast("double") for name in features))


@contextmanager
def kept_for_passes(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` during an iterative fit, repartitioning if needed to use all cores."""
    with ExitStack() as stack:
        stack.callback(rows.persist().unpersist)
        repartitioned = ensure_min_parallelism(rows)
        if repartitioned is not rows:
            stack.callback(repartitioned.persist().unpersist)
        yield repartitioned
