"""Pairwise document ranking with the Bradley-Terry model (1952).

The log-odds that one document is preferred over another is the difference of their *utilities*,
each a weighted sum of features. The weights are therefore fit by minimizing the logistic loss on
the feature differences of preference pairs.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwise.llm.documents import doc_id, text_or_empty
from clipwise.llm.quality.statistics import STATISTICS, text_statistics
from clipwise.llm.supervision import (
    bounded_sample,
    fit_logistic_regression,
    clean_labels,
)
from clipwise.llm.text.arrays import from_list_array
from clipwise.llm.text.blocks import prepare_workers, make_text_udf

MAX_PAIRS = 20_000

# Knots for a piecewise linear encoding of each statistic, which allows non-monotonic effects.
_KNOT_QUANTILES = (0.0, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 1.0)
_NEGATIVES_PER_POSITIVE = 4
_L2_PENALTY = 2.0


@dataclass(frozen=True, eq=False)
class QualityRanker:
    """A piecewise linear ranker with knots for each statistic and a weight per ramp feature."""

    knots: np.ndarray
    weights: np.ndarray

    def utilities(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``utility`` for rows from :func:`compute_document_statistics`."""
        prepare_workers(doc_stats.sparkSession)

        @F.arrow_udf("double")
        def utility(statistics: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _compute_ramp_features(_to_feature_matrix(statistics), self.knots)
                    * self.weights
                ).sum(axis=1)
            )

        return doc_stats.select("doc_id", utility("statistics").alias("utility"))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row. This is the only pass over the texts."""
    statistics_udf = make_text_udf(docs.sparkSession, text_statistics, "array<float>")
    return docs.select(doc_id(), statistics_udf(text_or_empty()).alias("statistics"))


def fit_ranker(
    doc_stats: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` pairs of ``winner`` and ``loser`` ids, sampled by hash.

    Pairs with a null or unknown id are ignored, and duplicate pairs each count. With no pairs,
    all documents get the same utility.
    """
    id_cols = [F.col(side).cast("long") for side in ("winner", "loser")]
    sampled_pairs = bounded_sample(pairs.select(*id_cols).dropna(), max_pairs).toArrow()
    ids = np.stack([column.to_numpy() for column in sampled_pairs.columns])
    sampled_ids = doc_stats.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(ids)})
    )
    matched = (
        doc_stats.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    statistics = (
        _to_feature_matrix(matched["statistics"])
        if len(matched)
        else np.zeros((1, len(STATISTICS)))
    )
    knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0).T
    row_idx = (
        pd.Index(matched["doc_id"].to_numpy())
        .get_indexer(ids.ravel())
        .reshape(ids.shape)
    )
    winners, losers = row_idx[:, (row_idx >= 0).all(axis=0)]
    differences = _compute_ramp_features(statistics[winners], knots)
    differences -= _compute_ramp_features(statistics[losers], knots)
    labels = np.ones(len(winners))
    prior = np.zeros(differences.shape[1])
    return QualityRanker(
        knots, fit_logistic_regression(differences, labels, prior, _L2_PENALTY)
    )


def pairs_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0).

    A bounded sample of each class is ordered by hash, and each positive is paired with the next
    few negatives in that order, wrapping around at the end.
    """
    valid_labels = clean_labels(labels)
    rank = F.col("place")
    row_idx = (
        F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id")))
        - 1
    )
    winners, losers = (
        bounded_sample(
            valid_labels.where(F.col("label") == label),
            max_pairs // _NEGATIVES_PER_POSITIVE,
        ).select(F.col("doc_id").alias(side), row_idx.alias("place"))
        for side, label in (("winner", 1), ("loser", 0))
    )
    return (
        winners.withColumn(
            "place", F.explode(F.sequence(rank, rank + _NEGATIVES_PER_POSITIVE - 1))
        )
        .withColumn("place", rank % max(losers.count(), 1))
        .join(losers, "place")
        .select("winner", "loser")
    )


def _to_feature_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(statistics)[0].reshape(-1, len(STATISTICS)).astype(float)


def _compute_ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position in each knot interval, clipped to [0, 1]."""
    ramps = statistics[:, :, None] - knots[:, :-1]
    ramps /= np.maximum(np.diff(knots), 1e-9)
    return ramps.clip(0, 1, out=ramps).reshape(-1, knots[:, 1:].size)
