"""Quality scoring that compares each document's utility with a corpus-wide quantile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.functions.numbers import sigmoid
from clipwise.llm.quality.ranking import (
    MAX_PAIRS,
    fit_ranker,
    compute_document_statistics,
    pairs_from_labels,
)
from clipwise.llm.supervision import clean_labels
from clipwise.sources.scratch import materialize, scratch_table

# Histogram bin width. Quantiles are exact on utilities rounded to this step. Utilities are sums of
# bounded features, so the number of bins does not grow with the corpus.
UTILITY_STEP = 0.01


def score_quality(
    docs: DataFrame, pairs: DataFrame, reject_share: float, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Return ``doc_id``, ``utility``, ``score`` and ``kept`` for every row, including duplicates.

    ``pairs`` holds ``winner`` and ``loser`` document ids. ``score`` is the probability of
    outranking a document at the ``reject_share`` quantile of all utilities, and ``kept`` is true
    when it is at least 0.5. Ties at the quantile are kept, so every document is kept when there
    are no pairs. Null and empty texts are scored as texts with no words.
    """
    if not 0 <= reject_share < 1:
        raise ValueError("the share to reject must be at least 0 and below 1")
    return _apply_quantile_threshold(
        _compute_utilities(docs, pairs, max_pairs), reject_share
    )


def score_quality_by_labels(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Score like :func:`score_quality`, using a ``label`` per ``doc_id`` where 1 outranks 0.

    The rejection quantile is chosen to minimise the number of misclassified labels.
    """
    utilities = _compute_utilities(
        docs, pairs_from_labels(labels, max_pairs), max_pairs
    )
    return _apply_quantile_threshold(
        utilities, _find_best_reject_share(utilities, clean_labels(labels))
    )


def _compute_utilities(docs: DataFrame, pairs: DataFrame, max_pairs: int) -> DataFrame:
    with scratch_table(compute_document_statistics(docs)) as doc_stats:
        return materialize(fit_ranker(doc_stats, pairs, max_pairs).utilities(doc_stats))


def _build_histogram(df: DataFrame, *count_exprs: Column) -> np.ndarray:
    """Return one row of non-empty utility bins in ascending order, then one row per aggregate."""
    bin_rows = (
        df.groupBy(F.round(F.col("utility") / UTILITY_STEP)).agg(*count_exprs).collect()
    )
    return np.array(sorted(bin_rows), float).reshape(-1, 1 + len(count_exprs)).T


def _exclusive_cumulative_shares(counts: np.ndarray) -> np.ndarray:
    return (counts.cumsum() - counts) / max(counts.sum(), 1)


def _find_best_reject_share(utilities: DataFrame, labels: DataFrame) -> float:
    """Find the share with the fewest errors. Rejecting a bin costs its positives less negatives."""
    cost = F.count_if(F.col("label") == 1) - F.count_if(F.col("label") == 0)
    _, counts, costs = _build_histogram(
        utilities.join(labels, "doc_id", "left"), F.count("*"), cost
    )
    errors = costs.cumsum() - costs
    if errors.min(initial=0) == 0:
        return 0.0
    best_indices = np.flatnonzero(errors == errors.min())
    return _exclusive_cumulative_shares(counts)[best_indices[len(best_indices) // 2]]


def _apply_quantile_threshold(utilities: DataFrame, reject_share: float) -> DataFrame:
    """Score rows against a threshold midway between the last rejected and first kept bins."""
    bins, counts = _build_histogram(utilities, F.count("*"))
    midpoints = UTILITY_STEP * (bins + np.append(bins[:1] - 2, bins[:-1])) / 2
    threshold = max(
        midpoints[_exclusive_cumulative_shares(counts) <= reject_share], default=0.0
    )
    scored = utilities.withColumn("score", sigmoid(F.col("utility") - float(threshold)))
    return scored.withColumn("kept", F.col("score") >= 0.5)
