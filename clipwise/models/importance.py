"""Permutation feature importance (Breiman 2001)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.models.base import Model, feature_array
from clipwise.models.boosting.model import BoostedModel
from clipwise.models.boosting.nodes import predict_tree
from clipwise.models.boosting.rankings import exact_aucs
from clipwise.models.boosting.settings import LOG_LOSS
from clipwise.operators.metrics import (
    sum_label_counts,
    compute_grouped_auc,
    to_label_counts,
)
from clipwise.operators.ordering import add_global_row_number
from clipwise.operators.tables import number_copies
from clipwise.sources.scratch import scratch_table


def compute_permutation_aucs(
    model: Model, df: DataFrame, features: Sequence[str], seed: int = 0
) -> list[float | None]:
    """Return the AUC with each feature permuted in turn, followed by the baseline AUC.

    Rows are arranged in a random cycle, and each takes the feature value from the next row. The
    cycle depends only on the seed and the data. If only one class is present, every AUC is None.
    """
    numbered_df = number_copies(
        df.select(feature_array(features).alias("values"), "label"), "copy"
    )
    hashed_df = numbered_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), *numbered_df.columns)
    )
    if isinstance(model, BoostedModel) and model.features == tuple(features):
        return _binned_permutation_aucs(model, hashed_df)
    feature_cols = [
        F.when(F.col("variant") == i, F.col("lent")[i])
        .otherwise(F.col("values")[i])
        .alias(name)
        for i, name in enumerate(features)
    ]
    variants = (
        _with_permuted_values(hashed_df)
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(features)))))
        .select(F.col("variant").alias("_variant"), "label", *feature_cols)
    )
    with scratch_table(
        sum_label_counts(to_label_counts(model.score(variants)), ["_variant", "score"])
    ) as counts_df:
        aucs = dict(
            compute_grouped_auc(counts_df, ["_variant"])
            .select("_variant", "auc")
            .collect()
        )
    return [aucs.get(variant) for variant in range(len(features) + 1)]


def _with_permuted_values(hashed_df: DataFrame) -> DataFrame:
    """Add ``lent``, the feature values of the next row in hash order, wrapping around at the end."""
    ordered_df = add_global_row_number(
        hashed_df, ["draw", "values", "label", "copy"], "place"
    )
    position = F.col("place")
    prev_position = F.when(position > 1, position - 1).otherwise(ordered_df.count())
    return ordered_df.join(
        ordered_df.select(prev_position.alias("place"), F.col("values").alias("lent")),
        "place",
    )


def _binned_permutation_aucs(
    model: BoostedModel, hashed_df: DataFrame
) -> list[float | None]:
    """Compute permutation AUCs, binning each row once for all variants since trees only use bins."""
    num_features = len(model.features)
    label = F.col("label")
    combined_bins = F.concat("values", "lent")
    counts = F.array(label, 1 - label)
    with scratch_table(
        hashed_df.withColumn("values", model.binned(F.col("values")))
    ) as binned_df:
        paired_df = _with_permuted_values(binned_df).select(
            combined_bins.alias("bins"), counts.alias("counts")
        )
    with scratch_table(paired_df) as df:
        return exact_aucs(
            df,
            2 * num_features,
            1,
            partial(_score_permutations, model),
            range(num_features + 1),
        )[0]


def _score_permutations(
    model: BoostedModel, variants: range, both: np.ndarray
) -> np.ndarray:
    """Score a block per variant, re-evaluating only the trees that split on the permuted feature.

    ``both`` holds the original bins followed by the permuted bins.
    """
    original_bins, permuted_bins = np.split(both, 2)
    bins = original_bins.copy()
    margins = np.full((len(variants), both.shape[1]), model.start)
    for tree in model.trees:
        baseline = predict_tree(model.binning, tree, original_bins)
        split_features = set(model.binning.split_feature[tree["split"]].tolist())
        for margin, feature in zip(margins, variants, strict=True):
            if feature in split_features:
                bins[feature] = permuted_bins[feature]
                margin += predict_tree(model.binning, tree, bins)
                bins[feature] = original_bins[feature]
            else:
                margin += baseline
    return 1 / (1 + np.exp(-margins)) if model.loss == LOG_LOSS else margins
