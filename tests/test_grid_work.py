"""Tests for the computational cost of grid search on row-partitioned synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest

from clipwise.models.boosting import nodes, training
from clipwise.models.boosting.binning import Binning
from clipwise.models.boosting.blocks import CountedRows
from clipwise.models.boosting.settings import BoostingParams
from tests.brute_force import auc

FEATURE_NAMES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    label_expr = "int(pmod(hash(id), 100) < id % 50 + id div 50) label"
    return spark.range(3000).selectExpr(
        "id % 50 a", "nullif(id div 50, 7) b", label_expr
    )


def test_node_assignment_evaluates_only_ancestor_splits_for_sparse_frontier():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 30, (60_000, 4)).astype(float)
    values[rng.random(values.shape) < 0.1] = np.nan
    binning = Binning([range(29)] * 4, [True] * 4)
    bins = binning.apply(values)
    grad_hess = np.nan_to_num(values, nan=40).sum(axis=1) + 1j
    tree = nodes.grow_subtree(
        binning, BoostingParams(depth=10), 0, nodes.ROOT, bins, grad_hess
    )
    target_nodes = np.array([5, 101, 1030, 1031])
    subtree_prefixes = tuple(map(bin, target_nodes))
    tree = tree[[not bin(node).startswith(subtree_prefixes) for node in tree["node"]]]
    indices_per_block = [
        nodes.assign_node_indices(binning, tree, target_nodes, block)
        for block in np.hsplit(bins, 200)
    ]
    binning_spy = Mock(wraps=binning)
    actual = nodes.assign_node_indices(binning_spy, tree, target_nodes, bins)
    np.testing.assert_array_equal(actual, np.hstack(indices_per_block), strict=True)
    assert set(actual) == {0, 1, 2, 3, 4}
    assert binning_spy.right_of.call_count == 15 and not binning_spy.goes_right.called


def test_large_nodes_build_one_child_histogram_when_cache_is_limited(
    spark, monkeypatch
):
    skewed_df = spark.range(3000).selectExpr(
        "id % 50 a",
        "id div 50 b",
        "int(id % 50 IN (0, 49) OR id div 50 IN (0, 59)) label",
    )
    params = BoostingParams(trees=1)
    (expected,) = training.fit_boosted(skewed_df, FEATURE_NAMES, params).trees
    histogram_counts = []
    original_split_level = training.Booster._split_level

    def split_level_spy(booster, step, frontier, *args):
        histogram_counts.append([len(node_ids) for _, node_ids in frontier.values()])
        return original_split_level(booster, step, frontier, *args)

    monkeypatch.setattr(training.Booster, "_split_level", split_level_spy)
    monkeypatch.setattr(training, "_MAX_KEPT_CELLS", 400)
    models = training.fit_boosted_models(skewed_df, FEATURE_NAMES, [params] * 4)
    assert histogram_counts == [[1] * 4] * 3
    trees = expected, *(model.trees[0] for model in models)
    assert len({np.sort(tree, order="node").tobytes() for tree in trees}) == 1
