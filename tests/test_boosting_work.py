"""Tests for the memory, aggregation and shuffle costs of a boosting pass, using synthetic data."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from clipwise.models.boosting import blocks, nodes, training
from clipwise.models.boosting.binning import Binning
from clipwise.models.boosting.draws import subsample_counts
from clipwise.models.boosting.model import BoostedModel, iter_binned_blocks
from clipwise.models.boosting.pairs import PairwiseGradientGrid, ScoreGrid
from clipwise.models.boosting.settings import SQUARED_ERROR, BoostingParams
from clipwise.models.boosting.tasks import NodeSums


@pytest.fixture(scope="module")
def binned():
    rng = np.random.default_rng(0)
    values = rng.integers(0, [2, 3, 5, 30, 60, 60], (70_000, 6)).astype(float)
    values[rng.random(values.shape) < 0.1] = np.nan
    binning = Binning([range(count - 1) for count in (2, 3, 5, 30, 60, 60)], [True] * 6)
    return binning, binning.apply(values), rng.integers(-9, 10, len(values)) + 1j


def test_bundled_histograms_match_per_feature_histograms(binned):
    binning, bins, grad_hess = binned
    slots = np.arange(len(grad_hess)) % 2
    expected = np.zeros((2, binning.cells), complex)
    for offset, feature_bins in zip(binning.first_cell[:-1], bins, strict=True):
        np.add.at(expected, (slots, offset + feature_bins), grad_hess)
    assert len(binning._bundles(range(6), 5000)) == 2
    np.testing.assert_array_equal(
        binning.histograms(bins, grad_hess, slots, 2, range(6)), expected
    )


def test_tree_predictions_are_independent_of_block_size(binned):
    binning, bins, grad_hess = binned
    tree = nodes.grow_subtree(
        binning, BoostingParams(depth=9), 0, nodes.ROOT, bins, grad_hess
    )
    block_predictions = [
        nodes.predict_tree(binning, tree, block) for block in np.hsplit(bins, 200)
    ]
    np.testing.assert_array_equal(
        nodes.predict_tree(binning, tree, bins), np.hstack(block_predictions)
    )


@pytest.fixture(scope="module")
def rows(spark):
    label_expr = "int(pmod(hash(id), 300) < id % 200 + id div 200) label"
    return spark.range(20_000).selectExpr("id % 200 a", "id div 200 b", label_expr)


@pytest.fixture
def collected_nodes(monkeypatch):
    """Record the nodes whose partial histograms are collected without being aggregated first."""
    node_ids, original_collect = set(), RDD.collect

    def collect_spy(rdd):
        entries = original_collect(rdd)
        node_ids.update(
            entry[0][1] for entry in entries if isinstance(entry[1], NodeSums)
        )
        return entries

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return node_ids


def test_large_passes_aggregate_histograms_on_executors(
    rows, monkeypatch, collected_nodes
):
    monkeypatch.setattr(type(rows.sparkSession.sparkContext), "defaultParallelism", 8)
    params = BoostingParams(trees=1, depth=2)
    models = training.fit_boosted_models(rows, ["a", "b"], [params] * 130)
    assert not collected_nodes
    baseline = training.fit_boosted(rows, ["a", "b"], params)
    assert (
        len(
            {
                np.sort(model.trees[0], order="node").tobytes()
                for model in (*models, baseline)
            }
        )
        == 1
    )


def test_builds_one_histogram_per_sibling_pair(rows, collected_nodes):
    (tree,) = training.fit_boosted(rows, ["a", "b"], BoostingParams(trees=1)).trees
    assert len(tree) == 7 and sorted(node // 2 for node in collected_nodes) == [
        0,
        1,
        2,
        3,
    ]


def test_blocks_have_bounded_size_and_compact_dtypes(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(400_000).selectExpr("id a", "int(id % 2) label")
    with blocks.CountedRows(df, ["a"], None, 64) as counted_rows:
        row_blocks = counted_rows.blocks([0.0], keyed=False).collect()
    sizes = [block.margins.size for block in row_blocks]
    assert sum(sizes) == 400_000 and max(sizes) < 80_000
    assert sum(array.nbytes for block in row_blocks for array in block) == 11 * 400_000


def test_scoring_uses_bounded_blocks_and_preserves_row_alignment(spark):
    binning = Binning([range(60)], [False])
    values = np.arange(150_000.0)[:, None] % 61
    batches = (pa.array(list(chunk)) for chunk in np.split(values, 15))
    assert [bins.size for bins in iter_binned_blocks(binning, batches)] == [
        70_000,
        70_000,
        10_000,
    ]
    bins = binning.apply(values)
    tree = nodes.grow_subtree(
        binning, BoostingParams(depth=6), 0, nodes.ROOT, bins, values[:, 0] + 1j
    )
    model = BoostedModel(("a",), binning, SQUARED_ERROR, 0.0, (tree,))
    scored = model.score(
        spark.range(0, 150_000, 1, 1).selectExpr("id % 61 a")
    ).toArrow()
    np.testing.assert_array_equal(
        scored["score"], nodes.predict_tree(binning, tree, bins)
    )


def test_small_node_is_not_shuffled_while_sibling_needs_distributed_passes(
    spark, monkeypatch
):
    label_expr = "int(id % 200 < 20 OR pmod(hash(id), 900) < id div 200) label"
    skewed_df = spark.range(20_000).selectExpr("id % 200 a", "id div 200 b", label_expr)
    monkeypatch.setattr(
        RDD, "groupByKey", Mock(side_effect=AssertionError("rows were shuffled"))
    )
    (tree,) = training.fit_boosted(
        skewed_df, ["a", "b"], BoostingParams(trees=1, depth=5)
    ).trees
    assert (
        nodes.get_node_depths(tree["node"].max()) == 4
        and tree["split"][tree["node"] < 4].all()
    )


def test_subsampling_preserves_dtype_and_is_deterministic_per_duplicate():
    keys = np.random.default_rng(0).integers(1 << 62, size=5000)
    count_arrays = [np.full((2, len(keys)), copies, np.uint8) for copies in range(65)]
    sampled = np.array(
        [
            subsample_counts(keys, counts, 0.7, seed=0, tree_number=3)
            for counts in count_arrays
        ]
    )
    increments = np.diff(sampled, axis=0)
    assert sampled.dtype == np.uint8 and not sampled[0].any() and increments.max() == 1
    np.testing.assert_allclose(increments.mean(axis=(1, 2)), 0.7, atol=0.02)


def test_pairwise_derivatives_use_bounded_memory_per_row():
    margin = np.linspace(-1, 1, 65_000)
    grid = ScoreGrid.spanning(-1, 1)
    gradient_grid = PairwiseGradientGrid(grid, np.full(grid.points, 1 + 2j))
    counts = np.ones((2, len(margin)))
    tracemalloc.start()
    try:
        gradient_grid.derivatives(margin, counts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * len(margin)
