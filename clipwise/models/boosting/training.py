"""Distributed training of gradient-boosted trees, for any number of models at once.

As in PLANET (Panda et al. 2009), large nodes are split using histograms aggregated over all blocks,
one pass per level. Once a non-root node is known to be small, its rows are shuffled to a single
task that grows the subtree, so deep levels need neither extra passes nor large histograms.
Sums are exact, so both strategies produce identical splits. This also allows histogram subtraction:
only the lower-weight sibling is aggregated, and the other is derived from the parent.

Training takes hundreds to thousands of short passes over cached NumPy blocks. As in MLlib, they run
as RDD jobs, because query planning would take longer than the pass itself.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from clipwise.models.boosting.block_cache import TREES_PER_CHECKPOINT, BlockCache
from clipwise.models.boosting.blocks import CountedRows
from clipwise.models.boosting.model import BoostedModel
from clipwise.models.boosting.nodes import NODE_DTYPE, ROOT, get_child_nodes, get_leaves
from clipwise.models.boosting.pairs import ScoreGrid
from clipwise.models.boosting.settings import PAIRWISE, BoostingParams
from clipwise.models.boosting.tasks import (
    Block,
    SplitDecision,
    Frontier,
    NodeSums,
    ParentHistograms,
    TreeStep,
)

# Maximum distinct rows in a subtree grown by a single task. Subtrees are also capped at a quarter
# of the table, unless they are so small that one pass costs more than growing the whole subtree.
SUBTREE_ROWS = 100_000

_SMALL_SUBTREE_ROWS = 5_000
_SUBTREE_ROWS_PER_TASK = 2_000_000
# Shuffling rows costs about as much as two passes.
_MIN_SUBTREE_LEVELS = 3
# Up to this depth, the histograms of a whole level are small.
_MAX_SUMMED_DEPTH = 6
_MAX_COLLECTED_CELLS = 1 << 20
# Once rows * models reaches this, a pass takes longer than a shuffle, so collect far less to the driver.
_LONG_PASS_WORK = 2_500_000
_MAX_COLLECTED_CELLS_OF_LONG_PASS = 1 << 16
# Memory limits: each task holds all node histograms of a pass, and the driver the cached parents.
_MAX_PASS_CELLS = 1 << 22
_MAX_KEPT_CELLS = 1 << 16
# Every pass reapplies the pending trees. Above this many rows, caching updated margins is cheaper.
_MAX_REAPPLIED_ROWS = 400_000
# Regardless of row count, reapplying this many nodes per model is cheaper than caching margins.
_MIN_REAPPLIED_NODES = 32


class Booster:
    """Trains several models on the same data, one tree at a time. Use as a context manager.

    If ``folds`` is set, the data needs a zero-based ``fold`` column. A ``CountedRows`` instance
    can be shared by several boosters.
    """

    def __init__(
        self,
        train: DataFrame | CountedRows,
        features: Sequence[str],
        settings: Sequence[BoostingParams],
        folds: int | None = None,
        max_subtree_rows: int = SUBTREE_ROWS,
    ) -> None:
        self._made, dataset = ExitStack(), train
        if isinstance(train, DataFrame):
            max_bins = max(params.bins for params in settings)
            dataset = self._made.enter_context(
                CountedRows(train, features, folds, max_bins)
            )
        self._spark = dataset.spark
        self._binning = dataset.binning
        self._quantum = dataset.quantum
        self._settings = tuple(settings)
        self._rows = dataset.size
        self._branch_rows = min(
            max_subtree_rows, max(dataset.size // 4, _SMALL_SUBTREE_ROWS)
        )
        self._is_trifling = dataset.size <= _SMALL_SUBTREE_ROWS
        is_long_pass = dataset.size * len(settings) >= _LONG_PASS_WORK
        self._max_collected = (
            _MAX_COLLECTED_CELLS_OF_LONG_PASS if is_long_pass else _MAX_COLLECTED_CELLS
        )
        self._pending: list[tuple[int, np.ndarray]] = []
        self._extremes = {
            m: (0.0, 0.0)
            for m, params in enumerate(settings)
            if params.loss == PAIRWISE
        }
        self.size = 0
        self.untrained = [
            BoostedModel(dataset.features, dataset.binning, params.loss, base_margin)
            for params, base_margin in zip(
                settings, dataset.starts(settings), strict=True
            )
        ]
        self._blocks = BlockCache(self._spark)
        base_margins = [model.start for model in self.untrained]
        subsamples_rows = any(params.row_share < 1 for params in settings)
        self._blocks.advance(
            dataset.blocks(base_margins, keyed=subsamples_rows), trees=0
        )
        self._tasks = self._blocks.current.getNumPartitions()
        self._max_pending = max(
            min(_MAX_REAPPLIED_ROWS * self._tasks / dataset.size, TREES_PER_CHECKPOINT),
            sum(_MIN_REAPPLIED_NODES >> params.depth for params in settings),
        )

    def __enter__(self) -> "Booster":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.release(keep=0)
        self._made.close()

    def extend(self, models: Sequence[BoostedModel], size: int) -> list[BoostedModel]:
        """Continue training the current models until the largest has ``size`` trees."""
        trees = [list(model.trees) for model in models]
        while self.size < size:
            for model, tree in self.grow().items():
                trees[model].append(tree)
        return [
            replace(model, trees=tuple(ensemble))
            for model, ensemble in zip(models, trees, strict=True)
        ]

    def grow(self) -> dict[int, np.ndarray]:
        """Fit, add and return the next tree of every model that is below its tree limit."""
        trees = self.propose()
        self.add(trees)
        return trees

    def propose(self) -> dict[int, np.ndarray]:
        """Fit the next trees without adding them."""
        if len(self._pending) >= self._max_pending:
            self._catch_up()
        step = self._step()
        large_nodes = {
            m: [ROOT]
            for m, params in enumerate(self._settings)
            if self.size < params.trees
        }
        small_nodes = defaultdict(list)
        small_rows = 0
        large_rows = self._rows * len(large_nodes)
        parents = {}
        tree_parts = {model: [np.empty(0, NODE_DTYPE)] for model in large_nodes}
        for level in range(
            1, max(self._settings[model].depth for model in large_nodes) + 1
        ):
            min_rows_to_cache = self._kept_rows(
                sum(map(len, large_nodes.values())), large_rows
            )
            decisions = self._split_level(
                step,
                _build_frontier(tree_parts, large_nodes),
                parents,
                min_rows_to_cache,
            )
            large_nodes, large_rows, parents = defaultdict(list), 0, {}
            if ranker_roots := [decision for decision in decisions if decision.rivals]:
                step = replace(
                    step, grids={}, rivals={d.model: d.rivals for d in ranker_roots}
                )
                self._extremes |= {d.model: d.extremes for d in ranker_roots}
            max_node_rows = {
                d.model: d.rows for d in sorted(decisions, key=lambda d: d.rows)
            }
            for model, split, rows, *_, sums in decisions:
                tree_parts[model].append(split)
                if not (levels_left := self._settings[model].depth - level):
                    continue
                should_shuffle = model in small_nodes or self._shuffle_pays(
                    model, levels_left, max_node_rows[model]
                )
                if rows <= self._branch_rows and should_shuffle:
                    small_nodes[model].extend(get_child_nodes(split))
                    small_rows += rows
                    continue
                large_rows += rows
                if sums and len(children := get_child_nodes(split)):
                    smaller_child = int(children[split["weights"].argmin()])
                    large_nodes[model].append(smaller_child)
                    parents[model, smaller_child] = sums
                else:
                    large_nodes[model].extend(get_child_nodes(split))
        for model, subtree in self._finish_branches(
            step, _build_frontier(tree_parts, small_nodes), small_rows
        ):
            tree_parts[model].append(subtree)
        self._blocks.release(keep=1)
        return {model: np.concatenate(parts) for model, parts in tree_parts.items()}

    def add(self, trees: dict[int, np.ndarray]) -> None:
        """Add one tree to each given model. Cached margins are updated lazily, in batches."""
        self._pending.extend(trees.items())
        self.size += 1
        for model in trees.keys() & self._extremes.keys():
            (min_score, max_score), leaf_values = (
                self._extremes[model],
                get_leaves(trees[model])[1],
            )
            self._extremes[model] = (
                min_score + leaf_values.min(),
                max_score + leaf_values.max(),
            )

    def scored_blocks(self) -> RDD[Block]:
        """Return the cached blocks with up-to-date margins. Use them before growing more trees."""
        self._catch_up()
        return self._blocks.current

    def _step(self) -> TreeStep:
        pending = tuple(self._pending)
        grids = {
            model: ScoreGrid.spanning(*bounds)
            for model, bounds in self._extremes.items()
        }
        return TreeStep(
            self._binning, self._quantum, self._settings, self.size, pending, grids
        )

    def _catch_up(self) -> None:
        if self._pending:
            self._blocks.advance(
                self._blocks.current.map(self._step().catch_up), self.size
            )
            self._pending = []

    def _shuffle_pays(self, model: int, levels_left: int, max_node_rows: int) -> bool:
        """Return whether shuffling small nodes saves passes or avoids very large histograms.

        Passes continue until the largest node is also small, and its size at best halves per level.
        """
        if (spare_levels := levels_left - _MIN_SUBTREE_LEVELS) < 0:
            return False
        is_deep = self._settings[model].depth > _MAX_SUMMED_DEPTH
        return is_deep or max_node_rows <= self._branch_rows << spare_levels

    def _kept_rows(self, node_count: int, rows: int) -> int:
        """Return the minimum row count for caching a node's sums, given the level's total ``rows``.

        If the aggregated nodes and their siblings don't all fit, the largest take priority.
        """
        capacity = _MAX_KEPT_CELLS / self._binning.cells
        return 0 if node_count <= capacity else math.ceil(rows / (2 * capacity))

    def _split_level(
        self,
        step: TreeStep,
        frontier: Frontier,
        parents: ParentHistograms,
        min_rows_to_cache: int,
    ) -> list[SplitDecision]:
        """Split one level. Merge histograms on the driver if their total size is small, else shuffle."""
        if not frontier:
            return []
        node_count = sum(len(nodes) for _, nodes in frontier.values())
        points = sum(
            step.grids[model].points - 1
            for model in frontier.keys() & step.grids.keys()
        )
        cells = (node_count + points) * self._binning.cells
        if cells > _MAX_PASS_CELLS and len(frontier) > 1:
            halves = (dict(list(frontier.items())[offset::2]) for offset in (0, 1))
            return [
                d
                for half in halves
                for d in self._split_level(step, half, parents, min_rows_to_cache)
            ]
        find_splits = partial(step.decide_siblings, parents, min_rows_to_cache)
        partials = self._blocks.current.mapPartitions(partial(step.sum_nodes, frontier))
        if self._tasks * cells > self._max_collected:
            aggregated = partials.reduceByKey(
                NodeSums.plus, min(node_count, self._tasks)
            )
            return collect_and_clean_shuffles(aggregated.flatMap(find_splits))
        totals = {}
        for key, sums in partials.collect():
            totals[key] = totals[key].plus(sums) if key in totals else sums
        return [decision for entry in totals.items() for decision in find_splits(entry)]

    def _finish_branches(
        self, step: TreeStep, frontier: Frontier, rows: int
    ) -> list[tuple]:
        """Partition the small nodes round-robin, along with their rows, and grow their subtrees.

        For very small tables, tasks read their rows from the replicated cache to avoid a shuffle.
        """
        if not frontier:
            return []
        if self._is_trifling:
            grow_subtrees = partial(step.finish_share, frontier, self._tasks)
            return self._blocks.replicated.mapPartitionsWithIndex(
                grow_subtrees
            ).collect()
        keys = [
            (model, node)
            for model, (_, nodes) in frontier.items()
            for node in nodes.tolist()
        ]
        index_by_key = {
            key: i for i, key in enumerate(sorted(keys, key=lambda k: k[::-1]))
        }
        num_partitions = min(
            max(self._tasks, rows // _SUBTREE_ROWS_PER_TASK), len(keys)
        )
        by_node = self._blocks.current.flatMap(partial(step.rows_by_node, frontier))
        return collect_and_clean_shuffles(
            by_node.groupByKey(num_partitions, index_by_key.get).map(step.finish_branch)
        )


def fit_boosted(
    train: DataFrame, features: Sequence[str], settings: BoostingParams
) -> BoostedModel:
    """Fit one boosted model."""
    return fit_boosted_models(train, features, [settings])[0]


def fit_boosted_models(
    train: DataFrame,
    features: Sequence[str],
    settings: Sequence[BoostingParams],
    folds: int | None = None,
) -> list[BoostedModel]:
    """Fit several boosted models together, sharing passes over the data."""
    with Booster(train, features, settings, folds) as booster:
        return booster.extend(
            booster.untrained, max(params.trees for params in settings)
        )


def _build_frontier(tree_parts: dict[int, list], nodes: dict[int, list]) -> Frontier:
    return {
        m: (np.concatenate(tree_parts[m]), np.sort(ids))
        for m, ids in sorted(nodes.items())
        if ids
    }


def collect_and_clean_shuffles(rdd: RDD) -> list:
    """Collect an RDD and delete its shuffle files.

    Thousands of shuffles would otherwise fill the disks long before garbage collection frees them.
    """
    collected = rdd.collect()
    rdd.cleanShuffleDependencies()
    return collected
