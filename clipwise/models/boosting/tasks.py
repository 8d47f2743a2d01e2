"""Executor-side logic for each boosting pass.

Gradient arrays are complex: the real part holds the gradient and the imaginary part the Hessian.
"""

import gc
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from operator import iadd
from typing import NamedTuple

import numpy as np

from clipwise.models.boosting.binning import Binning, nonzero_indices
from clipwise.models.boosting.draws import subsample_counts
from clipwise.models.boosting.losses import derivatives
from clipwise.models.boosting.nodes import (
    ROOT,
    find_best_splits,
    sample_features,
    assign_node_indices,
    grow_subtree,
    predict_tree,
    get_node_depths,
)
from clipwise.models.boosting.pairs import PairwiseGradientGrid, ScoreGrid
from clipwise.models.boosting.settings import BoostingParams

NodeKey = tuple[int, int]
# Maps each model to its partial tree and the nodes to process in the current pass.
Frontier = Mapping[int, tuple[np.ndarray, np.ndarray]]
# Maps an aggregated node to its parent's sums when its sibling is derived by subtraction.
ParentHistograms = Mapping[NodeKey, "NodeSums"]

_REUSED_BYTES = 30 << 20


class Block(NamedTuple):
    """A batch of deduplicated rows: hashes, bins, per-fold label counts and per-model margins.

    The last axis indexes rows. Hashes are omitted unless a model uses row subsampling.
    """

    keys: np.ndarray
    bins: np.ndarray
    counts: np.ndarray
    margins: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        """Concatenate blocks along the row axis."""
        keys, bins, counts, margins = zip(*blocks, strict=True)
        return cls(
            np.hstack(keys), np.hstack(bins), np.dstack(counts), np.hstack(margins)
        )

    def held_out(self, model: int, fold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a model's margins and the label counts for the rows in one fold."""
        rows = np.flatnonzero(self.counts[fold].any(axis=0))
        return self.margins[model].take(rows), self.counts[fold].take(rows, axis=1)


class SparseSums(NamedTuple):
    """Sparse histogram sorted by cell index, so that only nonzero cells are serialized."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> "SparseSums":
        """Build a sparse histogram from the nonzero cells of a dense one."""
        indices = nonzero_indices(histogram)
        return cls(indices.astype(np.int32), histogram.take(indices))

    def plus(self, other: "SparseSums") -> "SparseSums":
        """Return the element-wise sum of two histograms."""
        indices, values = map(np.concatenate, zip(self, other, strict=True))
        order = indices.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(indices.take(order), prepend=-1))
        return SparseSums(
            indices[order[starts]], np.add.reduceat(values.take(order), starts)
        )


class NodeSums(NamedTuple):
    """A node's row count and gradient histogram.

    At a ranker's root, gradients depend on the scores of all blocks. That node instead stores label
    counts per grid point, the score range, and a histogram of sampled label counts for each point.
    """

    rows: int
    histogram: SparseSums
    scores: np.ndarray | float = 0.0
    lowest: float = 0.0
    highest: float = 0.0

    def plus(self, other: "NodeSums") -> "NodeSums":
        """Merge two partial aggregates."""
        return NodeSums(
            self.rows + other.rows,
            self.histogram.plus(other.histogram),
            self.scores + other.scores,
            min(self.lowest, other.lowest),
            max(self.highest, other.highest),
        )

    def minus(self, child: "NodeSums") -> "NodeSums":
        """Subtract a child's sums to get those of its sibling."""
        negated = child.histogram._replace(values=-child.histogram.values)
        return NodeSums(self.rows - child.rows, self.histogram.plus(negated))


class SplitDecision(NamedTuple):
    """A node's split and row count, plus the gradient grid and score range at a ranker's root.

    ``sums`` is retained if one of the children will be derived by histogram subtraction.
    """

    model: int
    decided: np.ndarray
    rows: int
    rivals: PairwiseGradientGrid | None
    extremes: tuple[float, float]
    sums: NodeSums | None


@dataclass(frozen=True, eq=False)
class TreeStep:
    """One boosting iteration, which grows tree ``number`` of every model.

    ``pending`` lists the finished (model, tree) pairs that the blocks' margins don't include yet.
    A ranker has an entry in ``grids`` while its root is being split, and in ``rivals`` afterwards.
    """

    binning: Binning
    quantum: float
    settings: Sequence[BoostingParams]
    number: int
    pending: Sequence[tuple[int, np.ndarray]] = ()
    grids: Mapping[int, ScoreGrid] = field(default_factory=dict)
    rivals: Mapping[int, PairwiseGradientGrid] = field(default_factory=dict)

    def catch_up(self, block: Block) -> Block:
        """Return the block with the pending trees' predictions added to its margins."""
        prepare_worker()
        margins = block.margins.copy() if self.pending else block.margins
        for model, tree in self.pending:
            margins[model] += predict_tree(self.binning, tree, block.bins)
        return block._replace(margins=margins)

    def sum_nodes(
        self, frontier: Frontier, blocks: Iterable[Block]
    ) -> Iterator[tuple[NodeKey, NodeSums]]:
        """Aggregate a partition by (model, node), reading one block at a time."""
        totals, score_ranges = {}, {}
        for block in map(self.catch_up, blocks):
            for model, rows, counts in self._drawn(frontier, block):
                if model in self.grids:
                    sums = self._ranker_root(model, block, rows, counts)
                    bounds = block.margins[model].min(), block.margins[model].max()
                    bounds += score_ranges.get(model, ())
                    score_ranges[model] = min(bounds), max(bounds)
                else:
                    sums = self._level_sums(model, frontier, block, rows, counts)
                totals[model] = (
                    tuple(map(iadd, totals[model], sums)) if model in totals else sums
                )
        for model, (row_counts, histograms, *scores) in totals.items():
            if model in self.grids:
                sums = NodeSums(
                    row_counts, SparseSums.of(histograms), *scores, *score_ranges[model]
                )
                yield (model, ROOT), sums
                continue
            for i, node in enumerate(frontier[model][1].tolist()):
                yield (model, node), NodeSums(
                    int(row_counts[i]), SparseSums.of(histograms[i])
                )

    def decide_siblings(
        self,
        parents: ParentHistograms,
        min_rows_to_cache: int,
        entry: tuple[NodeKey, NodeSums],
    ) -> Iterator[SplitDecision]:
        """Split a node from its global sums, and its sibling too if the parent's sums are cached.

        Nodes with at least ``min_rows_to_cache`` rows retain their sums for histogram subtraction.
        """
        (model, node), sums = entry
        yield self._decide_node(model, node, sums, min_rows_to_cache)
        if (model, node) in parents:
            yield self._decide_node(
                model, node ^ 1, parents[model, node].minus(sums), min_rows_to_cache
            )

    def rows_by_node(
        self, frontier: Frontier, block: Block
    ) -> Iterator[tuple[NodeKey, tuple]]:
        """Yield the bins and gradients of the block's rows, keyed by (model, frontier node)."""
        block = self.catch_up(block)
        for model, sampled_rows, counts in self._drawn(frontier, block):
            nodes = frontier[model][1]
            rows, node_indices, gradients = self._reaching(
                model, frontier, block, sampled_rows, counts
            )
            offsets = np.bincount(node_indices, minlength=len(nodes)).cumsum()
            groups = np.split(
                node_indices.astype(np.uint16).argsort(kind="stable"), offsets[:-1]
            )
            for node, group in zip(nodes.tolist(), groups, strict=True):
                if len(group):
                    yield (model, node), (
                        _take_rows(block.bins, rows.take(group)),
                        gradients.take(group),
                    )

    def finish_branch(
        self, entry: tuple[NodeKey, Iterable[tuple]]
    ) -> tuple[int, np.ndarray]:
        """Grow a small node's subtree to full depth from its rows, gathered from all blocks."""
        prepare_worker()
        (model, node), batches = entry
        arrays = map(np.hstack, zip(*batches, strict=True))
        return model, grow_subtree(
            self.binning, self.settings[model], self.number, node, *arrays
        )

    def finish_share(
        self,
        frontier: Frontier,
        num_partitions: int,
        partition_id: int,
        blocks: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Grow the subtrees assigned to one partition, selecting their rows from all blocks."""
        assigned = {
            model: (tree, nodes[partition_id::num_partitions])
            for model, (tree, nodes) in frontier.items()
        }
        local_frontier = {
            model: entry for model, entry in assigned.items() if len(entry[1])
        }
        for key, batch in self.rows_by_node(local_frontier, Block.joined(blocks)):
            yield self.finish_branch((key, [batch]))

    def grow_whole(self, block: Block) -> Block:
        """Fit and apply every model's next tree on a block that holds the entire dataset."""
        trees = []
        for model, rows, counts in self._drawn(range(len(self.settings)), block):
            batch = _take_rows(block.bins, rows), self._slopes(
                model, block, rows, counts
            )
            trees.append(self.finish_branch(((model, ROOT), [batch])))
        return replace(self, pending=trees).catch_up(block)

    def _decide_node(
        self, model: int, node: int, sums: NodeSums, min_rows_to_cache: int
    ) -> SplitDecision:
        gradient_grid = (
            PairwiseGradientGrid(self.grids[model], sums.scores)
            if model in self.grids
            else None
        )
        (indices, values), histogram = sums.histogram, np.zeros(
            self.binning.cells, complex
        )
        points, cells = np.divmod(indices, self.binning.cells)
        np.add.at(
            histogram,
            cells,
            gradient_grid.at_points(points, values) if gradient_grid else values,
        )
        params = self.settings[model]
        nodes = np.array([node])
        split = find_best_splits(
            self.binning, params, self.number, nodes, self._rounded(histogram)[None]
        )
        should_cache = (
            sums.rows >= min_rows_to_cache and get_node_depths(node) + 1 < params.depth
        )
        cached_sums = (
            sums
            if should_cache and not gradient_grid and params.level_feature_share == 1
            else None
        )
        return SplitDecision(
            model,
            split,
            sums.rows,
            gradient_grid,
            (sums.lowest, sums.highest),
            cached_sums,
        )

    def _drawn(self, models: Iterable[int], block: Block) -> Iterator[tuple]:
        """Yield each model with its sampled row indices and the sampled label counts of all rows."""

        @cache
        def sample_rows(
            seed: int, fraction: float, fold: int | None
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = sum_training_folds(block.counts, fold)
            if fraction < 1:
                counts = subsample_counts(
                    block.keys, counts, fraction, seed, self.number
                )
            return np.flatnonzero(counts.any(axis=0)), counts

        for model in models:
            params = self.settings[model]
            yield model, *sample_rows(
                params.seed, params.row_share, params.held_out_fold
            )

    def _reaching(
        self,
        model: int,
        frontier: Frontier,
        block: Block,
        rows: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that reach a model's frontier, with their node indices and gradients."""
        tree, nodes = frontier[model]
        if nodes[0] == ROOT:
            node_indices = np.zeros(len(rows), np.intp)
        else:
            node_indices = _take_rows(
                assign_node_indices(self.binning, tree, nodes, block.bins), rows
            )
            in_frontier = np.flatnonzero(node_indices < len(nodes))
            rows = _take_rows(rows, in_frontier)
            node_indices = _take_rows(node_indices, in_frontier)
        return rows, node_indices, self._slopes(model, block, rows, counts)

    def _level_sums(
        self,
        model: int,
        frontier: Frontier,
        block: Block,
        rows: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = frontier[model][1]
        rows, node_indices, gradients = self._reaching(
            model, frontier, block, rows, counts
        )
        features = self._features(model, nodes[0])
        bins = {
            feature: _take_rows(block.bins[feature], rows) for feature in {0, *features}
        }
        histograms = self.binning.histograms(
            bins, gradients, node_indices, len(nodes), features
        )
        row_counts = (
            np.bincount(node_indices, minlength=len(nodes))
            if len(nodes) > 1
            else [len(rows)]
        )
        return np.array(row_counts), histograms

    def _features(self, model: int, node: int) -> list[int]:
        return sample_features(
            self.binning, self.settings[model], self.number, get_node_depths(node)
        )

    def _slopes(
        self, model: int, block: Block, rows: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        margin = _take_rows(block.margins[model], rows)
        counts = _take_rows(counts, rows).astype(float)
        if model in self.rivals:
            return self._rounded(self.rivals[model].derivatives(margin, counts))
        return self._rounded(derivatives(self.settings[model].loss, margin, counts))

    def _ranker_root(
        self, model: int, block: Block, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        grid = self.grids[model]
        margins = block.margins[model]

        def interpolate_counts(
            label_counts: np.ndarray, scores: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            points, weights = grid.place(scores)
            return (
                points.ravel(),
                self._rounded(
                    weights * (label_counts[0] + 1j * label_counts[1])
                ).ravel(),
            )

        train_counts = sum_training_folds(
            block.counts, self.settings[model].held_out_fold
        )
        score_histogram = np.zeros(grid.points, complex)
        np.add.at(score_histogram, *interpolate_counts(train_counts, margins))
        points, sampled_counts = interpolate_counts(
            _take_rows(counts, rows), _take_rows(margins, rows)
        )
        features = self._features(model, ROOT)
        tiled_bins = {
            feature: np.tile(_take_rows(block.bins[feature], rows), 2)
            for feature in {0, *features}
        }
        point_histograms = self.binning.histograms(
            tiled_bins, sampled_counts, points, grid.points, features
        )
        return len(rows), point_histograms, score_histogram

    def _rounded(self, values: np.ndarray) -> np.ndarray:
        quantized = values.view(float) * (1 / self.quantum)
        np.rint(quantized, out=quantized)
        quantized *= self.quantum
        return quantized.view(complex)


def sum_training_folds(counts: np.ndarray, held_out_fold: int | None) -> np.ndarray:
    """Sum label counts over all folds except the held-out one."""
    totals = counts.sum(axis=0, dtype=counts.dtype)
    return totals if held_out_fold is None else totals - counts[held_out_fold]


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select rows by index, skipping the copy if all are selected. Indices must be ascending."""
    return values if len(rows) == values.shape[-1] else values.take(rows, axis=-1)


@cache
def prepare_worker() -> None:
    """Reduce GC and allocator overhead in a worker, which would otherwise dominate a short pass.

    Workers run garbage collection after each task, so loaded modules are frozen to exclude them.
    The C allocator also returns freed arrays to the OS, causing repeated page faults, until it has
    freed a larger one. Allocating and discarding one large array raises that threshold.
    """
    gc.collect()
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)
