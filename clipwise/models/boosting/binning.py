"""Discretise feature values into one-byte bin indices and enumerate candidate splits."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np

MISSING_BIN = 0
NO_SPLIT = 0

# A joint histogram of several features is only faster if it fits in CPU cache and has enough rows.
_MAX_JOINT_CELLS = 20_000
_MIN_ROWS_PER_JOINT_CELL = 4


def nonzero_indices(sums: np.ndarray) -> np.ndarray:
    """Return the flat indices of nonzero complex sums, comparing parts as doubles for speed."""
    return np.flatnonzero((sums.view(float) != 0).view(np.uint16) != 0)


class Binning:
    """Bin boundaries and candidate splits for each feature.

    Bin 0 holds missing values, and ``cuts`` gives the upper bounds that separate the other bins.
    A histogram has one cell per feature and bin. A split sends a contiguous range of bins to the
    left child. The range starts at bin 0 or 1, which lets a tree learn the default direction for
    missing values. Split 0 sends every row left. Bin matrices have shape (features, rows), so each
    feature's bins are contiguous in memory.
    """

    def __init__(
        self, cuts: Sequence[Sequence[float]], has_missing: Sequence[bool]
    ) -> None:
        self.cuts = [np.array(values, float) for values in cuts]
        self.has_missing = list(has_missing)
        self._widths = bins_per_feature = [len(values) + 2 for values in cuts]
        splits = [(0, MISSING_BIN, bins_per_feature[0] - 1)]
        for feature, (num_bins, missing) in enumerate(
            zip(bins_per_feature, has_missing, strict=True)
        ):
            splits += [(feature, MISSING_BIN, last) for last in range(1, num_bins - 1)]
            if missing:
                splits += [
                    (feature, MISSING_BIN + 1, last) for last in range(1, num_bins)
                ]
        self.split_feature, first, last = np.array(splits, np.int32).T.copy()
        self._first_bin, self._further_bins = np.array([first, last - first], np.uint8)
        self.first_cell = np.cumsum([0, *bins_per_feature])
        # Map each cell to the split whose bin range ends there, with and without the missing bin.
        self._ending_at = np.full((2, self.cells), NO_SPLIT, np.int32)
        self._ending_at[first, self.first_cell[self.split_feature] + last] = range(
            len(splits)
        )

    @property
    def cells(self) -> int:
        """The number of cells in a histogram."""
        return int(self.first_cell[-1])

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Convert a (rows, features) matrix of values to a (features, rows) matrix of bins."""
        values = np.ascontiguousarray(values.T)
        bins = np.empty(values.shape, np.uint8)
        for feature, cuts in enumerate(self.cuts):
            bins[feature] = np.searchsorted(cuts, values[feature]) + 1
        bins[~np.isfinite(values)] = MISSING_BIN
        return bins

    def splits_after(self, features: np.ndarray, last_bins: np.ndarray) -> np.ndarray:
        """Return the splits that send missing values and bins up to ``last_bins`` to the left."""
        return self._ending_at[MISSING_BIN, self.first_cell[features] + last_bins]

    def right_of(self, bins: np.ndarray, split: int) -> np.ndarray:
        """Return a mask of the rows that ``split`` sends to the right child."""
        feature_bins = bins[self.split_feature[split]]
        first = self._first_bin[split]
        return (feature_bins - first if first else feature_bins) > self._further_bins[
            split
        ]

    def goes_right(
        self, bins: np.ndarray, splits: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that their own node's split sends to the right child."""
        flat_idx = (
            self.split_feature.take(splits).astype(np.intp) * len(node_idx)
        ).take(node_idx)
        flat_idx += np.arange(len(node_idx))
        feature_bins = bins.take(flat_idx)
        if any(self.has_missing):
            # A bin below the split's range underflows to 255.
            feature_bins -= self._first_bin.take(splits).take(node_idx)
        return feature_bins > self._further_bins.take(splits).take(node_idx)

    def histograms(
        self,
        bins: np.ndarray | Mapping[int, np.ndarray],
        derivatives: np.ndarray,
        node_idx: np.ndarray,
        num_nodes: int,
        features: Sequence[int],
    ) -> np.ndarray:
        """Sum the row derivatives per node and histogram cell for ``features``.

        The first feature is always included because node totals are computed from it.
        """
        sums = np.zeros((num_nodes, self.cells), complex)
        node_offsets = node_idx * self.cells
        flat_idx = np.empty(len(node_idx), np.intp)
        max_cells = (
            min(len(node_idx) // _MIN_ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS)
            // num_nodes
        )
        for bundle in self._bundles({0, *features}, max_cells):
            if len(bundle) > 1:
                self._add_jointly(sums, bundle, bins, derivatives, node_idx)
                continue
            flat_idx[:] = bins[bundle[0]]
            if num_nodes > 1:
                flat_idx += node_offsets
            np.add.at(sums.ravel()[self.first_cell[bundle[0]] :], flat_idx, derivatives)
        return sums

    def totals(self, histograms: np.ndarray) -> np.ndarray:
        """Return the sum of the row derivatives for each histogram."""
        return histograms[:, : self.first_cell[1]].sum(axis=1)

    def candidates(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return histogram indices, split IDs and left sums for splits ending at a nonzero cell."""
        flat = histograms.ravel()
        flat_idx = nonzero_indices(flat)
        node_idx = flat_idx // self.cells
        cells = flat_idx - node_idx * self.cells
        prefix_sums = np.zeros(len(flat_idx) + 1, complex)
        left_sums = flat.take(flat_idx).cumsum(out=prefix_sums[1:])
        feature_offsets = (
            np.arange(0, flat.size, self.cells)[:, None] + self.first_cell[:-1]
        ).ravel()
        bounds = flat_idx.searchsorted(np.concatenate([feature_offsets, [flat.size]]))
        lengths = bounds[1:] - bounds[:-1]
        left_sums -= prefix_sums.take(bounds[:-1]).repeat(lengths)
        if not any(self.has_missing):
            return node_idx, self._ending_at[0].take(cells), left_sums
        splits = self._ending_at.take(cells, axis=1).ravel()
        non_missing_sums = left_sums - flat.take(feature_offsets).repeat(lengths)
        return np.tile(node_idx, 2), splits, np.append(left_sums, non_missing_sums)

    def _bundles(self, features: Iterable[int], max_cells: int) -> list[list[int]]:
        """Group features into bundles with at most ``max_cells`` bin combinations.

        A feature that exceeds the limit by itself gets its own bundle.
        """
        bundles, combinations = [], max_cells + 1
        for feature in sorted(features, key=self._widths.__getitem__):
            combinations *= self._widths[feature]
            if combinations > max_cells:
                bundles.append([])
                combinations = self._widths[feature]
            bundles[-1].append(feature)
        return bundles

    def _add_jointly(
        self,
        sums: np.ndarray,
        bundle: Sequence[int],
        bins: np.ndarray | Mapping[int, np.ndarray],
        derivatives: np.ndarray,
        node_idx: np.ndarray,
    ) -> None:
        """Build a bundle's joint histogram in one pass and write its marginals to ``sums``."""
        flat_idx = node_idx.astype(np.uint16)
        size = len(sums)
        for feature in bundle:
            flat_idx *= self._widths[feature]
            flat_idx += bins[feature]
            size *= self._widths[feature]
        joint = np.zeros(size, complex)
        np.add.at(joint, flat_idx.astype(np.intp), derivatives)
        for feature in reversed(bundle):
            joint = joint.reshape(len(sums), -1, self._widths[feature])
            sums[:, self.first_cell[feature] : self.first_cell[feature + 1]] = (
                joint.sum(axis=1)
            )
            joint = joint.sum(axis=2)
