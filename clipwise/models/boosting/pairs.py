"""Pairwise ranking loss over all positive-negative pairs, without materializing the pairs.

Each pair contributes the logistic loss of its score difference (Burges et al. 2005). A row's
gradient and Hessian therefore depend only on its own score and on the score distribution of the
opposite class, which is approximated by a histogram aggregated over all blocks.
"""

import math
from dataclasses import dataclass

import numpy as np

_MIN_GRID_SPACING = 1 / 16
_MAX_GRID_POINTS = 512


@dataclass(frozen=True)
class ScoreGrid:
    """Uniform grid over the score range. Each row is interpolated between its two nearest points."""

    first: float
    spacing: float
    points: int

    @classmethod
    def spanning(cls, min_score: float, max_score: float) -> "ScoreGrid":
        """Return the finest grid of bounded size that covers the score range."""
        spacing = max(_MIN_GRID_SPACING, (max_score - min_score) / _MAX_GRID_POINTS)
        return cls(
            min_score, spacing, math.floor((max_score - min_score) / spacing) + 2
        )

    def place(self, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each margin's lower and upper grid indices and their interpolation weights."""
        position = (margin - self.first) / self.spacing
        lower = position.astype(np.intp)
        fraction = position - lower
        return np.stack([lower, lower + 1]), np.stack([1 - fraction, fraction])


class PairwiseGradientGrid:
    """Lookup table of gradients and Hessians for one positive and one negative at each grid point.

    ``score_histogram`` holds positive counts in its real part and negative counts in its imaginary
    part. The loss is normalized so that the total weight of all pairs equals the row count.
    """

    def __init__(self, grid: ScoreGrid, score_histogram: np.ndarray) -> None:
        self._grid = grid
        self.table = np.zeros((2, grid.points), complex)
        positives = score_histogram.real
        negatives = score_histogram.imag
        if positives.any() and negatives.any():
            score_diff = grid.spacing * np.arange(1 - grid.points, grid.points)
            misrank_prob = (1 - np.tanh(score_diff / 2)) / 2
            hessian = 2j * misrank_prob * (1 - misrank_prob)
            self.table[0] = np.convolve(hessian - misrank_prob, negatives, "valid")
            self.table[1] = np.convolve(hessian + 1 - misrank_prob, positives, "valid")
            self.table *= 1 / positives.sum() + 1 / negatives.sum()

    def derivatives(self, margin: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Interpolate each row's gradient and Hessian. ``counts`` is (positives, negatives)."""
        points, weights = self._grid.place(margin)
        result = np.zeros(len(margin), complex)
        for component, table in (
            (result.real, self.table.real),
            (result.imag, self.table.imag),
        ):
            for class_counts, class_table in zip(counts, table, strict=True):
                interpolated = class_table.take(points[0]) * weights[0]
                interpolated += class_table.take(points[1]) * weights[1]
                interpolated *= class_counts
                component += interpolated
        return result

    def at_points(self, points: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
        """Return gradients and Hessians at grid points for counts encoded like ``score_histogram``."""
        positive_gradients, negative_gradients = self.table.take(points, axis=1)
        return (
            positive_gradients * label_counts.real
            + negative_gradients * label_counts.imag
        )
