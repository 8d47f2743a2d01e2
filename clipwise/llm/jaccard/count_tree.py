"""R-trees over count vectors, which give an upper bound on set overlap (Zhang et al. 2017).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The same sum over the upper
corners of two bounding boxes bounds every pair of points inside them.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clipwise.llm.text.arrays import offsets_to_parent_indices

FAN_OUT = 8

# With many more tokens per group, the count vectors of unrelated sets are too similar to prune.
_TOKENS_PER_GROUP = 4
_MIN_GROUPS = 16
_MAX_BATCH_CELLS = 1 << 20


class BoundingBoxes(NamedTuple):
    """One tree level: each box's maximum count per group and its minimum set size."""

    upper: np.ndarray
    smallest: np.ndarray


def build_count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix of token counts per group, with one row for each set of hashed tokens."""
    num_sets = len(offsets) - 1
    num_groups = max(len(tokens) // (num_sets * _TOKENS_PER_GROUP), _MIN_GROUPS)
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * num_groups + tokens % num_groups,
        minlength=num_sets * num_groups,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(num_sets, num_groups)


class CountTree:
    """A packed R-tree in which box ``i`` covers ``FAN_OUT`` children starting at ``i * FAN_OUT``.

    The tree is bulk-loaded top-down, sorting each box along its axis of highest variance. The set
    size is one of the axes.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, height: int) -> None:
        self.order = np.arange(len(points))
        for span in (FAN_OUT**level for level in range(height, 1, -1)):
            for start in range(0, len(points), span):
                indices = self.order[start : start + span]
                coords = np.column_stack([sizes[indices], points[indices]])
                indices[:] = indices[
                    coords[:, coords.var(axis=0).argmax()].argsort(kind="stable")
                ]
        self.levels = [BoundingBoxes(points[self.order], sizes[self.order])]
        for _ in range(height - 1):
            max_counts, min_sizes = self.levels[0]
            starts = np.arange(0, len(max_counts), FAN_OUT)
            parent_level = BoundingBoxes(
                np.maximum.reduceat(max_counts, starts),
                np.minimum.reduceat(min_sizes, starts),
            )
            self.levels.insert(0, parent_level)


def tree_height(num_points: int) -> int:
    """Return the number of levels below the root of a tree with ``num_points`` points."""
    return next(height for height in range(1, 64) if FAN_OUT**height >= num_points)


def find_candidate_pairs(
    left: CountTree, right: CountTree, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two trees of equal height to find pairs whose upper bound meets the threshold."""
    left_idx = right_idx = np.zeros(1, int)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_boxes, right_boxes in zip(left.levels, right.levels, strict=True):
        left_idx = (FAN_OUT * left_idx[:, None] + left_child).ravel()
        right_idx = (FAN_OUT * right_idx[:, None] + right_child).ravel()
        in_bounds = (left_idx < len(left_boxes.upper)) & (
            right_idx < len(right_boxes.upper)
        )
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        max_overlap = sum_pairwise(
            np.minimum, left_boxes.upper, right_boxes.upper, left_idx, right_idx
        )
        is_candidate = is_similar(
            max_overlap,
            left_boxes.smallest[left_idx] + right_boxes.smallest[right_idx],
            percent,
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left.order[left_idx], right.order[right_idx]


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether the overlap is at least ``percent`` of the union."""
    return 100 * overlap >= percent * (summed_sizes - overlap)


def sum_pairwise(
    combine: Callable,
    left: np.ndarray,
    right: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Sum ``combine(left_row, right_row)`` for each pair of indices, in batches of bounded size."""
    sums = np.empty(len(left_idx), int)
    batch_size = _MAX_BATCH_CELLS // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        combined = combine(
            left.take(left_idx[batch], axis=0), right.take(right_idx[batch], axis=0)
        )
        sums[batch] = combined.sum(axis=1)
    return sums
