"""Histogram-based split finding (Chen and Guestrin 2016) and tree traversal.

A tree is an array of split records, one per evaluated node. The root is node 1 and node ``n`` has
children ``2n`` and ``2n + 1``, so subtrees grown in different tasks can be merged by concatenation.
"""

import numpy as np

from clipwise.models.boosting.binning import NO_SPLIT, Binning
from clipwise.models.boosting.settings import BoostingParams

ROOT = 1
NODE_DTYPE = np.dtype(
    [("node", "i4"), ("split", "i4"), ("values", "f8", 2), ("weights", "f4", 2)]
)
_GAIN_EPSILON = 1e-6
_FEATURE_SAMPLING_STREAM = 1
# Up to this depth, evaluating every split on all rows is faster than a per-row split lookup.
_NARROW_LEVELS = 6
_MIN_ROWS_PER_TEST = 500
# The same holds at any depth with at most this many ancestor splits. Node indices then fit a byte.
_MAX_TESTS = 128


def get_node_depths(nodes: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with the root at depth 0."""
    return np.frexp(nodes)[1] - 1


def get_child_nodes(records: np.ndarray) -> np.ndarray:
    """Return the children of the nodes that were split."""
    parents = records["node"][records["split"] != NO_SPLIT]
    return np.concatenate([2 * parents, 2 * parents + 1])


def sample_features(
    binning: Binning, params: BoostingParams, tree_number: int, level: int | None = None
) -> list[int]:
    """Sample the candidate features for a tree or level. Every task gets the same sample."""
    sampled = np.arange(len(binning.cuts))
    if params.draws_features:
        fractions = {0: params.tree_feature_share}
        if level is not None:
            fractions[level + 1] = params.level_feature_share
        for sample_id, fraction in fractions.items():
            rng = np.random.default_rng(
                [params.seed, tree_number, sample_id, _FEATURE_SAMPLING_STREAM]
            )
            sampled = rng.permutation(sampled)[: max(int(fraction * len(sampled)), 1)]
    return sampled.tolist()


def find_best_splits(
    binning: Binning,
    params: BoostingParams,
    tree_number: int,
    nodes: np.ndarray,
    histograms: np.ndarray,
) -> np.ndarray:
    """Return each node's best split, if any, with the value and weight of both children.

    All ``nodes`` must be on the same level. Ties are broken by lowest feature, then lowest bin.
    """

    def regularised_hessian(sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums.imag, params.min_child_weight) + params.l2

    totals = binning.totals(histograms)
    node_idx, splits, left = binning.candidates(histograms)
    right = totals.take(node_idx) - left
    scores = left.real**2 / regularised_hessian(left)
    scores += right.real**2 / regularised_hessian(right)
    scores *= (np.minimum(left.imag, right.imag) >= params.min_child_weight) & (
        splits != NO_SPLIT
    )
    if params.draws_features:
        feature_mask = np.zeros(len(binning.cuts), bool)
        feature_mask[
            sample_features(binning, params, tree_number, get_node_depths(nodes[0]))
        ] = True
        scores *= feature_mask[binning.split_feature].take(splits)
    best_scores = totals.real**2 / regularised_hessian(totals) + max(
        params.min_gain, _GAIN_EPSILON
    )
    best_scores = np.nextafter(best_scores, np.inf)
    np.maximum.at(best_scores, node_idx, scores)
    tied_idx = np.flatnonzero(scores == best_scores.take(node_idx))
    best_splits = np.full(len(nodes), len(binning.split_feature), splits.dtype)
    np.minimum.at(best_splits, node_idx[tied_idx], splits[tied_idx])
    best_idx = tied_idx[splits[tied_idx] == best_splits[node_idx[tied_idx]]]

    records = np.zeros(len(nodes), NODE_DTYPE)
    child_sums = totals[:, None].repeat(2, axis=1)
    records["node"], records["split"][node_idx[best_idx]] = nodes, splits[best_idx]
    child_sums[node_idx[best_idx], 0] = left[best_idx]
    child_sums[:, 1] -= child_sums[:, 0]
    records["values"], records["weights"] = (
        -params.rate * child_sums.real / regularised_hessian(child_sums),
        child_sums.imag,
    )
    return records


def grow_subtree(
    binning: Binning,
    params: BoostingParams,
    tree_number: int,
    subtree_root: int,
    bins: np.ndarray,
    derivatives: np.ndarray,
) -> np.ndarray:
    """Grow the subtree at ``subtree_root`` from the rows that reach that node.

    Uses histogram subtraction: only the smaller child's histogram is built from rows, and its
    sibling's is obtained by subtracting it from the parent's.
    """
    nodes = np.array([subtree_root])
    node_idx = np.zeros(len(derivatives), np.intp)
    features = sample_features(binning, params, tree_number)
    histograms = binning.histograms(bins, derivatives, node_idx, 1, features)
    subtree = []
    for level in range(get_node_depths(subtree_root), params.depth):
        subtree.append(
            find_best_splits(binning, params, tree_number, nodes, histograms)
        )
        splits = subtree[-1]["split"].astype(np.intp)
        parents = np.flatnonzero(splits != NO_SPLIT)
        if level + 1 == params.depth or not len(parents):
            break
        # Rows that have reached a leaf share a sentinel index after the active nodes.
        child_idx = 2 * node_idx + binning.goes_right(
            bins, np.append(splits, NO_SPLIT), node_idx
        )
        child_sizes = np.bincount(child_idx, minlength=2 * len(nodes) + 2)
        smaller_children = 2 * parents + (
            child_sizes[2 * parents + 1] < child_sizes[2 * parents]
        )
        active_children = np.concatenate([smaller_children, smaller_children ^ 1])
        nodes = 2 * nodes[active_children // 2] + active_children % 2
        node_idx = _build_index_lookup(active_children, len(child_sizes)).take(
            child_idx
        )
        rows = np.flatnonzero(node_idx < len(parents))
        parent_histograms = histograms
        histograms = binning.histograms(
            bins.take(rows, axis=1),
            derivatives.take(rows),
            node_idx.take(rows),
            len(nodes),
            features,
        )
        smaller_histograms, sibling_histograms = histograms.reshape(2, len(parents), -1)
        parent_histograms.take(parents, axis=0, out=sibling_histograms, mode="clip")
        sibling_histograms -= smaller_histograms
    return np.concatenate(subtree)


def assign_node_indices(
    binning: Binning, tree: np.ndarray, nodes: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the index in ``nodes`` of each row's active node, or ``len(nodes)`` if it has none."""
    depth = get_node_depths(nodes.max())
    max_tests = min(bins.shape[1] // _MIN_ROWS_PER_TEST, _MAX_TESTS)
    if len(nodes) <= max_tests:
        ancestors = {
            node >> i for node in nodes.tolist() for i in range(1, node.bit_length())
        }
        if len(ancestors) <= max_tests:
            return _assign_by_paths(binning, tree, ancestors, nodes, bins)
    index_lookup = _build_index_lookup(_leftmost_descendants(nodes, depth), 2 << depth)
    return index_lookup.take(_traverse_to_depth(binning, tree, bins, depth))


def get_leaves(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node IDs, values and weights of a fitted tree's leaves."""
    children = 2 * tree["node"][:, None] + (0, 1)
    is_leaf = ~np.isin(children, tree["node"], kind="table")
    return children[is_leaf], tree["values"][is_leaf], tree["weights"][is_leaf]


def predict_tree(binning: Binning, tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a fitted tree's contribution to each row's margin."""
    nodes, values, _ = get_leaves(tree)
    depth = get_node_depths(nodes.max())
    values_by_node = np.zeros(2 << depth)
    values_by_node[_leftmost_descendants(nodes, depth)] = values
    return values_by_node.take(_traverse_to_depth(binning, tree, bins, depth))


def _assign_by_paths(
    binning: Binning,
    tree: np.ndarray,
    ancestors: set[int],
    nodes: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Return each row's index in ``nodes`` by evaluating only the splits of their ``ancestors``."""
    splits = dict(zip(tree["node"].tolist(), tree["split"].tolist(), strict=True))
    node_masks = {ROOT: np.ones(bins.shape[1], bool)}
    for node in sorted(ancestors):
        mask = node_masks.pop(node)
        right_mask = mask & binning.right_of(bins, splits.get(node, NO_SPLIT))
        mask ^= right_mask
        node_masks[2 * node], node_masks[2 * node + 1] = mask, right_mask
    node_idx = np.full(bins.shape[1], len(nodes), np.uint8)
    for i, node in enumerate(nodes.tolist()):
        node_idx -= node_masks[node].view(np.uint8) * (len(nodes) - i)
    return node_idx.astype(np.intp)


def _traverse_to_depth(
    binning: Binning, tree: np.ndarray, bins: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's node at ``depth``. Rows go left at nodes that have no split."""
    upper_nodes = tree[tree["node"] < 1 << depth]
    splits = np.full(1 << depth, NO_SPLIT)
    splits[upper_nodes["node"]] = upper_nodes["split"]
    nodes = np.full(bins.shape[1], ROOT, np.uint8)
    narrow_levels = min(
        depth, _NARROW_LEVELS, (len(nodes) // _MIN_ROWS_PER_TEST).bit_length()
    )
    for level in range(narrow_levels):
        right_mask = np.zeros(len(nodes), bool)
        for node, split in enumerate(
            splits[1 << level : 2 << level].tolist(), 1 << level
        ):
            if split != NO_SPLIT:
                right_mask |= (nodes == node) & binning.right_of(bins, split)
        nodes += nodes
        nodes += right_mask.view(np.uint8)
    nodes = nodes.astype(np.intp)
    for _ in range(narrow_levels, depth):
        nodes += nodes + binning.goes_right(bins, splits, nodes)
    return nodes


def _build_index_lookup(ids: np.ndarray, size: int) -> np.ndarray:
    """Map each integer below ``size`` to its index in ``ids``, or to ``len(ids)`` if absent."""
    lookup = np.full(size, len(ids))
    lookup[ids] = np.arange(len(ids))
    return lookup


def _leftmost_descendants(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes << (depth - get_node_depths(nodes))
