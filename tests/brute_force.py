"""Naive in-memory reference implementations of the metrics and models."""

import numpy as np
import pyarrow as pa

from clipwise.schemas import FEATURES


def build_feature_matrix(table: pa.Table, features=FEATURES) -> np.ndarray:
    return np.column_stack([np.asarray(table[name], float) for name in features])


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def group_aucs(groups, labels, scores) -> list[float]:
    groups, labels, scores = map(np.asarray, (groups, labels, scores))
    masks = (groups == group for group in np.unique(groups))
    return [
        auc(labels[mask], scores[mask]) for mask in masks if len(set(labels[mask])) == 2
    ]


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def margins(x, weights):
    return x @ weights[:-1] + weights[-1]


def logistic(x, y, cost=2.0, penalty=1.0) -> np.ndarray:
    """Fit logistic regression with damped Newton steps and return the weights, intercept last."""
    design = np.column_stack([x, np.ones(len(x))])
    y = np.asarray(y, float)
    ridge = np.diag([penalty] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(120):
        p = sigmoid(design @ weights)
        hessian = ridge + cost * (design.T * (p * (1 - p))) @ design
        weights -= 0.3 * np.linalg.solve(
            hessian, ridge @ weights + cost * design.T @ (p - y)
        )
    return weights


def fit_ridge(x, y, alpha=1.0) -> np.ndarray:
    centred = x - x.mean(axis=0)
    y = np.asarray(y, float)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
    )
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def fit_elastic_net(x, y, l1, l2) -> np.ndarray:
    """Minimize ``mean(error**2) / 2 + l1 * |w| + l2 * w**2`` by coordinate descent."""
    centred = x - x.mean(axis=0)
    y = np.asarray(y, float)
    gram = centred.T @ centred / len(y)
    moments = centred.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(5000):
        for j in np.flatnonzero(np.diag(gram)):
            rho = moments[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + 2 * l2)
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def fit_predict_newton_tree(
    x, g, h, depth, l2=0.0, min_gain=1e-6, min_weight=1e-3
) -> np.ndarray:
    """Fit an exact greedy tree and return each row's leaf value.

    The split search tries every threshold with both default directions for NaN.
    """

    def node_score(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + l2)

    best_score = node_score(slice(None)) + min_gain
    best_split = None
    for values in x.T if depth else []:
        for threshold in np.unique(values[~np.isnan(values)]):
            for left in (values <= threshold, ~(values > threshold)):
                meets_min_weight = min(h[left].sum(), h[~left].sum()) >= min_weight
                if (
                    meets_min_weight
                    and node_score(left) + node_score(~left) > best_score
                ):
                    best_score = node_score(left) + node_score(~left)
                    best_split = left
    leaf_values = np.full(len(g), -g.sum() / (h.sum() + l2))
    for mask in () if best_split is None else (best_split, ~best_split):
        leaf_values[mask] = fit_predict_newton_tree(
            x[mask], g[mask], h[mask], depth - 1, l2, min_gain, min_weight
        )
    return leaf_values
