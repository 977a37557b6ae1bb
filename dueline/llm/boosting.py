"""Histogram-based gradient-boosted decision trees for binary classification."""

from typing import NamedTuple

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_ROWS_PER_TREE = 8000


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of a feature matrix."""
        total = np.zeros(len(samples))
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        for features, thresholds, leaves in zip(*self, strict=True):
            node = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> Forest:
    """Fit by Newton boosting on the log loss. With no training samples, all logits are zero."""
    shape = (trees if len(samples) else 0, 2**depth - 1)
    forest = Forest(
        np.zeros(shape, np.intp), np.zeros(shape), np.zeros((shape[0], 2**depth))
    )
    if not len(samples):
        return forest
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(list(map(np.searchsorted, edges, samples.T)))
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(samples))
    for tree in range(trees):
        prob = 1 / (1 + np.exp(-logits))
        gradient = prob - labels
        hessian = prob * (1 - prob)
        # Gradient-based sampling: keep rows with large gradients, and a reweighted sample of others.
        sampling_prob = np.minimum(
            1, _ROWS_PER_TREE * np.abs(gradient) / np.abs(gradient).sum()
        )
        selected = np.flatnonzero(rng.random(len(samples)) < sampling_prob)
        grad_hess = (
            np.stack([gradient[selected], hessian[selected]]) / sampling_prob[selected]
        )
        features, split_bins, leaves = _grow_tree(bins[selected], grad_hess, depth)
        forest.features[tree], forest.thresholds[tree] = (
            features,
            edges[features, split_bins],
        )
        forest.leaves[tree] = _LEARNING_RATE * leaves
        logits += Forest(*(array[tree : tree + 1] for array in forest)).logits(samples)
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: the minimum, quantiles of the remaining values, and infinity."""
    above_min = np.append(column[column > column.min()], column.max())
    quantiles = np.quantile(
        above_min, np.arange(_BINS - 2) / (_BINS - 2), method="lower"
    )
    return np.array([column.min(), *quantiles, np.inf])


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise; return each split's feature and last left bin, and leaf values."""
    n_samples, n_features = bins.shape
    offset_bins = bins + np.arange(n_features) * _BINS
    node, splits = np.zeros(n_samples, np.intp), []
    for level in range(depth):
        indices = (offset_bins + node[:, None] * n_features * _BINS).ravel()
        histogram = [
            np.bincount(
                indices, np.repeat(stat, n_features), 2**level * n_features * _BINS
            )
            for stat in grad_hess
        ]
        left = np.reshape(histogram, (2, 2**level, n_features, _BINS)).cumsum(axis=-1)
        right = left[..., -1:] - left
        gain = sum(
            gradient**2 / (hessian + _L2_REGULARIZATION)
            for gradient, hessian in (left, right)
        )
        splits.append(np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _BINS))
        features, split_bins = splits[-1]
        node = 2 * node + (
            bins[np.arange(n_samples), features[node]] > split_bins[node]
        )
    gradient, hessian = (np.bincount(node, stat, 2**depth) for stat in grad_hess)
    return *np.concatenate(splits, axis=1), -gradient / (hessian + _L2_REGULARIZATION)
