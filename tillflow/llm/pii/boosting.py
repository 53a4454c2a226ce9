"""Gradient-boosted trees with logistic loss, and probability calibration of their scores.

The model is only a few small arrays, so candidates are scored in the task that generates them. This avoids a
shuffle to join candidates back to their documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_RIDGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored by level. A row goes right if its feature value exceeds the node's threshold."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for features, thresholds in zip(self.features, self.thresholds, strict=True):
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        return self.leaves[nodes]


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees whose predictions sum to log odds, using Newton boosting with splits at feature quantiles."""
    bin_edges = np.quantile(
        rows, np.arange(1, _BINS + 1) / _BINS, axis=0, method="lower"
    ).T
    bins = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, rows.T, strict=True)
        ],
        axis=1,
    )
    margins, trees = np.zeros(len(rows)), []
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _fit_tree(
                bins,
                bin_edges,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        margins += trees[-1].predict(rows)
    return trees


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators, and return each pool's mean margin and probability."""
    unique_margins, inverse, sizes = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.stack(
        (unique_margins * sizes, np.bincount(inverse, labels), sizes), axis=1
    ):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    margin_sums, positives, counts = np.array(pools).T
    return margin_sums / counts, positives / counts


def _fit_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Fit one tree to the negative gradients (``grad``) and Hessians (``hess``) of the loss."""
    n_features = bins.shape[1]
    nodes = np.zeros(len(bins), np.int64)
    features = []
    thresholds = []
    for level in range(depth):
        hist_indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        left_grad, left_hess = (
            np.bincount(
                hist_indices, np.repeat(stat, n_features), 2**level * n_features * _BINS
            )
            .reshape(-1, n_features, _BINS)
            .cumsum(axis=2)
            for stat in (grad, hess)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _RIDGE) + right_grad**2 / (
            right_hess + _RIDGE
        )
        feature, split = np.divmod(gains.reshape(2**level, -1).argmax(axis=1), _BINS)
        features.append(feature)
        thresholds.append(bin_edges[feature, split])
        nodes = 2 * nodes + (bins[np.arange(len(bins)), feature[nodes]] > split[nodes])
    leaf_values = np.bincount(nodes, grad, 2**depth) / (
        np.bincount(nodes, hess, 2**depth) + _RIDGE
    )
    return Tree(features, thresholds, learning_rate * leaf_values)
