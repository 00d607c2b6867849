"""Gradient-boosted trees for binary classification, stored as arrays for vectorized scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Features = Mapping[str, np.ndarray]

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The children of node n are 2n + 1 and 2n + 2.

    A row goes right if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    names: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    bias: float

    def log_odds(self, features: Features) -> np.ndarray:
        """Return each row's positive-class log-odds, traversing each tree for all rows at once."""
        matrix = _to_feature_matrix(features, self.names)
        rows = np.arange(matrix.shape[1])
        num_internal_nodes = self.feature.shape[1]
        scores = np.full(len(rows), self.bias)
        offsets = self.feature * len(rows)
        for offset, threshold, leaf_values in zip(
            offsets, self.threshold, self.leaf_value
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                node += (
                    node
                    + 1
                    + (matrix.take(offset.take(node) + rows) > threshold.take(node))
                )
            scores += leaf_values.take(node - num_internal_nodes)
        return scores

    def probability(self, features: Features) -> np.ndarray:
        """Return each row's positive-class probability."""
        return _sigmoid(self.log_odds(features))


def fit_trees(
    features: Features,
    labels: np.ndarray,
    monotone: Mapping[str, int] | None = None,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.25,
    feature_share: float = 0.5,
    rows_per_tree: int | None = None,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, subsampling features for each tree.

    ``monotone`` maps a feature to a monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing. If ``rows_per_tree`` is set, each tree is trained on about that many rows,
    sampled by gradient magnitude and weighted by inverse sampling probability. With no training
    rows, the model always predicts 0.5.
    """
    names = tuple(features)
    matrix = _to_feature_matrix(features, names)
    bin_edges = np.stack([_compute_bin_edges(row) for row in matrix])
    bins = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, matrix)], np.uint8
    )
    constraints = np.array([(monotone or {}).get(name, 0) for name in names])
    bias = float(np.log((np.sum(labels) + 1) / (len(labels) - np.sum(labels) + 1)))
    scores = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    ensemble = []
    for _ in range(trees):
        subset = rng.permutation(len(names))[
            : max(1, round(feature_share * len(names)))
        ]
        probs = _sigmoid(scores)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        subset_bins = bins[subset]
        rows, weights = _sample_by_gradient(gradients, rows_per_tree, rng)
        grad_hess = weights * gradients[rows], weights * hessians[rows]
        feature, split_bin, leaves = _grow_tree(
            subset_bins[:, rows], constraints[subset], *grad_hess, depth
        )
        scores += (
            learning_rate * leaves[_get_leaf_indices(subset_bins, feature, split_bin)]
        )
        ensemble.append(
            (
                subset[feature],
                bin_edges[subset[feature], split_bin],
                learning_rate * leaves,
            )
        )
    return BoostedTrees(names, *map(np.stack, zip(*ensemble)), bias)


def _sample_by_gradient(
    gradients: np.ndarray, sample_size: int | None, rng: np.random.Generator
) -> tuple[np.ndarray | slice, np.ndarray | float]:
    if sample_size is None or sample_size >= len(gradients):
        return slice(None), 1.0
    importance = np.abs(gradients) + np.abs(gradients).mean() / 4 + 1e-12
    probs = np.minimum(1, sample_size * importance / importance.sum())
    rows = np.flatnonzero(rng.random(len(gradients)) < probs)
    return rows, 1 / probs[rows]


def _get_leaf_indices(
    bins: np.ndarray, feature: np.ndarray, split_bin: np.ndarray
) -> np.ndarray:
    rows = np.arange(bins.shape[1])
    node = np.zeros(bins.shape[1], np.intp)
    for _ in range(len(feature).bit_length()):
        node += (
            node
            + 1
            + (
                bins.take((feature * len(rows)).take(node) + rows)
                > split_bin.take(node)
            )
        )
    return node - len(feature)


def _grow_tree(
    bins: np.ndarray,
    constraints: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins and leaf values.

    Each node bounds the values in its subtree. A split on a monotonic feature divides that range at
    the midpoint of the two child values, so later splits cannot violate the constraint.
    """
    node = np.zeros(bins.shape[1], np.intp)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    split_features, split_bins = [], []
    for level in range(depth):
        nodes = np.arange(1 << level)
        grad, hess = (
            _compute_split_sums(bins, node, len(nodes), w)
            for w in (gradients, hessians)
        )
        value = np.clip(
            -grad / (hess + _L2_REGULARIZATION),
            lower[:, None, None],
            upper[:, None, None],
        )
        gain = -(2 * grad * value + (hess + _L2_REGULARIZATION) * value**2).sum(axis=0)
        is_allowed = constraints[:, None] * (value[1] - value[0]) >= 0
        # Round the gains so that equivalent splits tie and every machine picks the same one.
        valid_gain = np.where(
            is_allowed & (gain > gain[..., -1:] + 1e-6), gain.round(6), -np.inf
        )
        feature, split_bin = np.divmod(
            valid_gain.reshape(len(nodes), -1).argmax(axis=1), _NUM_BINS
        )
        has_split = np.isfinite(valid_gain[nodes, feature, split_bin])
        split_bin[~has_split] = _NUM_BINS - 1
        child_values = value[:, nodes, feature, split_bin].T
        child_signs = np.outer(constraints[feature] * has_split, [-1, 1])
        midpoint = child_values.mean(axis=1, keepdims=True)
        lower = np.where(child_signs > 0, midpoint, lower[:, None]).ravel()
        upper = np.where(child_signs < 0, midpoint, upper[:, None]).ravel()
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
        split_features.append(feature)
        split_bins.append(split_bin)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        child_values.ravel(),
    )


def _compute_split_sums(
    bins: np.ndarray, node: np.ndarray, num_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights left and right of each candidate split, shaped (side, node, feature, bin)."""
    histograms = [
        np.bincount(node * _NUM_BINS + row, weights, num_nodes * _NUM_BINS)
        for row in bins
    ]
    left = (
        np.reshape(histograms, (len(bins), num_nodes, _NUM_BINS))
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )
    return np.stack([left, left[..., -1:] - left])


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place edges at quantiles of the distinct values and in the widest gaps. The last is +inf."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    gap_indices = np.arange(len(gaps))
    if len(gaps) >= _NUM_BINS:
        quantile_indices = np.linspace(0, len(gaps) - 1, _NUM_BINS - 9).astype(int)
        gap_indices = np.union1d(quantile_indices, np.argsort(gaps, kind="stable")[-8:])
    edges = np.full(_NUM_BINS, np.inf, np.float32)
    edges[: len(gap_indices)] = distinct[gap_indices] + gaps[gap_indices] / 2
    return edges


def _to_feature_matrix(features: Features, names: tuple[str, ...]) -> np.ndarray:
    return np.array([features[name] for name in names], np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
