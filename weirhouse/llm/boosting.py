"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Every tree is a complete binary tree, so node ``n`` has the children ``2n + 1`` and ``2n + 2``. Prediction is
vectorised across all rows and trees, one level at a time.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples ``feature_share`` of the features, with at most ``bins`` bins each."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    feature_share: float = 0.5
    leaf_penalty: float = 1.0
    least_leaf_weight: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted model, with one row per tree of split features, split thresholds and leaf log-odds contributions."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of feature values."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimising the logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), prior)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.trees):
        feature_subset = rng.permutation(len(edges))[
            : max(round(params.feature_share * len(edges)), 1)
        ]
        probs = _sigmoid(log_odds)
        features, split_bins, leaves, leaf_ids = _grow_tree(
            binned[feature_subset], labels - probs, probs * (1 - probs), params
        )
        trees.append(
            (
                feature_subset[features],
                edges[feature_subset[features], split_bins],
                leaves,
            )
        )
        log_odds += leaves[leaf_ids]
    return TreeEnsemble(prior, *(np.array(part) for part in zip(*trees, strict=True)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each bin: the midpoints between distinct quantiles, padded with infinity."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, num_bins), method="nearest"))
        if len(values)
        else values
    )
    edges = (quantiles[:-1].astype(float) + quantiles[1:]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins (last bin to go left), leaf values and each row's leaf."""
    nodes = np.zeros(len(residuals), np.intp)
    features, split_bins = [], []
    for level in range(params.depth):
        flat_indices = nodes * params.bins + binned
        histograms = (
            _build_histograms(flat_indices, weights, 2**level, params.bins)
            for weights in (residuals, hessians)
        )
        feature, split_bin = _find_best_splits(*histograms, params)
        nodes = 2 * nodes + (
            binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(feature)
        split_bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**params.depth)
        for weights in (residuals, hessians)
    )
    leaves = params.learning_rate * residual_sum / (hessian_sum + params.leaf_penalty)
    return np.concatenate(features), np.concatenate(split_bins), leaves, nodes


def _build_histograms(
    flat_indices: np.ndarray, weights: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Sum ``weights`` by node, feature and bin."""
    return np.stack(
        [
            np.bincount(idx, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for idx in flat_indices
        ],
        axis=1,
    )


def _find_best_splits(
    residuals: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and bin for each node. A node with no positive gain sends all its rows left."""

    def score(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return residual**2 / (hessian + params.leaf_penalty)

    left_residual = residuals.cumsum(axis=2)
    left_hessian = hessians.cumsum(axis=2)
    residual = left_residual[..., -1:]
    hessian = left_hessian[..., -1:]
    gains = (
        score(left_residual, left_hessian)
        + score(residual - left_residual, hessian - left_hessian)
        - score(residual, hessian)
    )
    gains[
        np.minimum(left_hessian, hessian - left_hessian) < params.least_leaf_weight
    ] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
