"""Histogram-based gradient-boosted trees for binary classification, with isotonic calibration.

Both are fitted on a bounded sample of feature rows. The fitted models are a few small arrays that
are serialized with the tasks that score the corpus.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `min_weight` is the minimum hessian sum in each child node."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees in heap order, with one tree per row of each array.

    Node i routes a sample to child 2i + 2 if its feature value exceeds the threshold, and to 2i + 1
    otherwise. A node without a useful split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds. Traversal is vectorized across samples and trees."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.bias + self.leaves[tree_idx, node_idx - n_internal].sum(axis=1)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no samples, all margins are 0."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    trees = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        features, split_bins, leaf_idx = _grow_tree(binned, gradients, hessians, params)
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, weights, 1 << params.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += leaf_values[leaf_idx]
        trees.append((features, edges[features, split_bins], leaf_values))
    return Forest(bias, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins, midway between values. Unused edges are infinite."""
    edges = np.full(n_bins, np.inf)
    uniques, counts = np.unique(values.astype(float), return_counts=True)
    bin_ends = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    bin_ends = (
        np.arange(len(uniques) - 1)
        if len(uniques) <= n_bins
        else bin_ends[bin_ends < len(uniques) - 1]
    )
    edges[: len(bin_ends)] = (uniques[bin_ends] + uniques[bin_ends + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, its split bins and each sample's leaf index."""
    sample_idx = np.arange(binned.shape[1])
    node_idx = np.zeros(len(sample_idx), np.intp)
    features, split_bins = [], []
    for level in range(params.depth):
        hist_idx = binned + node_idx * params.bins
        hist_size = params.bins << level
        grad_hist, hess_hist = (
            np.array(
                [np.bincount(column, weights, hist_size) for column in hist_idx], float
            )
            .reshape(len(hist_idx), -1, params.bins)
            .swapaxes(0, 1)
            for weights in (gradients, hessians)
        )
        feature, split_bin = _find_best_splits(grad_hist, hess_hist, params)
        node_idx = 2 * node_idx + (
            binned[feature[node_idx], sample_idx] > split_bin[node_idx]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_idx


def _find_best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best split feature and bin from histograms of shape (node, feature, bin).

    The split bin is the last bin assigned to the left child.
    """
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + params.l2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + params.l2)
        - total_grad**2 / (total_hess + params.l2)
    )
    gains[np.minimum(left_hess, total_hess - left_hess) < params.min_weight] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


@dataclass(frozen=True)
class Calibration:
    """Monotonically increasing, piecewise linear map from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, blending in 0.1% of the raw value to break ties."""
        raw_probs = sigmoid(margins)
        if not len(self.margins):
            return raw_probs
        return np.clip(
            0.999 * np.interp(margins, self.margins, self.shares) + 0.001 * raw_probs,
            0,
            1,
        )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression of labels on margins with the pool adjacent violators method."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        low = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, margin, positives, count))
    knots = {
        bound: positives / count
        for low, high, positives, count in pools
        for bound in (low, high)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))


def predict_out_of_fold_margins(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams, n_folds: int = 3
) -> np.ndarray:
    """Predict each sample's margin with a forest fitted on the other folds, for calibration."""
    margins = np.zeros(len(labels))
    for fold in range(n_folds):
        is_holdout = np.arange(len(labels)) % n_folds == fold
        margins[is_holdout] = fit_forest(
            samples[~is_holdout], labels[~is_holdout], params
        ).margins(samples[is_holdout])
    return margins
