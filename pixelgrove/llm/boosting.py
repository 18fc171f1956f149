"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from pixelgrove.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_rows_per_leaf: int = 2


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row, in heap order: node i has children 2i+1 and 2i+2.

    Values above a node's threshold go right. Nodes without a split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds. Traversal is level-wise, vectorized over rows and trees."""
        trees = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> FlatTrees:
    """Fit trees by Newton boosting on logistic loss. Ties go to the first feature and lowest bin."""
    n_rows = len(labels)
    base_margin = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    shape = (settings.trees if n_rows else 0, 2**settings.depth - 1)
    leaves = np.zeros((shape[0], shape[1] + 1))
    model = FlatTrees(
        np.zeros(shape, np.intp), np.full(shape, np.inf), leaves, base_margin
    )
    if not n_rows:
        return model
    edges = np.stack([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(n_rows, base_margin)
    for tree in range(settings.trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(n_rows, np.intp)
        for width in 2 ** np.arange(settings.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, settings
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(n_rows)] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, leaves.shape[1])
            for weights in (gradients, hessians)
        )
        leaves[tree] = (
            -settings.learning_rate * grad_sum / (hess_sum + settings.l2_penalty)
        )
        margins += leaves[tree, nodes]
    return model


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values. The last is infinite."""
    unique_values = np.unique(column)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return midpoints[np.searchsorted(unique_values, quantiles)]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split per node in a level."""
    n_bins = settings.bins
    cells = binned + nodes * n_bins

    def sum_left_right(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.stack(
            [np.bincount(row, weights, width * n_bins) for row in cells]
        )
        left = histograms.reshape(-1, width, n_bins).transpose(1, 0, 2).cumsum(axis=2)
        return left, left[..., -1:] - left

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + settings.l2_penalty)

    grad_sums = sum_left_right(gradients)
    hess_sums = sum_left_right(hessians)
    gains = sum(map(score_leaf, grad_sums, hess_sums)) - score_leaf(
        sum(grad_sums), sum(hess_sums)
    )
    has_min_rows = np.minimum(*sum_left_right(None)) >= settings.min_rows_per_leaf
    gains = np.where(has_min_rows, gains, 0).reshape(width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, n_bins - 1)
