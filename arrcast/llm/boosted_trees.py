"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

ROWS_PER_BATCH = 1024

# Keeps the initial log-odds finite when all labels are the same.
MIN_BASE_RATE = 1e-3


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Features are subsampled per tree, so that no single feature dominates the model."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    feature_share: float = 0.4
    l2: float = 1.0
    min_leaf_weight: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node `i` sends values above its threshold to `2i + 2`, others to `2i + 1`.

    A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1. Traversal is vectorized over samples and trees, by level."""
        tree_idx = np.arange(len(self.features))
        n_internal_nodes = self.features.shape[1]
        margins = np.empty(len(samples))
        for start in range(0, len(samples), ROWS_PER_BATCH):
            batch = samples[start : start + ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(tree_idx)), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_idx, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
            margins[start : start + ROWS_PER_BATCH] = self.leaves[
                tree_idx, nodes - n_internal_nodes
            ].sum(axis=1)
        return _sigmoid(self.base + margins)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> Forest:
    """Minimize log loss on labels in [0, 1] by Newton boosting. With no samples, predictions are close to 1."""
    base_rate = np.clip(
        labels.mean() if len(labels) else 1.0, MIN_BASE_RATE, 1 - MIN_BASE_RATE
    )
    base_margin = float(np.log(base_rate / (1 - base_rate)))
    edges = np.array(
        [_compute_bin_edges(values, settings.bins) for values in samples.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])

    rng = np.random.default_rng(settings.seed)
    margins = np.full(len(samples), base_margin)
    trees = []
    for _ in range(settings.trees):
        probs = _sigmoid(margins)
        sampled_features = rng.permutation(len(edges))[
            : max(round(settings.feature_share * len(edges)), 1)
        ]
        features, bins, leaves, leaf_idx = _grow_tree(
            binned[sampled_features], probs - labels, probs * (1 - probs), settings
        )
        trees.append(
            (
                sampled_features[features],
                edges[sampled_features[features], bins],
                leaves,
            )
        )
        margins += leaves[leaf_idx]
    return Forest(*map(np.array, zip(*trees)), base_margin)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values: half at quantiles and half in the widest gaps."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= n_bins:
        quantile_idx = np.searchsorted(
            np.cumsum(counts)[:-2], np.linspace(0, len(values), n_bins // 2 + 1)[1:-1]
        )
        midpoints = midpoints[
            np.union1d(
                quantile_idx,
                np.argsort(np.diff(distinct), kind="stable")[-(n_bins // 2) :],
            )
        ]
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple:
    """Grow one tree level-wise and return its split features, split bins, leaf values and each sample's leaf index."""
    features, bins, node = [], [], np.zeros(len(gradients), np.int64)
    for level in range(settings.depth):
        histogram_idx, shape = node * settings.bins + binned, (
            len(binned),
            2**level,
            settings.bins,
        )
        left_grad, left_hess = (
            np.reshape(
                [
                    np.bincount(row, weights, shape[1] * shape[2])
                    for row in histogram_idx
                ],
                shape,
            ).cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + settings.l2) + right_grad**2 / (
            right_hess + settings.l2
        )
        # The last bin sends every sample left, which is equivalent to not splitting.
        gain[..., :-1][
            np.minimum(left_hess, right_hess)[..., :-1] < settings.min_leaf_weight
        ] = -1
        feature, last_left_bin = np.divmod(
            gain.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1), settings.bins
        )
        node = 2 * node + (
            binned[feature[node], np.arange(len(node))] > last_left_bin[node]
        )
        features.append(feature)
        bins.append(last_left_bin)

    leaf_grad, leaf_hess = (
        np.bincount(node, weights, 2**settings.depth)
        for weights in (gradients, hessians)
    )
    leaves = -settings.learning_rate * leaf_grad / (leaf_hess + settings.l2)
    return np.concatenate(features), np.concatenate(bins), leaves, node
