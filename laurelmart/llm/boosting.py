"""Histogram-based gradient-boosted trees for binary classification, grown level-wise (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from laurelmart.llm.descent import sigmoid

NUM_BINS = 32
L2_PENALTY = 2.0

# Subsample features and rows for each tree so that no single feature dominates the model.
FEATURE_SAMPLE_FRACTION = 0.5
ROW_SAMPLE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees in heap order. At ``[tree, node]`` a row goes right if its ``feature`` exceeds ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_values: np.ndarray

    def log_odds(self, features: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """Predict the log-odds for each row of ``features[feature, row]`` using the selected ``trees``."""
        row_indices = np.arange(features.shape[1])
        flat_features = features.ravel()
        scores = np.zeros(len(row_indices))
        num_internal_nodes = self.feature.shape[1]
        for feature, threshold, leaf_values in zip(
            self.feature[trees], self.threshold[trees], self.leaf_values[trees]
        ):
            nodes = np.zeros(len(row_indices), np.intp)
            offsets = feature * len(row_indices)
            for _ in range(num_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (flat_features[offsets[nodes] + row_indices] > threshold[nodes])
                )
            scores += leaf_values[nodes - num_internal_nodes]
        return scores


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees to ``features[feature, row]`` and 0/1 ``labels`` using Newton steps on the logistic loss."""
    bin_edges = np.array([_compute_bin_edges(values) for values in features])
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )
    scores = np.zeros(len(labels))
    rng = np.random.default_rng(seed)
    shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(shape, np.intp),
        np.zeros(shape, bin_edges.dtype),
        np.zeros((trees, 2**depth)),
    )

    for tree in range(trees):
        sampled_features = rng.permutation(len(features))[
            : max(round(FEATURE_SAMPLE_FRACTION * len(features)), 2)
        ]
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < ROW_SAMPLE_FRACTION)
        probabilities = sigmoid(scores[sampled_rows])
        sampled_bins = binned[sampled_features].take(sampled_rows, axis=1)
        derivatives = (
            labels[sampled_rows] - probabilities,
            probabilities * (1 - probabilities),
        )
        nodes = np.zeros(len(sampled_rows), np.intp)
        for width in 2 ** np.arange(depth):
            best_features, split_bins = _find_best_splits(
                sampled_bins + nodes * NUM_BINS, derivatives, width
            )
            feature_ids = sampled_features[best_features]
            level = slice(width - 1, 2 * width - 1)
            model.feature[tree, level], model.threshold[tree, level] = (
                feature_ids,
                bin_edges[feature_ids, split_bins],
            )
            nodes = 2 * nodes + (
                sampled_bins[best_features[nodes], np.arange(len(sampled_rows))]
                > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in derivatives
        )
        model.leaf_values[tree] = (
            learning_rate * residual_sums / (hessian_sums + L2_PENALTY)
        )
        scores += model.log_odds(features, slice(tree, tree + 1))
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: half are quantiles of all values, half are quantiles of the distinct values."""
    quantiles = np.arange(1, NUM_BINS // 2 + 1) / (NUM_BINS // 2)
    return np.sort(
        np.concatenate(
            [
                np.quantile(data, quantiles, method="lower")
                for data in (values, np.unique(values))
            ]
        )
    )


def _find_best_splits(
    histogram_indices: np.ndarray, derivatives: tuple, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each of ``width`` nodes.

    Each histogram index is ``node * NUM_BINS + bin``.
    """
    residual_sums, hessian_sums = (
        np.array(
            [
                np.bincount(indices, weights, width * NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, width, NUM_BINS)
        .cumsum(axis=2)
        for weights in derivatives
    )
    right_gains = (residual_sums[:, :, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, :, -1:] - hessian_sums + L2_PENALTY
    )
    gains = residual_sums**2 / (hessian_sums + L2_PENALTY) + right_gains
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), NUM_BINS
    )
