"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTreesModel:
    """An ensemble of complete binary trees of equal depth. Each array has one row per tree.

    Node ``i`` has children ``2i + 1`` (left) and ``2i + 2`` (right). A row goes right if its value for the node's
    ``feature`` exceeds the node's ``threshold``. A node that does not split has an infinite threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is vectorised over rows and trees."""
        num_trees, num_internal = self.feature.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[row_idx, self.feature[tree_idx, node]]
                    > self.threshold[tree_idx, node]
                )
            )
        return _sigmoid(
            self.prior + self.leaf_value[tree_idx, node - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training a :class:`BoostedTreesModel` with logistic loss.

    ``min_weight`` is the minimum sum of hessians required in a child node.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.5

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTreesModel:
        """Train a model on ``features``, which must be finite. Empty input gives a model that always predicts 0.5."""
        edges = self._bin_edges(features)
        binned = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        num_leaves = 1 << self.depth
        row_idx = np.arange(len(labels))
        feature, split_bin = np.zeros((2, self.trees, num_leaves - 1), np.intp)
        leaf_value = np.zeros((self.trees, num_leaves))
        margins = np.full(len(labels), prior)
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            gradient = predicted - labels
            hessian = predicted * (1 - predicted)
            node = np.zeros(len(labels), np.intp)
            for width in (1 << level for level in range(self.depth)):
                best_feature, best_bin = self._best_splits(
                    binned, node, width, gradient, hessian
                )
                (
                    feature[tree, width - 1 : 2 * width - 1],
                    split_bin[tree, width - 1 : 2 * width - 1],
                ) = (best_feature, best_bin)
                node = 2 * node + (binned[best_feature[node], row_idx] > best_bin[node])
            newton_step = -np.bincount(node, gradient, num_leaves) / (
                np.bincount(node, hessian, num_leaves) + self.l2
            )
            leaf_value[tree] = self.learning_rate * newton_step
            margins += leaf_value[tree, node]
        return BoostedTreesModel(prior, feature, edges[feature, split_bin], leaf_value)

    def _bin_edges(self, features: np.ndarray) -> np.ndarray:
        """Compute upper bin edges per feature: midpoints between each quantile and the next value, then infinity."""
        edges = np.full((features.shape[1], self.bins), np.inf)
        for column_edges, column in zip(edges, features.T):
            values, counts = np.unique(column, return_counts=True)
            lower_idx = np.unique(
                np.searchsorted(
                    np.cumsum(counts), np.arange(1, self.bins) * len(column) / self.bins
                )
            )
            lower_idx = lower_idx[lower_idx + 1 < len(values)]
            column_edges[: len(lower_idx)] = (
                values[lower_idx] + values[lower_idx + 1]
            ) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        num_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level."""
        bin_idx = binned + node * self.bins

        def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
            sums = [
                np.bincount(idx, values, num_nodes * self.bins).reshape(
                    num_nodes, self.bins
                )
                for idx in bin_idx
            ]
            return np.stack(sums, axis=1).cumsum(axis=2)

        def score_node(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
            return gradients**2 / (hessians + self.l2)

        left = build_cumulative_histograms(gradient), build_cumulative_histograms(
            hessian
        )
        parent = [sums[:, :, -1:] for sums in left]
        right = [total - sums for total, sums in zip(parent, left)]
        gain = score_node(*left) + score_node(*right) - score_node(*parent)
        gain = np.where(
            np.minimum(left[1], right[1]) >= self.min_weight, gain, 0
        ).reshape(num_nodes, -1)
        return np.divmod(
            np.where(gain.max(axis=1) > 1e-6, gain.argmax(axis=1), self.bins - 1),
            self.bins,
        )
