"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    shrinkage: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in heap order: node ``i`` has children ``2i+1, 2i+2``.

    A sample goes right if its feature exceeds the threshold. A node that does not split has an
    infinite threshold, so every sample takes the same number of steps through every tree.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample, vectorized over samples and trees."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - num_internal].sum(axis=1))


def train_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimize logistic loss with one Newton step per tree. A model fit on no data predicts 0.5."""
    edges = _bin_edges(samples, params.bins)
    binned = np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, samples.T)]
    )
    num_leaves = 2**params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_leaves - 1), np.int64),
        thresholds=np.zeros((params.trees, num_leaves - 1)),
        leaves=np.zeros((params.trees, num_leaves)),
    )
    margins = np.full(len(samples), forest.bias)
    sample_idx = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _best_splits(
                binned, node, num_nodes, gradients, hessians, params
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, x, num_leaves) for x in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.shrinkage)
        )
        margins += forest.leaves[tree, node]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(samples: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins. The last edge is infinite."""
    edges = np.full((samples.shape[1], bins), np.inf)
    if len(samples):
        edges[:, :-1] = np.quantile(
            samples, np.arange(1, bins) / bins, axis=0, method="midpoint"
        ).T
    return edges


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node of a level."""
    bins = params.bins
    histograms = [
        [
            np.bincount(idx, weights, num_nodes * bins)
            for weights in (gradients, hessians, None)
        ]
        for idx in binned + node * bins
    ]
    # The axes are statistic, node, feature and bin.
    left = (
        np.reshape(histograms, (-1, 3, num_nodes, bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.shrinkage)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), bins)
    return feature, np.where(gains.max(axis=1) > params.min_gain, split_bin, bins - 1)
