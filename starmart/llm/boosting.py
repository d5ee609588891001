"""Histogram-based gradient boosting with logistic loss. Trees are stored in three flat arrays."""

from dataclasses import dataclass

import numpy as np

from starmart.llm.labelled import logistic, prior_log_odds


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    Each array has one row per tree. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each sample.

        Traversal is vectorized across all samples and trees, one level at a time.
        """
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return logistic(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    leaf_penalty: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit the trees sequentially. With no training samples, the model always predicts 0.5."""
        num_internal_nodes = 2**self.depth - 1
        forest = Forest(
            np.zeros((self.trees, num_internal_nodes), np.int64),
            np.full((self.trees, num_internal_nodes), np.inf),
            np.zeros((self.trees, num_internal_nodes + 1)),
            prior_log_odds(labels.sum(), len(labels)),
        )
        if not len(labels):
            return forest
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.int16
        )
        rng = np.random.default_rng(self.seed)
        log_odds = np.full(len(labels), forest.bias)
        sample_indices = np.arange(len(labels))
        for tree in range(self.trees):
            probs = logistic(log_odds)
            derivatives = labels - probs, probs * (1 - probs)
            feature_subset = rng.permutation(len(edges))[
                : max(1, int(len(edges) * self.feature_share))
            ]
            nodes = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(self.depth):
                subset_indices, split_bins = self._best_splits(
                    binned[feature_subset], nodes, width, derivatives
                )
                features = feature_subset[subset_indices]
                level = slice(width - 1, 2 * width - 1)
                forest.features[tree, level] = features
                forest.thresholds[tree, level] = edges[features, split_bins]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_indices] > split_bins[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, deriv, num_internal_nodes + 1)
                for deriv in derivatives
            )
            forest.leaves[tree] = (
                self.learning_rate * gradient / (hessian + self.leaf_penalty)
            )
            log_odds += forest.leaves[tree, nodes]
        return forest

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges at the midpoints between quantiles. The last edge is infinite."""
        quantiles = np.unique(
            np.quantile(column, np.linspace(0, 1, self.bins), method="nearest")
        )
        midpoints = (quantiles[:-1].astype(float) + quantiles[1:]) / 2
        return np.pad(
            midpoints, (0, self.bins - len(midpoints)), constant_values=np.inf
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        width: int,
        derivatives: tuple[np.ndarray, ...],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        flat_bins = nodes * self.bins + binned
        size = width * self.bins
        histograms = np.array(
            [
                [np.bincount(idx, deriv, size) for idx in flat_bins]
                for deriv in derivatives
            ]
        )
        left = histograms.reshape(2, len(binned), width, self.bins).cumsum(axis=-1)
        total = left[..., -1:]

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.leaf_penalty)

        gains = (
            (score(left) + score(total - left) - score(total))
            .swapaxes(0, 1)
            .reshape(width, -1)
        )
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)
