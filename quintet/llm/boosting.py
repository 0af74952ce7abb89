"""Gradient-boosted trees for binary classification, stored as plain arrays for inference inside a task.

Operators use them to classify the nodes of a page or the spans of a text while it is in memory. A Spark ML model
would require exploding those into rows, followed by a shuffle to regroup each page or text.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
L2_PENALTY = 1.0
ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node i branches to 2i + 1 if its feature exceeds its threshold, else 2i."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.3,
        sampled: float = 0.5,
    ) -> "BoostedTrees":
        """Minimize logistic loss with histogram-based Newton boosting, subsampling rows and features for each tree."""
        model = cls(
            *(
                np.zeros((n_trees, 1 << depth), dtype)
                for dtype in (np.int64, np.float32, np.float64)
            )
        )
        if not len(examples):
            return model
        examples, rng = examples.astype(np.float32), np.random.default_rng(0)
        edges = np.array([_bin_edges(values) for values in examples.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, examples.T)], np.uint8
        )
        margins = np.zeros(len(labels))
        all_rows = np.arange(len(labels))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            rows = np.flatnonzero(rng.random(len(labels)) < sampled)
            feature_ids = rng.permutation(len(bins))[
                : max(1, round(sampled * len(bins)))
            ]
            probs = sigmoid(margins[rows])
            residuals, hessians, sampled_bins = (
                labels[rows] - probs,
                probs * (1 - probs),
                bins[feature_ids].take(rows, axis=1),
            )
            node = np.zeros(len(labels), np.int64)
            for width in (1 << level for level in range(depth)):
                best, split_bin = _find_best_splits(
                    sampled_bins, node[rows], width, residuals, hessians
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature_ids[best],
                    edges[feature_ids[best], split_bin],
                )
                node = 2 * node + (
                    bins[feature_ids[best][node], all_rows] > split_bin[node]
                )
            sums = [
                np.bincount(node[rows], values, len(leaves))
                for values in (residuals, hessians)
            ]
            leaves[:] = learning_rate * sums[0] / (sums[1] + L2_PENALTY)
            margins += leaves[node]
        return model

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each feature row."""
        n_trees, n_leaves = self.leaves.shape
        tree_offsets = np.arange(n_trees) * n_leaves
        margins = np.zeros(len(examples))
        for start in range(0, len(examples), ROWS_PER_BATCH):
            batch = np.ascontiguousarray(
                examples[start : start + ROWS_PER_BATCH], np.float32
            )
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.ones((len(batch), n_trees), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                flat_idx = tree_offsets + node
                node = 2 * node + (
                    batch.take(row_offsets + self.features.take(flat_idx))
                    > self.cuts.take(flat_idx)
                )
            margins[start : start + len(batch)] = self.leaves.take(
                tree_offsets + node - n_leaves
            ).sum(axis=1)
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    indices = np.linspace(0, len(distinct) - 1, N_BINS - 1).astype(int)
    return np.append(
        (distinct[indices] + distinct[np.minimum(indices + 1, len(distinct) - 1)]) / 2,
        np.float32(np.inf),
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin assigned to the left child."""
    hist_indices = node * N_BINS + bins
    cum_resid, cum_hess = (
        np.array([np.bincount(row, values, n_nodes * N_BINS) for row in hist_indices])
        .reshape(-1, n_nodes, N_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + L2_PENALTY) + (
        cum_resid[..., -1:] - cum_resid
    ) ** 2 / (cum_hess[..., -1:] - cum_hess + L2_PENALTY)
    return np.divmod(gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), N_BINS)
