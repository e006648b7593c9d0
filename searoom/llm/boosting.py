"""Gradient-boosted trees, fitted on a small sample and evaluated as a single column expression."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, lit

# Features are integers from 0 to this value, inclusive.
MAX_FEATURE = 63


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n branches to 2n + 2 if its feature exceeds its threshold, otherwise to 2n + 1."""

    features: list[int]
    limits: list[int]
    leaves: list[float]

    def values(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        node = np.zeros(len(samples), int)
        for _ in range(len(self.features).bit_length()):
            exceeds_threshold = samples[
                np.arange(len(samples)), np.take(self.features, node)
            ] > np.take(self.limits, node)
            node = 2 * node + 1 + exceeds_threshold
        return np.take(self.leaves, node - len(self.features))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to the log-odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting with logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            predicted = 1 / (1 + np.exp(-log_odds))
            trees.append(
                _fit_tree(
                    samples,
                    labels - predicted,
                    predicted * (1 - predicted),
                    depth,
                    learning_rate,
                )
            )
            log_odds += trees[-1].values(samples)
        return cls(trees)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for in-memory samples."""
        return 1 / (1 + np.exp(-sum(tree.values(samples) for tree in self.trees)))

    def probability(self, features: Column) -> Column:
        """Predict the probability for an array column. The trees are one literal, so the query plan size is constant."""
        schema = "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
        trees = from_json(lit(json.dumps(list(map(asdict, self.trees)))), schema)
        n_splits = len(self.trees[0].features)

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["limits"][node]).cast(
                        "int"
                    )
                )

            levels = array_repeat(lit(0), n_splits.bit_length())
            return tree["leaves"][aggregate(levels, lit(0), descend) - n_splits]

        return 1 / (
            1
            + exp(
                -aggregate(
                    trees, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
                )
            )
        )


def _fit_tree(
    samples: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, choosing each node's highest-gain split from its histograms."""
    n_features = samples.shape[1]
    n_bins = MAX_FEATURE + 1
    node_index = np.zeros(len(samples), int)
    features = []
    thresholds = []
    for n_nodes in (1 << level for level in range(depth)):
        bin_indices = (
            (node_index[:, None] * n_features + np.arange(n_features)) * n_bins
            + samples
        ).ravel()
        cum_residual, cum_hessian = (
            np.bincount(
                bin_indices,
                np.repeat(values, n_features),
                n_nodes * n_features * n_bins,
            )
            .reshape(n_nodes, n_features, n_bins)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_gains = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + 1
        )
        gains = cum_residual**2 / (cum_hessian + 1) + right_gains
        feature, threshold = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), n_bins
        )
        node_index = 2 * node_index + (
            samples[np.arange(len(samples)), feature[node_index]]
            > threshold[node_index]
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
    leaves = np.bincount(node_index, residuals, 1 << depth) / (
        np.bincount(node_index, hessians, 1 << depth) + 1
    )
    return Tree(features, thresholds, (learning_rate * leaves).tolist())
