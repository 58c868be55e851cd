"""Gradient-boosted trees on small integer features, fitted on counts and evaluated in Spark SQL."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from ledgerkit.functions.text import literal
from ledgerkit.llm.training import log_loss, minimize, sigmoid

NUM_FEATURE_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    The root is node 1, and node n has children 2n and 2n + 1. A sample goes to the right child if
    its value for the node's feature exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, weighting distinct rows by ``counts``."""
        shape = (num_trees, 1 << depth)
        row_indices = np.arange(len(rows))
        model = cls(np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape))
        log_odds = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves, strict=True
        ):
            probs = sigmoid(log_odds)
            node = np.ones(len(rows), int)
            gradient, hessian = counts * (probs - labels), counts * probs * (1 - probs)
            for width in (1 << level for level in range(depth)):
                splits = _find_best_splits(rows, node - width, width, gradient, hessian)
                features[width : 2 * width], thresholds[width : 2 * width] = splits
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            leaf = node - len(leaves)
            totals = [
                np.bincount(leaf, values, len(leaves)) for values in (gradient, hessian)
            ]
            leaves[:] = -learning_rate * totals[0] / (totals[1] + _L2_PENALTY)
            log_odds += leaves[leaf]
        return model

    @property
    def depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        tree, row = np.ogrid[: len(self.leaves), : len(rows)]
        node = np.ones((len(self.leaves), len(rows)), int)
        for _ in range(self.depth):
            node = 2 * node + (
                rows[row, self.features[tree, node]] > self.cuts[tree, node]
            )
        return self.leaves[tree, node - self.leaves.shape[1]].sum(axis=0)

    def log_odds_sql(self, features_expr: str) -> str:
        """Return a SQL expression that computes :meth:`log_odds` for a feature array.

        The trees are embedded as a single literal to keep the query plan small.
        """
        fields = {"feature": self.features, "cut": self.cuts, "leaf": self.leaves}
        trees = [
            dict(zip(fields, map(np.ndarray.tolist, tree)))
            for tree in zip(*fields.values())
        ]
        schema = "array<struct<feature array<int>, cut array<int>, leaf array<double>>>"
        next_node_expr = f"(node, level) -> 2 * node + int({features_expr}[tree.feature[node]] > tree.cut[node])"
        leaf_expr = f"aggregate(sequence(1, {self.depth}), 1, {next_node_expr}) - {1 << self.depth}"
        return (
            f"aggregate(from_json({literal(json.dumps(trees))}, '{schema}'), 0D,"
            f" (sum, tree) -> sum + tree.leaf[{leaf_expr}])"
        )


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to calibrated log odds."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(params[0] * scores + params[1], targets)
        return counts @ loss, np.array(
            [counts @ (gradient * scores), counts @ gradient]
        )

    slope, intercept = minimize(objective, np.array([1.0, 0.0]))
    return float(slope), float(intercept)


def _find_best_splits(
    rows: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    shape = (num_nodes, rows.shape[1], NUM_FEATURE_BINS)
    bin_indices = (
        (node_indices[:, None] * shape[1] + np.arange(shape[1])) * NUM_FEATURE_BINS
        + rows
    ).ravel()
    left_gradient, left_hessian = (
        np.bincount(bin_indices, values.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_gradient**2 / (left_hessian + _L2_PENALTY) + right_gradient**2 / (
        right_hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), NUM_FEATURE_BINS)
