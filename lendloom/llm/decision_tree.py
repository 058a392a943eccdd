"""A binary classification tree, fitted on a small table and applied on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class DecisionTree(NamedTuple):
    """A leaf that predicts ``verdict``, or a split routing ``feature <= threshold`` to ``low``."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.verdict)
        if self.low and len(features):
            low_mask = features[:, self.feature] <= self.threshold
            predictions[low_mask] = self.low.predict(features[low_mask])
            predictions[~low_mask] = self.high.predict(features[~low_mask])
        return predictions


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a tree by greedy Gini-impurity splits, keeping at least ``min_leaf`` rows per leaf."""
    n, n_pos = len(labels), int(labels.sum())
    leaf = DecisionTree(2 * n_pos >= n)
    if max_depth == 0 or n_pos in (0, n) or n < 2 * min_leaf:
        return leaf
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, n)[:, None]
    n_pos_low = labels[order].cumsum(axis=0)[:-1]
    n_high, n_pos_high = n - n_low, n_pos - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[(values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    if np.isinf(impurity.min()):
        return leaf
    split_idx, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    threshold = values[split_idx : split_idx + 2, feature].mean()
    low_mask = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (low_mask, ~low_mask)
    )
    return (
        leaf
        if low == high
        else DecisionTree(leaf.verdict, int(feature), float(threshold), low, high)
    )
