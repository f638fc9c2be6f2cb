"""A small decision tree classifier, trained greedily on Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SplitNode:
    """An internal node that routes rows with ``feature`` at most ``threshold`` to ``low`` and the rest to ``high``."""

    feature: int
    threshold: float
    low: SplitNode | bool
    high: SplitNode | bool


Tree = SplitNode | bool


def grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to boolean ``labels``. Each leaf predicts its majority class, or true on a tie."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = [
        (*split, i)
        for i, values in enumerate(features.T)
        if (split := _find_best_split(values, labels, min_samples_leaf))
    ]
    if not splits:
        return majority_class
    _, threshold, feature = min(splits, key=lambda split: split[0])
    is_low = features[:, feature] <= threshold
    low, high = (
        grow_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else SplitNode(feature, threshold, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    is_low = features[:, tree.feature] <= tree.threshold
    predictions[is_low], predictions[~is_low] = classify(
        tree.low, features[is_low]
    ), classify(tree.high, features[~is_low])
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the lowest-impurity split of ``values``, or None if no split is valid."""
    unique_values, bin_ids = np.unique(values, return_inverse=True)
    low_counts = np.cumsum(np.bincount(bin_ids))[:-1]
    low_positives = np.cumsum(np.bincount(bin_ids, labels))[:-1]
    high_counts = len(values) - low_counts
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    valid_splits = np.flatnonzero(
        np.minimum(low_counts, high_counts) >= min_samples_leaf
    )
    if not len(valid_splits):
        return None
    best_index = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best_index]), float(
        (unique_values[best_index] + unique_values[best_index + 1]) / 2
    )
