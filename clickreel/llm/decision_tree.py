"""A small classification tree that splits on Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a labelled leaf or a split on a feature threshold with two subtrees."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    below: DecisionTree | None = None
    above: DecisionTree | None = None

    @classmethod
    def grow(
        cls, samples: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> DecisionTree:
        """Fit a tree by splitting greedily while impurity decreases; empty input gives a False leaf."""
        label = bool(2 * labels.sum() > len(labels))
        if max_depth == 0 or len(labels) < 2 * min_leaf:
            return cls(label)
        impurity, feature, threshold = min(
            (impurity, feature, threshold)
            for feature, column in enumerate(samples.T)
            for impurity, threshold in [_find_best_split(column, labels, min_leaf)]
        )
        if impurity >= _gini_impurity(labels.sum(), len(labels)) - 1e-9:
            return cls(label)
        is_below = samples[:, feature] <= threshold
        children = [
            cls.grow(samples[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_below, ~is_below)
        ]
        return (
            cls(label)
            if children == [cls(label)] * 2
            else cls(label, feature, threshold, *children)
        )

    @classmethod
    def grow_by(
        cls,
        feature: int,
        samples: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_leaf: int,
    ) -> DecisionTree:
        """Fit a separate subtree for each value of ``feature``, so that values share no rules."""
        values = np.unique(samples[:, feature])
        if len(values) < 2:
            return cls.grow(samples, labels, max_depth, min_leaf)
        threshold = float(values[len(values) // 2 - 1 :][:2].mean())
        is_below = samples[:, feature] <= threshold
        children = [
            cls.grow_by(feature, samples[mask], labels[mask], max_depth, min_leaf)
            for mask in (is_below, ~is_below)
        ]
        return cls(False, feature, threshold, *children)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the label of each sample."""
        labels = np.full(len(samples), self.label)
        if self.below and len(samples):
            is_below = samples[:, self.feature] <= self.threshold
            labels[is_below] = self.below.predict(samples[is_below])
            labels[~is_below] = self.above.predict(samples[~is_below])
        return labels


def _gini_impurity(
    positives: np.ndarray | int, num_samples: np.ndarray | int
) -> np.ndarray | float:
    return positives * (num_samples - positives) / num_samples


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return (impurity, threshold) for the split of ``values`` that minimizes impurity."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])[:-1]
    num_below = np.arange(1, len(values))
    num_above = len(values) - num_below
    impurity = _gini_impurity(positives, num_below) + _gini_impurity(
        labels.sum() - positives, num_above
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(num_below, num_above) < min_leaf)
    ] = np.inf
    split_index = impurity.argmin()
    return (
        float(impurity[split_index]),
        float(values[split_index] + values[split_index + 1]) / 2,
    )
