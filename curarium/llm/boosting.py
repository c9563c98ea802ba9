"""Gradient-boosted trees that are fitted on a small sample and then run as a Spark SQL expression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# L2 penalty on leaf values, and the minimum gain required to split a node.
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


class SplitNode(NamedTuple):
    """An internal tree node. Each child is another node or a leaf value."""

    feature: int
    at_most: float
    low: SplitNode | float
    high: SplitNode | float


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> SplitNode | float:
    """Grow a regression tree using second-order split gains (Chen and Guestrin, 2016)."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _MIN_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_residual, left_hessian = (
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _L2_REGULARIZATION)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, float(values[gains.argmax() :][:2].mean()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return SplitNode(*best_split, *children)


def _predict_tree(node: SplitNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, SplitNode):
        return np.full(len(features), node)
    is_left = features[:, node.feature] <= node.at_most
    return np.where(
        is_left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )


def _tree_to_sql(node: SplitNode | float, features: str) -> str:
    if not isinstance(node, SplitNode):
        return f"{node!r}D"
    is_left = f"{features}[{node.feature}] <= {node.at_most!r}D"
    return f"IF({is_left}, {_tree_to_sql(node.low, features)}, {_tree_to_sql(node.high, features)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are ``slope`` times the sum of its tree outputs, plus ``intercept``."""

    trees: tuple[SplitNode | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        tree_count: int = 40,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble by minimizing the logistic loss."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(tree_count):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out data with Platt scaling (Platt, 1999), using damped Newton steps."""
        design_matrix = np.stack(
            [self._margins(features), np.ones(len(labels))], axis=1
        )
        prior_coefs = np.array([1.0, 0.0])
        coefs = prior_coefs.copy()
        for _ in range(50):
            probs = _sigmoid(design_matrix @ coefs)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + _L2_REGULARIZATION * np.eye(2)
            coefs += 0.5 * np.linalg.solve(
                hessian,
                design_matrix.T @ (labels - probs)
                - _L2_REGULARIZATION * (coefs - prior_coefs),
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def as_sql(self, features: str) -> str:
        """Return a SQL expression that computes the positive-class probability from a feature array."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"
