"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from afterdesk.llm.fitting import sigmoid

_MAX_BINS = 64
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes a row to ``low`` if ``feature`` <= ``bound``. Leaves are floats."""

    feature: int
    bound: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are ``prior`` plus the sum of the tree predictions."""

    prior: float
    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        base_margins = np.full(len(features), self.prior)
        return sum((_predict_tree(tree, features) for tree in self.trees), base_margins)

    def margin_sql(self, features_col: str) -> str:
        """Return a SQL expression for the log-odds over ``features_col``, an array of doubles."""
        return " + ".join(
            _tree_to_sql(tree, features_col) for tree in (self.prior, *self.trees)
        )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.bound
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, features_col)
    high_sql = _tree_to_sql(tree.high, features_col)
    return (
        f"IF({features_col}[{tree.feature}] <= {tree.bound!r}D, {low_sql}, {high_sql})"
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than ``_MAX_BINS`` edges, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    quantiles = np.quantile(
        midpoints, np.linspace(0, 1, _MAX_BINS // 2), method="nearest"
    )
    widest_gap_edges = midpoints[np.argsort(-np.diff(distinct))[: _MAX_BINS // 2 - 1]]
    return np.union1d(quantiles, widest_gap_edges)


def _grow_tree(
    bins: np.ndarray, bin_edges: list[np.ndarray], grad_hess: np.ndarray, depth: int
) -> Split | float:
    """Grow one tree from ``grad_hess``, the gradient and Hessian of the loss for each row."""

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[..., 0] ** 2 / (sums[..., 1] + _L2_REGULARIZATION)

    total = grad_hess.sum(axis=0)
    leaf_value = float(-_LEARNING_RATE * total[0] / (total[1] + _L2_REGULARIZATION))
    if not depth:
        return leaf_value
    histograms = [
        [np.bincount(column, stat, _MAX_BINS) for stat in grad_hess.T]
        for column in bins.T
    ]
    low_sums = np.cumsum(histograms, axis=2).transpose(0, 2, 1)
    gains = node_score(low_sums) + node_score(total - low_sums) - node_score(total)
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] < _MIN_GAIN:
        return leaf_value
    is_low = bins[:, feature] <= split_bin
    children = [
        _grow_tree(bins[mask], bin_edges, grad_hess[mask], depth - 1)
        for mask in (is_low, ~is_low)
    ]
    return Split(int(feature), float(bin_edges[feature][split_bin]), *children)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_trees: int,
    depth: int,
) -> BoostedTrees:
    """Minimize the weighted logistic loss on 0/1 ``labels``, adding one tree per Newton step."""
    weights = weights / weights.mean()
    prior = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], axis=1
    )
    margins, trees = np.full(len(labels), prior), []
    for _ in range(max_trees):
        probs = sigmoid(margins)
        grad_hess = (
            np.stack([probs - labels, probs * (1 - probs)], axis=1) * weights[:, None]
        )
        trees.append(_grow_tree(bins, bin_edges, grad_hess, depth))
        margins += _predict_tree(trees[-1], features)
        if not isinstance(trees[-1], Split):
            break
    return BoostedTrees(prior, tuple(trees))
