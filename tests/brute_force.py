"""Slow, easily verified reference implementations for logic that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations
from math import comb

import numpy as np

from uptake.features import FEATURES, FLAG_FEATURES
from uptake.operators.trees import TreeNode


def expected_log_odds(
    nodes: Iterable[TreeNode], account: Mapping, known_features: Iterable[str]
) -> float:
    """Return an account's expected log-odds given a subset of its features."""
    return sum(
        _expected_tree_value(tree, account, set(known_features))
        for tree in _group_by_tree(nodes)
    )


def shapley_values(nodes: Iterable[TreeNode], account: Mapping) -> list[float]:
    """Compute exact Shapley values by enumerating all subsets of each tree's features."""
    values = dict.fromkeys(FEATURES, 0.0)
    for tree in _group_by_tree(nodes):
        features = {node.feature for node in tree.values() if node.kind != "leaf"}
        subset_values = {
            frozenset(subset): _expected_tree_value(tree, account, set(subset))
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        }
        for subset, subset_value in subset_values.items():
            for feature in features - subset:
                inverse_weight = len(features) * comb(len(features) - 1, len(subset))
                values[feature] += (
                    subset_values[subset | {feature}] - subset_value
                ) / inverse_weight
    return list(values.values())


def fit_logistic_regression(
    inputs: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 0.0,
) -> np.ndarray:
    """Minimise log-loss with damped Newton steps and return the coefficients, intercept last."""
    design = np.column_stack([inputs, np.ones(len(targets))])
    penalty = np.append(np.full(design.shape[1] - 1, ridge), 0.0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (fitted - targets)) + penalty * coefficients
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + np.diag(
            penalty
        )
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients


def roc_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def _group_by_tree(nodes: Iterable[TreeNode]) -> list[dict[int, TreeNode]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree_no][node.node_no] = node
    return list(trees.values())


def _expected_tree_value(
    tree: dict[int, TreeNode], account: Mapping, known_features: set, node_no: int = 1
) -> float:
    node = tree[node_no]
    if node.kind == "leaf":
        return node.leaf_value
    left, right = 2 * node_no, 2 * node_no + 1
    if node.feature not in known_features:
        weighted_values = [
            tree[n].cover * _expected_tree_value(tree, account, known_features, n)
            for n in (left, right)
        ]
        return sum(weighted_values) / node.cover
    value = account[node.feature]
    if node.feature in FLAG_FEATURES:
        value = int(bool(value))
    if node.kind == "category":
        goes_left = value in node.categories
    else:
        goes_left = value is not None and value <= node.threshold
    return _expected_tree_value(
        tree, account, known_features, left if goes_left else right
    )
