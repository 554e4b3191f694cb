"""Brute-force reference implementations used to verify the library's optimized algorithms."""

import itertools
import math
from collections import defaultdict
from functools import cache

import numpy as np


def _trees(nodes):
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree][node.node] = node
    return list(trees.values())


def _expected_leaf_value(tree, known_features, node_id=0):
    node = tree[node_id]
    if node.feature is None:
        return node.leaf_value
    if node.feature in known_features:
        return _expected_leaf_value(
            tree,
            known_features,
            (
                node.left_node
                if known_features[node.feature] <= node.split_value
                else node.right_node
            ),
        )
    children = (node.left_node, node.right_node)
    return (
        sum(
            tree[child].cover * _expected_leaf_value(tree, known_features, child)
            for child in children
        )
        / node.cover
    )


def expected_ensemble_output(nodes, known_features: dict[str, float]) -> float:
    """Return the expected sum of leaf values when only the given features are known."""
    return sum(_expected_leaf_value(tree, known_features) for tree in _trees(nodes))


def shapley_values(nodes, feature_values: dict[str, float]) -> dict[str, float]:
    """Compute Shapley values for :func:`expected_ensemble_output` by enumerating each tree's feature subsets."""
    result = dict.fromkeys(feature_values, 0.0)
    for tree in _trees(nodes):
        split_features = {node.feature for node in tree.values()} - {None}
        expected_value = cache(
            lambda names, tree=tree: _expected_leaf_value(
                tree, {name: feature_values[name] for name in names}
            )
        )
        for feature, size in itertools.product(
            split_features, range(len(split_features))
        ):
            weight = 1 / (
                len(split_features) * math.comb(len(split_features) - 1, size)
            )
            for subset in map(
                frozenset, itertools.combinations(split_features - {feature}, size)
            ):
                result[feature] += weight * (
                    expected_value(subset | {feature}) - expected_value(subset)
                )
    return result


def impute_and_scale(features):
    """Median-impute and standardize a pandas DataFrame. Constant and all-null columns become 0."""
    imputed = features.fillna(features.dropna(axis=1, how="all").median())
    return ((imputed - imputed.mean()) / imputed.std(ddof=0).replace(0, 1)).fillna(0)


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the coefficients, followed by the intercept, that minimize weighted log loss plus ``0.5 * ||coef||^2``."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ solution))
        gradient = design.T @ (weights * (probability - targets)) + penalty @ solution
        hessian = (
            design.T * (weights * probability * (1 - probability))
        ) @ design + penalty
        solution -= np.linalg.solve(hessian, gradient)
    return solution


def pairwise_distances(vectors):
    """Return the pairwise Euclidean distance matrix, with the diagonal set to infinity."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances
