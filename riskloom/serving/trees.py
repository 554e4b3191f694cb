"""Sums of decision trees and their exact Shapley values, for one batch of rows inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss

# A leaf with at most this many features on its path has its Shapley values tabulated for every kind of row.
_MAX_TABULATED_FEATURES = 8
_SHORT_PATH_QUADRATURE = leggauss(_MAX_TABULATED_FEATURES // 2)


class Node(NamedTuple):
    """A split, which goes left when the feature is at most ``split_value``, or a leaf if ``feature`` is None."""

    tree: int
    node: int
    feature: str | None
    split_value: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: int


class _Interval(NamedTuple):
    """What the path to a leaf asks of one feature, and the share of training rows that those splits let through."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


class TreeEnsemble:
    """Trees over named features. Inputs have one row per application and one column per feature."""

    def __init__(self, nodes: Iterable[Node], features: Sequence[str]) -> None:
        self._nodes = {(node.tree, node.node): node for node in nodes}
        self._roots = [self._nodes[key] for key in sorted(self._nodes) if key[1] == 0]
        self._columns = {name: position for position, name in enumerate(features)}

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """For each row, the sum of the leaves it reaches."""
        columns = np.ascontiguousarray(inputs.T)

        def reached(node: Node) -> np.ndarray | float:
            if node.feature is None:
                return node.leaf_value
            left, right = self._children(node)
            return np.where(
                columns[self._columns[node.feature]] <= node.split_value,
                reached(left),
                reached(right),
            )

        return sum(map(reached, self._roots), np.zeros(len(inputs)))

    def expected_total(self) -> float:
        """The mean of :meth:`total` over the training rows."""
        return float(
            sum(
                value * np.prod([limits.share for limits in path.values()])
                for value, path in self._leaves()
            )
        )

    def attributions(self, inputs: np.ndarray) -> np.ndarray:
        """Each feature's Shapley value for each row, an unknown feature following both branches by their covers.

        This is path-dependent Tree SHAP (Lundberg, Erion and Lee, 2018). What a leaf contributes depends only on which
        of its intervals a row satisfies, so for short paths it is looked up (Yang, 2021).
        """
        columns = np.nan_to_num(np.ascontiguousarray(inputs.T))
        attributions = np.zeros_like(columns)
        for value, path, table in self._leaf_tables:
            inside = [
                (columns[at] > limits.above) & (columns[at] <= limits.up_to)
                for at, limits in path.items()
            ]
            if table is None:
                parts = value * _compute_leaf_shapley_values(path, np.array(inside))
            else:
                parts = table.take(
                    sum(
                        flags.view(np.uint8) << bit for bit, flags in enumerate(inside)
                    ),
                    axis=1,
                )
            for at, part in zip(path, parts):
                attributions[at] += part
        return attributions.T

    @cached_property
    def _leaf_tables(
        self,
    ) -> list[tuple[float, dict[int, _Interval], np.ndarray | None]]:
        def table(value: float, path: dict[int, _Interval]) -> np.ndarray | None:
            if len(path) > _MAX_TABULATED_FEATURES:
                return None
            every_case = (
                np.arange(1 << len(path)) >> np.arange(len(path))[:, None]
            ) & 1
            return value * _compute_leaf_shapley_values(path, every_case)

        return [
            (value, path, table(value, path)) for value, path in self._leaves() if path
        ]

    def _leaves(self) -> Iterator[tuple[float, dict[int, _Interval]]]:
        pending = [(root, {}) for root in self._roots]
        while pending:
            node, path = pending.pop()
            if node.feature is None:
                yield node.leaf_value, path
                continue
            at = self._columns[node.feature]
            above, up_to, share = path.get(at, _Interval())
            left, right = self._children(node)
            lower = _Interval(
                above, min(up_to, node.split_value), share * left.cover / node.cover
            )
            upper = _Interval(
                max(above, node.split_value), up_to, share * right.cover / node.cover
            )
            pending += [(left, path | {at: lower}), (right, path | {at: upper})]

    def _children(self, node: Node) -> tuple[Node, Node]:
        return (
            self._nodes[node.tree, node.left_node],
            self._nodes[node.tree, node.right_node],
        )


def _compute_leaf_shapley_values(
    path: dict[int, _Interval], inside: np.ndarray
) -> np.ndarray:
    """Shapley values for reaching one leaf, by path feature and case; ``inside`` says which intervals a case meets.

    The worth of a feature set is a product: ``inside`` for its members and the share for the others. A feature's value
    is then the integral of its partial derivative along the diagonal (Owen, 1972), a polynomial that Gauss-Legendre
    quadrature integrates exactly.
    """
    shares = np.array([[limits.share] for limits in path.values()])
    points, weights = (
        _SHORT_PATH_QUADRATURE
        if len(path) <= _MAX_TABULATED_FEATURES
        else leggauss((len(path) + 1) // 2)
    )
    factors = shares + (inside - shares) * ((points + 1) / 2)[:, None, None]
    return (inside - shares) * np.tensordot(
        weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
    )
