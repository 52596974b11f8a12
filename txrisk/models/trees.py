"""Applying one decision tree to a batch of rows inside a task.

A batch is a float32 matrix with one row per feature and NaN for missing values. Every node tests one
contiguous row of it, so the work is a few vector operations per node and none per payment.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


class Node(NamedTuple):
    """A tree node. ``parent`` is a place in the tree's node list, which has parents before children."""

    parent: int
    is_left: bool
    is_leaf: bool
    value: float
    cover: int
    feature: int
    threshold: float
    missing_left: bool
    zero_is_missing: bool


Tree = list[Node]


def to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per matrix row, with NaN as null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def _goes_left(node: Node, matrix: np.ndarray) -> np.ndarray:
    values = matrix[node.feature]
    if node.missing_left:
        left = ~(values > node.threshold)
        return left | (values == 0) if node.zero_is_missing else left
    left = values <= node.threshold
    return left & (values != 0) if node.zero_is_missing else left


def _branch_masks(tree: Tree, matrix: np.ndarray) -> list[np.ndarray]:
    """Per node, the rows that would turn into it if they stood at its parent."""
    lefts = [None if node.is_leaf else _goes_left(node, matrix) for node in tree]
    return [
        np.ones(matrix.shape[1], bool),
        *(lefts[n.parent] if n.is_left else ~lefts[n.parent] for n in tree[1:]),
    ]


def _node_masks(tree: Tree, matrix: np.ndarray) -> list[np.ndarray]:
    """Per node, the rows that pass through it."""
    visits = _branch_masks(tree, matrix)
    for place, node in enumerate(tree[1:], 1):
        visits[place] = visits[place] & visits[node.parent]
    return visits


def predict_leaf_values(
    tree: Tree, matrix: np.ndarray, credits: np.ndarray | None = None
) -> np.ndarray:
    """The value of the leaf that each row reaches.

    If ``credits`` is given, each step of a row's path adds its change of value to the feature tested.
    """
    visits = _node_masks(tree, matrix)
    reached = np.zeros(matrix.shape[1], np.min_scalar_type(len(tree)))
    for place, node in enumerate(tree):
        if node.is_leaf:
            reached += visits[place] * reached.dtype.type(place)
        if credits is not None and place:
            parent = tree[node.parent]
            credits[parent.feature] += visits[place] * (node.value - parent.value)
    return np.array([node.value for node in tree]).take(reached)


def _leaf_conditions(tree: Tree, matrix: np.ndarray) -> Iterator[tuple[float, dict]]:
    """Per leaf, its value and, for each feature on its path, (share of cover, rows that follow the path)."""
    turns, paths = _branch_masks(tree, matrix), [{}]
    for place, node in enumerate(tree[1:], 1):
        parent = tree[node.parent]
        share, follows = paths[node.parent].get(parent.feature, (1.0, turns[0]))
        paths.append(
            paths[node.parent]
            | {
                parent.feature: (
                    share * node.cover / parent.cover,
                    follows & turns[place],
                )
            }
        )
        if node.is_leaf:
            yield node.value, paths[place]


def _path_patterns(follows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ways of following a path's features, one per column, and each row's way. Few rows each get their own."""
    depth, count = len(follows), len(follows[0])
    if 1 << depth >= count:
        return np.array(follows), np.arange(count)
    case_of = np.zeros(count, np.min_scalar_type((1 << depth) - 1))
    for bit, rows in enumerate(follows):
        case_of += rows * case_of.dtype.type(1 << bit)
    return (
        np.arange(1 << depth) >> np.arange(depth)[:, None]
    ) & 1 == 1, case_of.astype(np.intp)


def add_shapley_values(tree: Tree, matrix: np.ndarray, values: np.ndarray) -> None:
    """Add the tree's exact Shapley values, with absent features averaged out by cover, to ``values``.

    A leaf's worth is a product over its features, so a feature's Shapley value is the integral over t in
    [0, 1] of a polynomial (Owen, 1972). Gauss-Legendre quadrature with enough points gives it exactly.
    It depends only on which of the leaf's features a row follows, so each such case is integrated once.
    """
    leaves = list(_leaf_conditions(tree, matrix))
    points, weights = np.polynomial.legendre.leggauss(
        max((len(path) for _, path in leaves), default=0) // 2 + 1
    )
    t = (points[:, None] + 1) / 2
    weights = weights[:, None] / 2
    for value, path in leaves:
        shares = np.array([share for share, _ in path.values()])
        follows, case_of = _path_patterns([rows for _, rows in path.values()])
        off = shares * (1 - t)
        on = off + t
        worth = (
            value
            * weights
            * off.prod(axis=1, keepdims=True)
            * np.exp(np.log(on / off) @ follows)
        )
        credits = np.where(
            follows, ((1 - shares) / on).T @ worth, (1 / (t - 1)).T @ worth
        )
        for feature, by_case in zip(path, credits):
            values[feature] += by_case.take(case_of)


# Tasks receive this module's code with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
