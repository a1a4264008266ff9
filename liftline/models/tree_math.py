"""NumPy kernels for forest predictions and exact Shapley values on one Arrow batch of customers.

This module is serialised with the task and sent to executors, so it must not import from liftline.
``columns`` is always a features-by-rows matrix. All sums are element-wise and in a fixed order, so
a customer's result does not depend on how rows are batched.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Maximum number of grid cells for which adjacent leaves share one contribution lookup table.
_MAX_CELLS = 512


class Tree(NamedTuple):
    """A tree stored as per-node arrays. Node 0 is the root; a leaf's children point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray


class LeafBoxes(NamedTuple):
    """A group of adjacent leaves and the thresholds (``cuts``) that bin their split features.

    ``low``, ``high`` and ``share`` are leaves-by-features matrices. A row reaches a leaf if, for
    each feature, its bin index (the number of cuts below its value) is in ``[low, high]``.
    ``share`` is the fraction of training rows that pass the leaf's splits on that feature, and
    ``value`` is the leaf value divided by the number of trees.
    """

    features: list[int]
    cuts: list[list[float]]
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def predict_mean_leaf_value(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    """Return each row's mean leaf value across trees, using vectorised traversal."""
    n_rows = columns.shape[1]
    row_indices = np.arange(n_rows)
    flat_values = columns.ravel()
    total = np.zeros(n_rows)
    for tree in trees:
        children = np.stack([tree.left, tree.right], axis=1).ravel()
        offsets = tree.feature * n_rows
        node, prev_node = np.zeros(n_rows, np.intp), None
        while not np.array_equal(node, prev_node):
            goes_right = flat_values.take(
                offsets.take(node) + row_indices
            ) > tree.threshold.take(node)
            node, prev_node = children.take(2 * node + goes_right), node
        total += tree.value.take(node)
    return total / len(trees)


def base_value(trees: Sequence[Tree]) -> float:
    """Return the SHAP base value: the forest's cover-weighted mean leaf value."""
    means = [np.average(t.value, weights=t.cover * (t.left == t.right)) for t in trees]
    return float(np.mean(means))


def build_leaf_boxes(trees: Sequence[Tree]) -> list[LeafBoxes]:
    """Represent each non-root leaf by the split conditions on its path, merged per feature."""
    return [
        _build_group_boxes(*group, len(trees))
        for tree in trees
        for group in _group_adjacent_leaves(tree)
    ]


def compute_shapley_values(
    boxes: Sequence[LeafBoxes], columns: np.ndarray
) -> np.ndarray:
    """Compute path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) as a features-by-rows matrix.

    A leaf group's contribution to a row depends only on the row's cell in the group's threshold
    grid. Contributions are precomputed per cell and looked up per row, or computed directly per
    row if the batch has no more rows than the grid has cells.
    """
    shap_values = np.zeros(columns.shape)
    feature_counts = {len(group.features) for group in boxes}
    quadrature_rules = {
        n: np.polynomial.legendre.leggauss((n + 1) // 2) for n in feature_counts
    }
    for group in boxes:
        n_cells = math.prod(len(cuts) + 1 for cuts in group.cuts)
        accumulate = (
            _accumulate_shap_by_cell
            if n_cells < columns.shape[1]
            else _accumulate_shap_by_row
        )
        accumulate(group, quadrature_rules[len(group.features)], columns, shap_values)
    return shap_values


def _leaves(tree: Tree) -> Iterator[tuple[dict, float]]:
    feature, threshold, left, right, cover, value = (field.tolist() for field in tree)
    stack = [(0, {})]
    while stack:
        node, box = stack.pop()
        if left[node] == right[node]:
            yield box, value[node]
            continue
        low, high, share = box.get(feature[node], (-np.inf, np.inf, 1.0))
        cut = threshold[node]
        child_bounds = {
            left[node]: (low, min(high, cut)),
            right[node]: (max(low, cut), high),
        }
        for child, bounds in child_bounds.items():
            condition = (*bounds, share * cover[child] / cover[node])
            stack.append((child, {**box, feature[node]: condition}))


def _group_adjacent_leaves(tree: Tree) -> Iterator[tuple[list, dict]]:
    """Group consecutive leaves up to ``_MAX_CELLS``, yielding each group with its feature cuts."""
    leaves, cuts = [], {}
    for box, value in _leaves(tree):
        leaf_cuts = {
            feature: {low} - {-np.inf} | {high} - {np.inf}
            for feature, (low, high, _) in box.items()
        }
        merged_cuts = cuts | {
            feature: leaf_cuts[feature].union(cuts.get(feature, ()))
            for feature in leaf_cuts
        }
        if (
            leaves
            and math.prod(len(thresholds) + 1 for thresholds in merged_cuts.values())
            > _MAX_CELLS
        ):
            yield leaves, cuts
            leaves, merged_cuts = [], leaf_cuts
        leaves.append((box, value))
        cuts = merged_cuts
    if cuts:
        yield leaves, cuts


def _build_group_boxes(leaves: list, cuts: dict, n_trees: int) -> LeafBoxes:
    sorted_cuts = {feature: sorted(thresholds) for feature, thresholds in cuts.items()}
    unbounded, conditions = (-np.inf, np.inf, 1.0), []
    for box, _ in leaves:
        for feature, thresholds in sorted_cuts.items():
            low, high, share = box.get(feature, unbounded)
            conditions.append(
                (bisect_right(thresholds, low), bisect_left(thresholds, high), share)
            )
    low, high, share = np.array(conditions).T.reshape(3, len(leaves), -1)
    values = np.array([value / n_trees for _, value in leaves])
    bounds = low.astype(np.int16), high.astype(np.int16)
    return LeafBoxes(
        list(sorted_cuts), list(sorted_cuts.values()), *bounds, share.copy(), values
    )


def _accumulate_shap_by_cell(
    leaves: LeafBoxes, rule: tuple, columns: np.ndarray, total: np.ndarray
) -> None:
    shape = [len(cuts) + 1 for cuts in leaves.cuts]
    lookup_table = _compute_leaf_contributions(
        leaves, rule, np.indices(shape, np.int16).reshape(len(shape), -1)
    )
    cell_codes = np.zeros(columns.shape[1], np.min_scalar_type(lookup_table.shape[1]))
    for feature, cuts in zip(leaves.features, leaves.cuts):
        cell_codes *= len(cuts) + 1
        for cut in cuts:
            cell_codes += (columns[feature] > cut).view(np.uint8)
    cell_indices = cell_codes.astype(np.intp)
    for feature, contributions in zip(leaves.features, lookup_table):
        total[feature] += contributions.take(cell_indices, mode="clip")


def _accumulate_shap_by_row(
    leaves: LeafBoxes, rule: tuple, columns: np.ndarray, total: np.ndarray
) -> None:
    bin_indices = list(map(np.searchsorted, leaves.cuts, columns[leaves.features]))
    total[leaves.features] += _compute_leaf_contributions(
        leaves, rule, np.array(bin_indices, np.int16)
    )


def _compute_leaf_contributions(
    leaves: LeafBoxes, rule: tuple, bin_indices: np.ndarray
) -> np.ndarray:
    """Sum the leaves' Shapley values for each feature and each column of ``bin_indices``.

    A leaf's value function is a product with one factor per feature: an indicator of its split
    condition if the feature is in the coalition, otherwise ``share``. A feature's Shapley value is
    the change in its factor times the integral over t in [0, 1] of the other factors, each in the
    coalition with probability t (Owen, 1972). The integrand is a polynomial, so the Gauss-Legendre
    quadrature ``rule`` is exact.
    """
    in_bounds = (bin_indices >= leaves.low[..., None]) & (
        bin_indices <= leaves.high[..., None]
    )
    share = leaves.share[..., None]
    delta = in_bounds - share
    integral = np.zeros(delta.shape)
    for point, weight in zip(*rule):
        factors = share + delta * ((point + 1) / 2)
        integral += factors.prod(axis=1, keepdims=True) * (weight / 2) / factors
    return sum(leaves.value[:, None, None] * delta * integral)
