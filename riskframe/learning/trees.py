"""Fixed-depth decision trees and level-wise, histogram-based split finding.

Nodes are indexed breadth-first from 0, so node ``n`` has children ``2n + 1`` and ``2n + 2``. Rows above a node's
threshold go right. An unsplit node has a threshold that no row exceeds.

Each row's gradient and Hessian are stored as the real and imaginary parts of one complex number, so NumPy can
accumulate both in a single operation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from riskframe.learning.arrays import sigmoid, iter_chunk_slices

_SMALL_BATCH_ROWS = 1024
_SHORT_COLUMN_ROWS = 16_384
_MIN_ROWS_PER_COMBINATION = 80
_MAX_COMBINATIONS = 1024
_TESTS_PER_CHUNK = 2**22
_MIN_LEAF_HESSIAN = 1e-3
_DERIVATIVE_UNIT = 2.0**-24


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters: up to ``2 ** depth`` leaves of about ``leaf_rows`` rows or more, ``bins`` per feature."""

    depth: int = 4
    leaf_rows: int = 20
    bins: int = 64

    def __post_init__(self):
        if not 2 <= self.bins <= 256:
            raise ValueError("a feature must have between 2 and 256 bins")


class TreeEnsemble(NamedTuple):
    """Arrays with one row per tree: split ``features`` and ``thresholds`` of internal nodes, and leaf ``values``."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def part(self, *index: int | slice) -> TreeEnsemble:
        return TreeEnsemble(*(array[index] for array in self))

    def nodes(self, matrix: np.ndarray, level: int) -> np.ndarray:
        """Return the node each row reaches at ``level`` in each tree, indexed from the left of that level.

        Every split is evaluated on a whole column, which for shallow trees is faster than a per-row lookup. The results
        are packed into bitmasks, and each branch a row takes halves the masks that can apply to it.
        """
        split_masks = _compute_split_bitmasks(
            matrix.T,
            self.features[:, : 2**level - 1],
            self.thresholds[:, : 2**level - 1],
        )
        node_ids = np.zeros(
            (len(split_masks), len(matrix)), np.min_scalar_type(2**level)
        )
        branch_masks = []
        for width in (2**depth for depth in range(level)):
            goes_right = split_masks[:, width - 1 : 2 * width - 1]
            for mask in branch_masks:
                half = goes_right.shape[1] // 2
                goes_right = goes_right[:, :half] & ~mask | goes_right[:, half:] & mask
            branch_masks.append(goes_right)
            node_ids += node_ids + np.unpackbits(
                goes_right[:, 0], axis=1, count=len(matrix)
            )
        return node_ids

    def added_to(self, margins: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return ``margins`` plus the tree predictions, accumulated in tree order."""
        margins = margins.copy()
        depth = self.features.shape[1].bit_length()
        trees_per_chunk = _TESTS_PER_CHUNK // (max(len(matrix), 1) << depth) + 1
        for start in range(0, len(self.features), trees_per_chunk):
            trees = self.part(slice(start, start + trees_per_chunk))
            for leaf_values, leaf_ids in zip(trees.values, trees.nodes(matrix, depth)):
                for chunk in iter_chunk_slices(len(matrix)):
                    margins[chunk] += leaf_values.take(leaf_ids[chunk])
        return margins


def _compute_split_bitmasks(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a bitmask per node marking the rows that exceed its threshold.

    Long columns are compared without copying, once per distinct split. Short columns are compared in a single call.
    """
    if columns.shape[1] <= _SHORT_COLUMN_ROWS:
        return np.packbits(columns[features] > thresholds[..., None], axis=-1)
    split_masks = np.empty((*features.shape, math.ceil(columns.shape[1] / 8)), np.uint8)
    evaluate_split = cache(
        lambda feature, threshold: np.packbits(columns[feature] > threshold)
    )
    for node in np.ndindex(features.shape):
        split_masks[node] = evaluate_split(features[node], thresholds[node])
    return split_masks


def compute_loss_derivatives(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute log-loss gradients and Hessians, rounded to fixed point so their sums do not depend on row order."""
    derivatives = np.empty(len(labels), complex)
    # At this magnitude, adjacent doubles are exactly _DERIVATIVE_UNIT apart.
    rounding_offset = 1.5 * 2**52 * _DERIVATIVE_UNIT
    for chunk in iter_chunk_slices(len(labels)):
        probability = sigmoid(margins[chunk])
        np.subtract(
            probability - labels[chunk] + rounding_offset,
            rounding_offset,
            out=derivatives.real[chunk],
        )
        np.subtract(
            probability * (1 - probability) + rounding_offset,
            rounding_offset,
            out=derivatives.imag[chunk],
        )
    return derivatives


def build_histograms(
    binned: np.ndarray,
    slopes: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Build one histogram per node: the derivative sums for every feature and bin, followed by the node's row count.

    ``node_ids`` has shape ``(trees, rows)`` and assigns each row to a node. Trees use disjoint ranges of node ids.
    """
    histograms = np.zeros((num_nodes, binned.shape[1] * num_bins + 1), complex)
    node_ranges = [
        range(min_id, max_id + 1)
        for min_id, max_id in zip(
            node_ids.min(axis=1).tolist(), node_ids.max(axis=1).tolist()
        )
    ]
    for tree_slice in _group_trees_by_pass([*map(len, node_ranges)], len(binned)):
        _accumulate_by_combination(
            histograms,
            binned,
            slopes,
            node_ids[tree_slice],
            node_ranges[tree_slice],
            num_bins,
        )
    return histograms


def _group_trees_by_pass(node_counts: list[int], num_rows: int) -> Iterator[slice]:
    """Yield slices of trees to accumulate in the same pass.

    All trees share a pass if their node combinations are within the limit and have enough rows each. Otherwise, each
    group has at most as many combinations as the widest tree has nodes.
    """
    start = 0
    max_combinations = math.prod(node_counts)
    if max_combinations > min(num_rows // _MIN_ROWS_PER_COMBINATION, _MAX_COMBINATIONS):
        max_combinations = max(node_counts)
    for end in range(1, len(node_counts)):
        if math.prod(node_counts[start : end + 1]) > max_combinations:
            yield slice(start, end)
            start = end
    yield slice(start, None)


def _accumulate_by_combination(
    histograms: np.ndarray,
    binned: np.ndarray,
    slopes: np.ndarray,
    node_ids: np.ndarray,
    node_ranges: list[range],
    num_bins: int,
) -> None:
    """Accumulate each row once under its combination of nodes, then marginalise to get per-node histograms."""
    num_combinations = math.prod(map(len, node_ranges))
    num_features = binned.shape[1]
    combination_ids = np.zeros(
        len(binned), np.min_scalar_type(num_combinations * num_bins)
    )
    for node_range, tree_node_ids in zip(node_ranges, node_ids):
        combination_ids = combination_ids * len(node_range) + (
            tree_node_ids - node_range.start
        ).astype(combination_ids.dtype)
    totals = np.zeros((num_features, num_combinations * num_bins), complex)
    row_counts = np.bincount(combination_ids, minlength=num_combinations)
    (_accumulate_by_row if len(binned) <= _SMALL_BATCH_ROWS else _accumulate_by_column)(
        totals, binned.T, slopes, combination_ids * num_bins
    )
    totals = totals.view(float)
    for node_range in node_ranges:
        totals = totals.reshape(num_features, len(node_range), -1, 2 * num_bins)
        row_counts = row_counts.reshape(len(node_range), -1)
        tree_histograms = histograms[node_range.start : node_range.stop]
        tree_histograms[:, :-1].reshape(len(node_range), num_features, num_bins)[:] = (
            _sum_axis(totals, 2).view(complex).swapaxes(0, 1)
        )
        tree_histograms[:, -1] = _sum_axis(row_counts, 1)
        totals = _sum_axis(totals, 1)
        row_counts = _sum_axis(row_counts, 0)


def _sum_axis(array: np.ndarray, axis: int) -> np.ndarray:
    return array.sum(axis) if array.shape[axis] > 1 else array.squeeze(axis)


def _accumulate_by_row(
    totals: np.ndarray, columns: np.ndarray, slopes: np.ndarray, firsts: np.ndarray
) -> None:
    """Accumulate all features in one call, since per-feature call overhead dominates for small batches."""
    bin_indices = (columns + firsts).astype(np.intp, order="C")
    bin_indices += np.arange(0, totals.size, totals.shape[1])[:, None]
    np.add.at(totals.ravel(), bin_indices.ravel(), np.tile(slopes, len(columns)))


def _accumulate_by_column(
    totals: np.ndarray, columns: np.ndarray, slopes: np.ndarray, firsts: np.ndarray
) -> None:
    """Accumulate one feature at a time. Explicit upcasts are several times faster than casting during the additions."""
    for chunk in iter_chunk_slices(len(slopes)):
        bin_indices = columns[:, chunk].astype(firsts.dtype, order="C")
        derivatives = slopes[chunk]
        bin_indices += firsts[chunk]
        for feature_totals, feature_bins in zip(totals, bin_indices):
            np.add.at(feature_totals, feature_bins.astype(np.intp), derivatives)


def find_best_splits(histograms: np.ndarray, params: TreeParams) -> np.ndarray:
    """Return each node's highest-gain split: the feature, the last left bin and the Newton step of each child.

    A child's row count is estimated from its share of the Hessian. If no split reduces the loss, all rows go left.
    """
    node_totals = histograms[:, : params.bins].sum(axis=1)
    split_indices = np.full(len(histograms), params.bins - 1)
    left_sums = node_totals.copy()
    if len(
        splittable := np.flatnonzero(histograms[:, -1].real >= 2 * params.leaf_rows - 1)
    ):
        has_gain, best_indices, best_left_sums = _find_best_split_cells(
            histograms[splittable, :-1],
            node_totals[splittable, None],
            histograms[splittable, -1:].real,
            params,
        )
        split_indices[splittable[has_gain]], left_sums[splittable[has_gain]] = (
            best_indices[has_gain],
            best_left_sums[has_gain],
        )
    child_sums = np.column_stack([left_sums, node_totals - left_sums])
    return np.column_stack(
        [
            *np.divmod(split_indices, params.bins),
            -child_sums.real / np.maximum(child_sums.imag, _MIN_LEAF_HESSIAN),
        ]
    )


def _find_best_split_cells(
    histograms: np.ndarray,
    node_totals: np.ndarray,
    row_counts: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, ...]:
    """Return, per node, whether the best split has positive gain, its flat histogram index and its left-child sums.

    ``histograms`` is overwritten in place.
    """
    by_feature = histograms.reshape(len(histograms), -1, params.bins)
    left_sums = by_feature.cumsum(axis=2, out=by_feature).reshape(len(histograms), -1)
    min_hessian = np.maximum(
        _MIN_LEAF_HESSIAN,
        node_totals.imag * (params.leaf_rows - 0.5) / np.maximum(row_counts, 1),
    )
    left_hessian = left_sums.imag.copy()
    denominator = node_totals.imag - left_hessian
    too_small = np.minimum(left_hessian, denominator) < min_hessian
    denominator *= left_hessian
    np.putmask(denominator, too_small, np.inf)
    left_hessian *= node_totals.real / np.maximum(node_totals.imag, min_hessian)
    gains = np.subtract(left_sums.real, left_hessian, out=left_hessian)
    gains *= gains
    gains /= denominator
    best_indices = np.arange(len(histograms)), gains.argmax(axis=1)
    return (
        gains[best_indices] * node_totals.imag[:, 0] > 1e-12,
        best_indices[1],
        left_sums[best_indices],
    )
