"""Per-node class histograms, and the splits that maximise the decrease in Gini impurity.

A node ID stores the tree index in its upper 32 bits. The lower bits are a heap index: 1 for the root, and ``2n`` and
``2n + 1`` for the children of ``n``. Candidate features are derived from the ID, so any task can process any node.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

from riskframe.learning.arrays import iter_chunk_slices

TREE_SHIFT = 32
_MIN_ROWS_PER_BIN_PAIR = 3


class NodeSplits(NamedTuple):
    """The best split per node: its feature, last left bin and gain, and each child's row and positive counts."""

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    def mixed_sides(self) -> np.ndarray:
        """Return a mask of the children that exist and contain both classes, and so can be split further."""
        return (
            (self.gains[:, None] > 0)
            & (self.positives > 0)
            & (self.positives < self.rows)
        )


def root_id(tree: int | np.ndarray) -> int | np.ndarray:
    return tree << TREE_SHIFT | 1


def left_child_id(node: int | np.ndarray) -> int | np.ndarray:
    return node + node % 2**TREE_SHIFT


def child_ids(nodes: np.ndarray) -> np.ndarray:
    return left_child_id(nodes)[:, None] + [0, 1]


def sample_candidate_features(
    nodes: np.ndarray, features: int, seed: int
) -> np.ndarray:
    """Sample ``isqrt(features)`` candidate features for each node, using a SplitMix hash."""
    hashes = nodes.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15 + _generate_salts(
        features, seed
    )
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes.argsort(axis=1)[:, : math.isqrt(features)]


@cache
def _generate_salts(features: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=features, dtype=np.uint64)


def class_histograms(
    columns: np.ndarray,
    rows: np.ndarray,
    packed_labels: np.ndarray,
    node_indices: np.ndarray,
    candidates: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Return weighted counts by class, node, candidate feature and bin for the given ``rows`` of the binned ``columns``.

    For each row, ``packed_labels`` holds ``2 * bootstrap weight + label`` and ``node_indices`` holds the index of its
    node in ``candidates``.
    """
    offsets = (packed_labels & 1).astype(np.intp)
    weights = (packed_labels >> 1).astype(float)
    offsets *= len(candidates)
    offsets += node_indices
    offsets *= candidates.shape[1] * num_bins
    counts = np.zeros(2 * candidates.size * num_bins)
    for candidate_index, features in enumerate(candidates.T):
        flat_indices = gather_bins(columns, rows, node_indices, features).astype(
            np.intp
        )
        flat_indices += offsets
        np.add.at(counts[candidate_index * num_bins :], flat_indices, weights)
    return counts.reshape(2, *candidates.shape, num_bins)


def gather_bins(
    columns: np.ndarray,
    rows: np.ndarray,
    node_indices: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Return each row's bin for the feature selected for its node."""
    flat_indices = (features * columns.shape[1]).take(node_indices)
    flat_indices += rows
    return columns.take(flat_indices)


def build_node_histogram(
    columns: np.ndarray,
    rows: np.ndarray,
    packed_labels: np.ndarray,
    candidates: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Return weighted counts by class, candidate feature and bin for a single node.

    This is faster than ``class_histograms`` because all rows read the same columns. Large nodes use joint histograms
    over feature pairs, so that one addition covers two features.
    """
    group_size = 2 if len(rows) >= _MIN_ROWS_PER_BIN_PAIR * num_bins**2 else 1
    feature_groups = [
        candidates[start : start + group_size].tolist()
        for start in range(0, len(candidates), group_size)
    ]
    histograms = [np.zeros((2, *[num_bins] * len(group))) for group in feature_groups]
    for chunk in iter_chunk_slices(len(rows)):
        labels = (packed_labels[chunk] & 1).astype(
            np.min_scalar_type(2 * num_bins**group_size)
        )
        weights = (packed_labels[chunk] >> 1).astype(float)
        for hist, group in zip(histograms, feature_groups):
            flat_indices = labels
            for feature in group:
                flat_indices = flat_indices * num_bins + columns[feature].take(
                    rows[chunk]
                )
            np.add.at(hist.ravel(), flat_indices.astype(np.intp), weights)
    marginals = (
        [hist] if hist.ndim == 2 else [hist.sum(axis=2), hist.sum(axis=1)]
        for hist in histograms
    )
    return np.array([counts for group in marginals for counts in group]).swapaxes(0, 1)


def find_best_gini_splits(histograms: np.ndarray, candidates: np.ndarray) -> NodeSplits:
    """Find each node's best split. Gain is half the impurity decrease times the row count, or 0 if no split helps.

    Deep in a tree most bins are empty. A split after an empty bin is equivalent to the previous one, so it is skipped.
    """
    num_candidates, num_bins = histograms.shape[2:]
    bin_totals = np.add(*histograms, dtype=float).ravel()
    should_evaluate = bin_totals > 0
    should_evaluate[::num_bins] = True
    flat_indices = np.flatnonzero(should_evaluate)
    segment_ids = flat_indices // num_bins
    segment_starts = flat_indices.searchsorted(np.arange(0, len(bin_totals), num_bins))
    left_rows, total_rows = _segmented_cumsum(
        bin_totals.take(flat_indices), segment_ids, segment_starts
    )
    left_positives, total_positives = _segmented_cumsum(
        histograms[1].take(flat_indices).astype(float, copy=False),
        segment_ids,
        segment_starts,
    )
    gains = np.square(
        left_positives * total_rows - total_positives * left_rows
    ) / np.maximum(total_rows * left_rows * (total_rows - left_rows), 1)
    ties = np.flatnonzero(
        gains
        == np.maximum.reduceat(gains, segment_starts[::num_candidates])
        .repeat(num_candidates)
        .take(segment_ids)
    )
    best = ties[ties.searchsorted(segment_starts[::num_candidates])]
    split_counts = (left_rows[best], total_rows[best]), (
        left_positives[best],
        total_positives[best],
    )
    child_counts = (np.array([left, total - left]).T for left, total in split_counts)
    return NodeSplits(
        candidates.take(segment_ids[best]),
        flat_indices[best] % num_bins,
        gains[best],
        *child_counts,
    )


def _segmented_cumsum(
    counts: np.ndarray, segment_ids: np.ndarray, segment_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's cumulative sum within its segment, and that segment's total. Modifies ``counts`` in place."""
    totals = np.add.reduceat(counts, segment_starts)
    counts[segment_starts[1:]] -= totals[:-1]
    return counts.cumsum(), totals.take(segment_ids)
