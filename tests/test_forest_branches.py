import numpy as np
import pyarrow as pa
import pytest

from riskframe.learning import forest
from riskframe.learning.arrays import compressed
from riskframe.learning.gini import (
    class_histograms,
    left_child_id,
    build_node_histogram,
    root_id,
    sample_candidate_features,
)


def generate_binned_rows(num_rows, bins):
    rng = np.random.default_rng(num_rows)
    columns = rng.integers([[bins]] * 7 + [[2]] * 2, size=(9, num_rows)).astype(
        np.uint8
    )
    labels = rng.random(num_rows) < columns[:7].min(axis=0) / bins
    return columns, (2 * rng.integers(1, 4, num_rows) + labels).astype(np.uint8)


def compute_brute_force_gains(columns, packed_weights, node_id, depth):
    gains = np.zeros(len(columns))
    weights = np.float64(packed_weights >> 1)
    best_split = (0, None, None)
    positive_weights = weights * (packed_weights & 1)
    for feature in (
        sample_candidate_features(np.array([node_id]), len(columns), 10)[0]
        if depth
        else []
    ):
        for threshold in np.unique(columns[feature])[:-1]:
            left_mask = columns[feature] <= threshold
            diff = (
                positive_weights[left_mask].sum() * weights.sum()
                - positive_weights.sum() * weights[left_mask].sum()
            )
            gain = diff**2 / (
                weights.sum() * weights[left_mask].sum() * weights[~left_mask].sum()
            )
            best_split = (
                (gain, feature, left_mask) if gain > best_split[0] else best_split
            )
    gain, feature, left_mask = best_split
    if gain:
        gains[feature] = gain
        for child_id, child_mask in enumerate(
            [left_mask, ~left_mask], left_child_id(node_id)
        ):
            gains += compute_brute_force_gains(
                columns[:, child_mask], packed_weights[child_mask], child_id, depth - 1
            )
    return gains


def test_large_subtree_is_processed_in_batches_and_matches_brute_force(monkeypatch):
    (columns, packed_weights), batch_sizes = generate_binned_rows(150_000, bins=8), []
    halves = zip(np.hsplit(columns, 2), np.hsplit(packed_weights, 2))
    chunks = [
        [*map(compressed, (*half, np.array([[root_id(3)], [75_000]])))]
        for half in halves
    ]

    def spy_class_histograms(batch_columns, indices, *args):
        batch_sizes.append(len(indices))
        return class_histograms(batch_columns, indices, *args)

    monkeypatch.setattr(forest, "class_histograms", spy_class_histograms)
    [result] = forest._compute_subtree_gains(
        10, 8, 7, pa.table({"bundle": [0, 0], "arrays": chunks})
    ).to_pylist()
    assert result["gains"] == pytest.approx(
        compute_brute_force_gains(columns, packed_weights, root_id(3), 7), rel=1e-12
    )
    assert max(batch_sizes) < 70_000


@pytest.mark.parametrize("bins", [2, 11, 64, 256])
def test_pairwise_counting_matches_per_feature_histograms(bins):
    (columns, packed_weights), indices, candidates = (
        generate_binned_rows(200_000, bins),
        np.arange(200_000),
        np.array([4, 0, 8]),
    )
    expected = class_histograms(
        columns, indices, packed_weights, np.zeros_like(indices), candidates[None], bins
    )[:, 0]
    assert np.array_equal(
        build_node_histogram(columns, indices, packed_weights, candidates, bins),
        expected,
    )
