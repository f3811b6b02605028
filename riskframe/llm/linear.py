"""Logistic regression on a bounded number of sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskframe.learning.arrays import sigmoid


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Entries with duplicate coordinates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def probabilities(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return sigmoid(bias + self.times(weights))


def fit_logistic(
    features: CooMatrix,
    labels: np.ndarray,
    l1: float = 0.0,
    l2: float = 0.0,
    floors: np.ndarray | float = -np.inf,
    steps: int = 1000,
) -> tuple[np.ndarray, float]:
    """Return the weights (bounded below by ``floors``) and bias that minimise total log loss plus L1 and L2 penalties.

    Uses accelerated proximal gradient descent. Features must be non-negative: each weight's step size comes from a
    curvature bound that relies on this, so there is no learning rate to tune.
    """
    row_sums = 1 + features.times(np.ones(features.shape[1]))
    weight_step_sizes = 1 / (features.transposed_times(row_sums) / 4 + l2 + 1e-12)
    bias_step_size = 4 / row_sums.sum()
    weights = lookahead_weights = np.maximum(np.zeros(features.shape[1]), floors)
    bias = lookahead_bias = 0.0
    for step in range(steps):
        errors = features.probabilities(lookahead_weights, lookahead_bias) - labels
        raw_weights = lookahead_weights - weight_step_sizes * (
            features.transposed_times(errors) + l2 * lookahead_weights
        )
        new_weights = np.maximum(
            np.sign(raw_weights)
            * np.maximum(np.abs(raw_weights) - weight_step_sizes * l1, 0),
            floors,
        )
        new_bias = lookahead_bias - bias_step_size * errors.sum()
        momentum = step / (step + 3)
        lookahead_weights = new_weights + momentum * (new_weights - weights)
        lookahead_bias = new_bias + momentum * (new_bias - bias)
        weights, bias = new_weights, new_bias
    return weights, float(bias)
