"""L2-regularised logistic regression, solved to convergence with Newton's method.

Newton steps are scale-invariant, so raw features need no scaling, and a large training set converges in about ten
passes. Each block of rows contributes its loss, gradient and Hessian.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from riskframe.columns import SCORE_COL, FEATURES_COL
from riskframe.learning.arrays import sigmoid
from riskframe.learning.blocks import Blocks
from riskframe.learning.sets import ROWS_PER_TASK, Fitter, TrainingSets
from riskframe.operators.joins import join_lookup
from riskframe.operators.tables import derive_columns

_ROWS_PER_CHUNK = 2048
_MAX_PASSES = 200
_TOLERANCE = 1e-13
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises total log loss plus ``||w||^2 / (2 * c)``. The intercept is not penalised."""

    c: float = 1.0
    task_rows: int = ROWS_PER_TASK
    sets_per_wave: int = 1024

    def fit(self, training_sets: TrainingSets) -> DataFrame:
        return Fitter(
            "intercept double, coefficients array<double>, objective double",
            partial(_fit_across_tasks, self.c, self.sets_per_wave),
            self.sets_per_wave,
            shares_cases=True,
            in_one_task=partial(_fit_in_one_task, self.c),
            task_rows=self.task_rows,
        ).fit(training_sets)

    def score(
        self, rows: DataFrame, models: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        scored_df = derive_columns(
            join_lookup(rows, models, keys, "left"),
            {SCORE_COL: sigmoid_sql(log_odds(FEATURES_COL))},
        )
        return scored_df.drop(FEATURES_COL, "intercept", "coefficients", "objective")

    def settings(self) -> dict:
        return {"learner": "logistic", "c": self.c}


def log_odds(values: str) -> str:
    """Return SQL for the log-odds of an array of values, using the row's ``intercept`` and ``coefficients``."""
    terms = (
        f"zip_with(coefficients, {values}, (coefficient, value) -> coefficient * value)"
    )
    return f"aggregate({terms}, intercept, (margin, term) -> margin + term)"


def sigmoid_sql(margin: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"1 / (1 + exp(-({margin})))"


def _compute_loss_terms(
    matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Return the Hessian, gradient and log loss of the rows, stacked in one array. The intercept is the first weight."""
    chunks = (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, len(labels), _ROWS_PER_CHUNK)
    )
    return sum(
        _compute_chunk_loss_terms(matrix[chunk], labels[chunk], weights)
        for chunk in chunks
    )


def _compute_chunk_loss_terms(
    matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    design = np.column_stack([np.ones(len(labels)), matrix])
    signs = 1 - 2.0 * labels
    error_logits = (
        np.zeros(len(labels)) if weights is None else signs * (design @ weights)
    )
    error_probs = sigmoid(error_logits)
    hessian = (design.T * (error_probs * (1 - error_probs))) @ design
    return np.vstack(
        [
            hessian,
            (signs * error_probs) @ design,
            np.full(len(hessian), np.logaddexp(0, error_logits).sum()),
        ]
    )


class _NewtonOptimizer:
    """Newton's method with a backtracking line search.

    Evaluate the loss terms at the ``trial`` weights and pass them to ``advance``. A step that does not decrease the
    objective sufficiently is halved.
    """

    def __init__(self, c: float):
        self.trial = None
        self.done = False
        self._c = c
        self._objective = np.inf
        self._expected_gain = 0.0
        self._passes = 0

    def advance(self, terms: np.ndarray) -> None:
        hessian = terms[:-2]
        gradient = terms[-2]
        loss = terms[-1, 0]
        trial_weights = np.zeros(len(gradient)) if self.trial is None else self.trial
        penalty = np.append(0, np.full(len(trial_weights) - 1, 1 / self._c))
        objective = loss + penalty @ trial_weights**2 / 2
        tolerance = _TOLERANCE * (1 + min(objective, self._objective))
        if (
            objective
            <= self._objective - _SUFFICIENT_DECREASE * self._expected_gain + tolerance
        ):
            gradient = gradient + penalty * trial_weights
            self._weights, self._objective = trial_weights, objective
            self._step = -_solve_newton_step(hessian + np.diag(penalty), gradient)
            self._expected_gain = -gradient @ self._step
        else:
            self._step, self._expected_gain = self._step / 2, self._expected_gain / 2
        self._passes += 1
        self.done = self._expected_gain <= tolerance
        if not self.done and self._passes >= _MAX_PASSES:
            raise ArithmeticError(
                f"a logistic model did not converge in {_MAX_PASSES} passes"
            )
        self.trial = self._weights + self._step

    def model(self) -> tuple:
        return (
            float(self._weights[0]),
            self._weights[1:].tolist(),
            float(self._objective),
        )


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system by least squares with diagonal scaling, to handle badly scaled or collinear features."""
    scale = 1 / np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
    return (
        scale * np.linalg.lstsq(hessian * scale * scale[:, None], gradient * scale)[0]
    )


def _fit_in_one_task(c: float, matrix: np.ndarray, labels: np.ndarray) -> tuple:
    optimizer = _NewtonOptimizer(c)
    while not optimizer.done:
        optimizer.advance(_compute_loss_terms(matrix, labels, optimizer.trial))
    return optimizer.model()


def _fit_across_tasks(
    c: float, together: int, blocks: Blocks
) -> Iterator[tuple[int, tuple]]:
    """Fit at most ``together`` sets per pass to limit the data collected. Converged sets are replaced immediately."""
    pending = ((set_id, _NewtonOptimizer(c)) for set_id in blocks.sizes)
    optimizers = dict(islice(pending, together))
    while trials := {
        set_id: optimizer.trial for set_id, optimizer in optimizers.items()
    }:
        for set_id, terms in blocks.total(
            trials, partial(_compute_block_loss_terms, trials)
        ).items():
            optimizers[set_id].advance(terms)
            if optimizers[set_id].done:
                yield set_id, optimizers.pop(set_id).model()
        optimizers.update(islice(pending, together - len(optimizers)))


def _compute_block_loss_terms(
    trials: dict, number: int, matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return _compute_loss_terms(matrix, labels, trials[number])
