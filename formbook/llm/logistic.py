"""Logistic regression: a sparse multinomial solver, a small dense binary solver, and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import offsets_to_row_indices, row_sums


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin for every class, given one row of weights per class."""
        return np.column_stack(
            [
                row_sums(self.offsets, self.values * coefficients[self.columns])
                for coefficients in weights
            ]
        )

    def dense(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the active column indices of a row range, and those rows as a dense matrix over those columns."""
        offsets = self.offsets[start : stop + 1]
        active_columns, local_columns = np.unique(
            self.columns[offsets[0] : offsets[-1]], return_inverse=True
        )
        matrix = np.zeros((len(offsets) - 1, len(active_columns)))
        matrix[offsets_to_row_indices(offsets), local_columns] = self.values[
            offsets[0] : offsets[-1]
        ]
        return active_columns, matrix


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader (FTRL) optimizer with elastic-net penalties (McMahan et al. 2013).

    The state stacks two matrices of shape (classes, features): the sums of adjusted gradients and the sums of
    squared gradients. A weight is exactly 0 until the magnitude of its gradient sum exceeds ``l1``.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, grad_sq_sums = state
        thresholded = np.maximum(np.abs(grad_sums) - self.l1, 0)
        return (
            -np.sign(grad_sums)
            * thresholded
            / ((self.smoothing + np.sqrt(grad_sq_sums)) / self.rate + self.l2)
        )

    def learn(
        self, state: np.ndarray, features: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Train for one epoch and return the new state. Each mini-batch updates only its active features."""
        state = state.copy()
        for start in range(0, len(labels), self.batch_rows):
            active_columns, batch = features.dense(start, start + self.batch_rows)
            grad_sums, grad_sq_sums = active_state = state[:, :, active_columns]
            weights = self.weights(active_state)
            errors = softmax(batch @ weights.T)
            errors[np.arange(len(batch)), labels[start : start + self.batch_rows]] -= 1
            gradient = errors.T @ batch
            new_grad_sq_sums = grad_sq_sums + gradient**2
            proximal_term = (
                (np.sqrt(new_grad_sq_sums) - np.sqrt(grad_sq_sums))
                / self.rate
                * weights
            )
            state[:, :, active_columns] = (
                grad_sums + gradient - proximal_term,
                new_grad_sq_sums,
            )
        return state


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert each row of margins to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def fit_temperature(
    margins: np.ndarray, labels: np.ndarray, bounds: Sequence[float] = (0.01, 100.0)
) -> float:
    """Return the temperature that minimizes log loss on the holdout rows, or 1 if there are none.

    Targets use Laplace smoothing so that an error-free holdout set does not imply certainty. The
    loss is convex in the inverse temperature, so the minimum is found by bisection on its derivative.
    """
    num_rows, num_classes = margins.shape
    if not num_rows or num_classes == 1:
        return 1.0
    smoothing = 1 / (num_rows + 2)
    targets = np.where(
        np.eye(num_classes, dtype=bool)[labels],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
    low, high = bounds
    for _ in range(40):
        middle = (low * high) ** 0.5
        overconfident = ((softmax(margins / middle) - targets) * margins).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return float(low)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_binary(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Fit the weights of a few dense features using damped Newton steps, with a per-feature L2 penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + l2_penalties * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
