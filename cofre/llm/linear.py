"""Logistic regression on a few dense and many sparse features, for a bounded set of rows."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_NEWTON_STEPS = 25
_GRADIENT_STEPS = 25
_TOLERANCE = 1e-2


@dataclass(frozen=True)
class Features:
    """Feature matrix with ``width`` sparse columns in COO format, followed by dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Features":
        """Return a copy with ``values`` appended as a dense column."""
        return replace(self, dense=np.column_stack([self.dense, values]))

    def only(self, column_mask: np.ndarray) -> "Features":
        """Return a copy with sparse columns zeroed out where ``column_mask`` is false."""
        mask = column_mask[self.columns]
        return replace(
            self,
            rows=self.rows[mask],
            columns=self.columns[mask],
            values=self.values[mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        sparse = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse + self.dense @ weights[self.width :]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums ``X.T @ row_weights``."""
        sparse = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )
        return np.concatenate([sparse, row_weights @ self.dense])


def predict(features: Features, weights: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return (1 + np.tanh(features.times(weights) / 2)) / 2


def fit(
    features: Features, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise L2-regularised log loss on the ``train_mask`` rows using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * weights @ weights
        )

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        return (
            features.column_sums(variances * features.times(direction))
            + penalty * direction
        )

    weights = np.zeros(features.width + features.dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = predict(features, weights)
        variances = train_mask * probabilities * (1 - probabilities)
        gradient = (
            features.column_sums(train_mask * (probabilities - labels))
            + penalty * weights
        )
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step = _solve_conjugate_gradient(hessian_vector_product, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system by the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < _TOLERANCE * (rhs @ rhs):
            break
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
