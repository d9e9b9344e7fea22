"""Fit a cumulative-link model (McCullagh, 1980) to a bounded sample of sparse rows.

``P(grade > k) = sigmoid(x . weights - thresholds[k])``: all grades share the weights, and the
thresholds are increasing by construction, since their spacings are parameterized in log space.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.05
_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    columns: int


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood of zero-based ordinal ``labels``.

    ``sample_weight`` holds one weight per row. The lasso penalty is smoothed at zero to make it differentiable.
    """
    num_thresholds = int(labels.max(initial=0))
    if not num_thresholds:
        return np.zeros(features.columns), np.empty(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_thresholds:], np.cumsum(
            [params[0], *np.exp(params[1:num_thresholds])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(
            features.row, features.value * weights[features.column], len(labels)
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[labels] - scores
        upper = bounds[labels + 1] - scores
        log_likelihood = (
            np.log(-np.expm1(lower - upper))
            - np.logaddexp(0, lower)
            - np.logaddexp(0, -upper)
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = sample_weight * (sigmoid(lower) + gap_term)
        grad_upper = -sample_weight * (sigmoid(-upper) + gap_term)

        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_spacings = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.exp(params[1:num_thresholds])]
        )
        grad_weights = -np.bincount(
            features.column,
            features.value * (grad_lower + grad_upper)[features.row],
            len(weights),
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        loss = (
            -sample_weight @ log_likelihood
            + lasso * (smooth_abs - _SMOOTHING).sum()
            + ridge / 2 * weights @ weights
        )
        return loss, np.concatenate(
            [
                grad_spacings,
                grad_weights + lasso * weights / smooth_abs + ridge * weights,
            ]
        )

    sum_squares = np.bincount(
        features.column,
        sample_weight[features.row] * features.value**2,
        features.columns,
    )
    curvature = np.sqrt(
        1 + np.concatenate([np.full(num_thresholds, sample_weight.sum()), sum_squares])
    )
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return unpack_params(_minimize(loss_and_gradient, 1 / curvature))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], scales: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from the origin with backtracking line search; ``scales`` estimates the inverse Hessian diagonal."""
    params = np.zeros(len(scales))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history, scales)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        grad_delta = trial[1] - gradient
        loss_decrease = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if loss_decrease <= _TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    vector = vector * scales
    if history:
        step, grad_delta = history[-1]
        vector *= step @ grad_delta / (grad_delta @ (scales * grad_delta))
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
