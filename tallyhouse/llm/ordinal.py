"""Cumulative-link ordinal regression on a sparse matrix.

Uses McCullagh's (1980) proportional odds model: ``P(grade > k) = sigmoid(x @ w - threshold[k])``. All grades share
the same weights, and the thresholds are increasing. With two grades, this reduces to logistic regression.
"""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` weights and the thresholds by maximum likelihood, with an L2 ``penalty`` on the weights.

    The matrix is in coordinate (COO) format. ``labels`` holds each row's grade, encoded as consecutive integers from 0.
    """

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterized as positive increments to keep them ordered.
        return params[:num_features], np.concatenate(
            [
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :]),
            ]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        bounds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = np.bincount(rows, values * weights[columns], len(labels))
        upper = bounds[labels + 1] - scores
        lower = bounds[labels] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
        gap = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper).sum()
            + np.logaddexp(0, lower).sum()
            - np.log(gap).sum()
        )
        grad_upper = -sigmoid(-upper) - (1 / gap - 1)
        grad_lower = sigmoid(lower) + (1 / gap - 1)
        grad_bounds = np.bincount(labels + 1, grad_upper, len(bounds)) + np.bincount(
            labels, grad_lower, len(bounds)
        )
        grad_increments = np.cumsum(grad_bounds[-2:0:-1])[::-1]
        grad_increments[1:] *= increments[1:]
        grad_weights = penalty * weights - np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], num_features
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            [grad_weights, grad_increments]
        )

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(num_features), logits[:1], np.log(np.diff(logits))]
    )
    weights, increments = unpack_params(
        _minimize_lbfgs(loss_and_gradient, initial_params)
        if len(logits)
        else initial_params
    )
    return weights, np.cumsum(increments)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search (Nocedal and Wright, "Numerical optimization", algorithm 7.4)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(300):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction = (
                direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
            )
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )

        step = direction * min(1, 5 / max(np.abs(direction).max(), 1e-12))
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12:
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= 1e-7 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
