"""Logistic regression on a training set that fits in memory."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-7


def fit_logistic(
    examples: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
    sample_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression weights, treating every row of ``examples`` as positive.

    Negate a row to make it a negative example. ``sample_weights`` scales each row's loss, and
    ``ridge`` is the strength of the L2 regularization towards ``prior``, which defaults to zero.
    Uses Newton's method with step halving.
    """
    prior = np.zeros(examples.shape[1]) if prior is None else prior
    sample_weights = (
        np.ones(len(examples)) if sample_weights is None else sample_weights
    )

    def compute_loss(weights: np.ndarray) -> float:
        penalty = ridge / 2 * np.sum((weights - prior) ** 2)
        return sample_weights @ np.logaddexp(0, -(examples @ weights)) + penalty

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        residuals = np.exp(-np.logaddexp(0, examples @ weights))
        gradient = ridge * (weights - prior) - (sample_weights * residuals) @ examples
        hessian = (
            examples.T * (sample_weights * residuals * (1 - residuals))
        ) @ examples
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _TOLERANCE
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
