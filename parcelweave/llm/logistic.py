"""Logistic regression for small in-memory datasets, such as corpus summary statistics."""

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the intercept and weights with an L2 ``penalty``, using ``counts`` as sample weights."""
    design = with_intercept(features)
    weights, ridge = (
        np.zeros(design.shape[1]),
        np.diag([1e-3, *np.ones(features.shape[1])]) * penalty,
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        losses = np.logaddexp(0, log_odds) - labels * log_odds
        return counts @ losses + weights @ ridge @ weights / 2

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(
            hessian, counts * (labels - probs) @ design - ridge @ weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return weights
