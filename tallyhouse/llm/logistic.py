"""Logistic regression for a few features and a bounded number of labelled rows."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior, or ``prior_mean`` if there are no rows.

    Uses Newton's method with step halving, because full steps overshoot on separable data.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + l2_penalty * np.sum((weights - prior_mean) ** 2) / 2

    weights = prior_mean.astype(float)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior_mean)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior_mean)), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
