"""Regularised logistic regression on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 1500
_POWER_ITERATIONS = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    offsets: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss with L1 and L2 penalties.

    ``offsets`` are added to the logits, so the penalties shrink towards the model that produced
    them. Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009), whose
    soft-thresholding step sets the weights eliminated by the lasso to exactly zero.
    """
    n_samples = len(labels)
    means = features.mean(axis=0, dtype=np.float64)
    design = np.ones((n_samples, len(means) + 1), np.float32)
    np.subtract(features, means, out=design[:, 1:], casting="unsafe")
    step_size = 1 / (1.1 * _largest_eigenvalue(design) / (4 * n_samples) + ridge)
    thresholds = np.append(0, np.full(len(means), step_size * lasso))

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_MAX_ITERATIONS):
        errors = sigmoid(design @ lookahead.astype(np.float32) + offsets) - labels
        updated = lookahead - step_size * (
            errors.astype(np.float32) @ design / n_samples + ridge * lookahead
        )
        new_weights = np.sign(updated) * np.maximum(np.abs(updated) - thresholds, 0)
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _largest_eigenvalue(design: np.ndarray) -> float:
    """Estimate the largest eigenvalue of ``design.T @ design`` by power iteration."""
    vector = np.random.default_rng(0).random(design.shape[1], np.float32) + 0.5
    for _ in range(_POWER_ITERATIONS):
        vector = (design @ (vector / np.linalg.norm(vector))) @ design
    return float(np.linalg.norm(vector))
