"""Optimisers for fitting small NumPy models to a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_LONGEST_GRADIENT = 1.0


def probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    precision: float,
    steps: int = 60,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior by Newton's method, clipping each step to norm 1."""
    weights = prior
    for _ in range(steps):
        probs = probability(features @ weights)
        gradient = features.T @ (probs - labels) + precision * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + precision * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.linalg.norm(step))
    return weights


def minimise_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` towards 0."""
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        grads = gradient_fn()
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        clip_scale = _LONGEST_GRADIENT / max(_LONGEST_GRADIENT, grad_norm)
        step_size = rate * min(1, 2 * (1 - (step - 1) / steps))
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for weight, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += (1 - _MEAN_DECAY) * (clip_scale * grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                np.square(clip_scale * grad) - second_moment
            )
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
