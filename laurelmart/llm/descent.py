"""Adam optimiser for the linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Return the weights after ``steps`` iterations of Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` towards zero.
    """
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.2 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.8**step
        weights -= (
            rate
            * (1 - (step - 1) / steps)
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
