"""Numerical helpers for fitting small models on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    grad_func: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise an objective using Adam (Kingma and Ba, 2015) with linear learning rate decay.

    Parameters are clipped to the lower bound ``lower`` after each step.
    """
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = grad_func(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.02 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * update, lower)
    return params
