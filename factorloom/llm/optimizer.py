"""Gradient-based optimizer for training the package's small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ):
        self._parameters = parameters
        self._momentum = beta1
        self._memory = beta2
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one update. The learning rate ``rate`` roughly bounds the change in each parameter."""
        self._steps += 1
        rate *= (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        for parameter, gradient, exp_avg, exp_avg_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            exp_avg += (1 - self._momentum) * (gradient - exp_avg)
            exp_avg_sq += (1 - self._memory) * (gradient**2 - exp_avg_sq)
            parameter -= rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
