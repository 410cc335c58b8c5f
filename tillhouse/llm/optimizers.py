"""Optimizer for training the small classifiers on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Each step updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, mean, mean_square, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            parameter -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
