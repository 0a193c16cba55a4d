"""The Adam optimizer (Kingma and Ba, 2015) for a single weight array."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class AdamOptimizer:
    """Updates ``weights`` in place. ``floor`` is Adam's epsilon: much smaller gradients give proportional updates."""

    def __init__(self, weights: np.ndarray, floor: float):
        self.weights = weights
        self.floor = floor
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def descend(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one gradient descent step with learning rate ``rate``."""
        self.steps += 1
        # The 1e-20 terms keep the moving averages of unused weights from decaying into slow subnormal floats.
        self.mean += (1 - _MEAN_DECAY) * (gradient + 1e-20 - self.mean)
        self.square += (1 - _SQUARE_DECAY) * (gradient * gradient + 1e-20 - self.square)
        denominator = (
            np.sqrt(self.square / (1 - _SQUARE_DECAY**self.steps)) + self.floor
        )
        self.weights -= rate / (1 - _MEAN_DECAY**self.steps) * self.mean / denominator
