"""Gradient steps for the small networks of this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates arrays in place; the rate falls to zero over ``steps``."""

    def __init__(self, parts: Sequence[np.ndarray], rate: float, steps: int):
        self.parts, self.rate, self.steps, self.step = parts, rate, steps, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        self.step += 1
        speed = self.rate * (1 - self.step / (self.steps + 1))
        for part, gradient, (mean, square) in zip(self.parts, gradients, self.moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            part -= speed * (mean / (1 - 0.9 ** self.step)) / (np.sqrt(square / (1 - 0.99 ** self.step)) + 1e-6)


def balanced(labels: np.ndarray) -> np.ndarray:
    """Weights that give both labels (0 and 1) the same total."""
    share = labels.mean() if len(labels) else 0.5
    return np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
