"""Logistic regression by FTRL-proximal (McMahan et al., 2013) on sparse examples that fit in one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: float) -> float:
    """Convert log-odds to a probability."""
    return (1 + math.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with the per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight is exactly 0 until the magnitude of its accumulated gradient exceeds ``l1``, which keeps models sparse.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 5
    seed: int = 0

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Fit one weight per feature, using ``offset`` as a fixed intercept in log-odds.

        Each example is an array of distinct feature indices. ``feature_values`` holds the input value of each feature.
        """
        state = np.zeros((len(feature_values), 2))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                active_features = examples[index]
                active_state = state.take(active_features, axis=0)
                inputs = feature_values.take(active_features)
                weights = self._weights(active_state)
                gradients = (
                    sigmoid(offset + weights @ inputs) - labels[index]
                ) * inputs
                norms = np.sqrt(np.square(active_state[:, 1]) + np.square(gradients))
                active_state[:, 0] += (
                    gradients - (norms - active_state[:, 1]) / self.alpha * weights
                )
                active_state[:, 1] = norms
                state[active_features] = active_state
        return self._weights(state)

    def _weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from ``state``, which holds each feature's adjusted gradient sum and gradient norm."""
        sums, norms = state.T
        return (sums.clip(-self.l1, self.l1) - sums) / (
            (self.beta + norms) / self.alpha + self.l2
        )
