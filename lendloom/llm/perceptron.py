"""A small two-layer network, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Perceptron(NamedTuple):
    """A layer of rectified linear units, then one logit per class."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Perceptron:
        """The gradient of the mean cross-entropy."""
        hidden = self.hidden(inputs)
        error = (
            softmax(hidden @ self.output_weights + self.output_bias) - targets
        ) / len(inputs)
        back = (error @ self.output_weights.T) * (hidden > 0)
        return Perceptron(
            inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)
        )


def fit_perceptron(
    inputs: np.ndarray,
    targets: np.ndarray,
    n_hidden: int,
    steps: int,
    penalty: float = 0.0,
    batch_size: int = 256,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> Perceptron:
    """Adam on the cross-entropy to ``targets``, a distribution per row, plus L2 ``penalty``."""
    chance = np.random.default_rng(seed)
    inputs = inputs.astype(np.float32)
    targets = targets.astype(np.float32)
    layers = []
    for n_in, n_out in ((inputs.shape[1], n_hidden), (n_hidden, targets.shape[1])):
        weights = (
            chance.standard_normal((n_in, n_out), np.float32) * max(n_in, 1) ** -0.5
        )
        layers += [weights, np.zeros(n_out, np.float32)]
    network = Perceptron(*layers)
    means, squares = ([np.zeros_like(values) for values in network] for _ in range(2))
    for step in range(1, steps + 1):
        batch = chance.integers(len(inputs), size=batch_size)
        rate = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(inputs[batch], targets[batch])
        for values, gradient, mean, square in zip(network, gradients, means, squares):
            if values.ndim == 2:
                gradient += penalty * values
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            values -= rate * mean / (np.sqrt(square) + 1e-8)
    return network
