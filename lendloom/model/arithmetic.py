"""NumPy forward pass, backpropagation and optimizer steps that run inside a Spark task.

All network parameters are stored in one flat vector, so Spark can broadcast, average and save a
network without knowing its layers. ``NetworkShape.unpack`` provides named views into the vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendloom.model.recipe import TrainingConfig

# Batch normalization and Adam constants.
BATCH_NORM_MOMENTUM = 0.99
BATCH_NORM_EPSILON = 1e-3
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-7

# Number of layers with L2 regularization, counted from the input.
N_REGULARIZED_LAYERS = 2

# Rows per prediction batch; small enough for intermediate matrices to stay in the CPU cache.
PREDICT_BATCH_SIZE = 200


def _sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


# (activation, derivative) pairs. Each derivative takes the activation's output.
ACTIVATIONS = {
    "sigmoid": (_sigmoid, lambda a: a * (1.0 - a)),
    "relu": (lambda z: np.maximum(z, 0.0), lambda a: a > 0.0),
    "tanh": (np.tanh, lambda a: 1.0 - a * a),
}


class Layer(NamedTuple):
    """Dense and batch normalization parameters. The output layer skips batch normalization."""

    kernel: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray
    beta: np.ndarray
    moving_mean: np.ndarray
    moving_variance: np.ndarray


class InputBatch(NamedTuple):
    """Scaled numeric features, category codes and boolean labels, with one row per example."""

    numbers: np.ndarray
    codes: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> InputBatch:
        return InputBatch(*(array[indices] for array in self))


class Weights(NamedTuple):
    embeddings: list[np.ndarray]
    layers: list[Layer]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: numeric inputs, (categories, width) per embedding, units per layer."""

    n_numbers: int
    embeddings: tuple[tuple[int, int], ...]
    units: tuple[int, ...]

    @property
    def n_inputs(self) -> int:
        return self.n_numbers + sum(width for _, width in self.embeddings)

    @property
    def size(self) -> int:
        return sum(n_rows * n_cols for n_rows, n_cols in self._matrices())

    def within(self, recipe: TrainingConfig) -> NetworkShape:
        """Return this shape, or raise if parameters plus a one-hot batch exceed ``max_values``."""
        n_values = self.size + recipe.batch_size * sum(
            vocab_size for vocab_size, _ in self.embeddings
        )
        if n_values > recipe.max_values:
            raise ValueError(
                f"a task would hold {n_values} values, which exceeds max_values; raise that, lower "
                "max_embedding_width or leave out columns with very many labels"
            )
        return self

    def _matrices(self) -> list[tuple[int, int]]:
        fan_ins = (self.n_inputs, *self.units)
        n_vectors = len(Layer._fields) - 1
        return [
            *self.embeddings,
            *((n + n_vectors, units) for n, units in zip(fan_ins, self.units)),
        ]

    def unpack(self, values: np.ndarray) -> Weights:
        """Return writable views into the flat parameter vector."""
        matrices, start = [], 0
        for n_rows, n_cols in self._matrices():
            matrices.append(
                values[start : start + n_rows * n_cols].reshape(n_rows, n_cols)
            )
            start += n_rows * n_cols
        n_vectors = len(Layer._fields) - 1
        layers = [
            Layer(m[:-n_vectors], *m[-n_vectors:])
            for m in matrices[len(self.embeddings) :]
        ]
        return Weights(matrices[: len(self.embeddings)], layers)

    def initial_values(self, seed: int) -> np.ndarray:
        """Initialize Glorot-uniform kernels, truncated-normal embeddings and identity batch norm."""
        rng = np.random.default_rng(seed)
        values = np.zeros(self.size)
        weights = self.unpack(values)
        for table in weights.embeddings:
            samples = rng.standard_normal(table.shape)
            while (out_of_range := np.abs(samples) > 2.0).any():
                samples[out_of_range] = rng.standard_normal(out_of_range.sum())
            table[:] = samples / np.sqrt(table.shape[1])
        for layer in weights.layers:
            limit = np.sqrt(6.0 / sum(layer.kernel.shape))
            layer.kernel[:] = rng.uniform(-limit, limit, layer.kernel.shape)
            layer.gamma[:] = layer.moving_variance[:] = 1.0
        return values


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix without copying."""
    width = len(list_array[0]) if len(list_array) else 0
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _one_hot_encode_inputs(
    weights: Weights, numeric: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return numeric features followed by one-hot categories. Code -1 encodes as all zeros."""
    offsets = np.cumsum([numeric.shape[1], *map(len, weights.embeddings)])
    x = np.zeros((len(numeric), offsets[-1]), weights.layers[0].kernel.dtype)
    # Clip infinities to the finite range so they cannot cancel to NaN.
    np.clip(
        numeric, np.finfo(x.dtype).min, np.finfo(x.dtype).max, out=x[:, : offsets[0]]
    )
    rows, features = np.nonzero(codes >= 0)
    x[rows, offsets[features] + codes[rows, features]] = 1.0
    return x


def _saturating_matmul(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Compute ``x @ kernel``, saturating only where the result or its square would overflow."""
    limit = np.sqrt(np.finfo(x.dtype).max) / 1024
    with np.errstate(over="ignore", invalid="ignore"):
        product = x @ kernel
        if np.abs(product).max() < limit:
            return product
        scale = np.maximum(np.abs(x).max(axis=1, keepdims=True) / limit, 1)
        return np.clip(x / scale @ kernel * scale, -limit, limit)


def _split_trailing_blocks(
    matrix: np.ndarray, block_sizes: list[int]
) -> list[np.ndarray]:
    """Split a matrix by row into a leading remainder and trailing blocks of the given sizes."""
    offsets = [0, *accumulate(block_sizes, initial=len(matrix) - sum(block_sizes))]
    return [matrix[start:end] for start, end in pairwise(offsets)]


def _effective_kernels(weights: Weights) -> list[np.ndarray]:
    """Return all kernels, with embeddings multiplied into the first so it takes one-hot inputs.

    This costs one small matrix product per feature instead of one lookup per feature and row.
    """
    first, *others = (layer.kernel for layer in weights.layers)
    numeric, *blocks = _split_trailing_blocks(
        first, [table.shape[1] for table in weights.embeddings]
    )
    return [
        np.concatenate([numeric, *map(np.dot, weights.embeddings, blocks)]),
        *others,
    ]


def predict(
    weights: Weights, activation: str, numeric: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Predict probabilities using the batch norm moving statistics, with dropout disabled."""
    activation_fn, _ = ACTIVATIONS[activation]
    *hidden, output = weights.layers
    kernels = _effective_kernels(weights)
    scores = np.empty(len(numeric))
    for start in range(0, len(numeric), PREDICT_BATCH_SIZE):
        batch_slice = slice(start, start + PREDICT_BATCH_SIZE)
        x = _one_hot_encode_inputs(weights, numeric[batch_slice], codes[batch_slice])
        for layer, kernel in zip(hidden, kernels):
            x = (
                activation_fn(_saturating_matmul(x, kernel) + layer.bias)
                - layer.moving_mean
            )
            x *= layer.gamma / np.sqrt(layer.moving_variance + BATCH_NORM_EPSILON)
            x += layer.beta
        scores[batch_slice] = _sigmoid(x @ kernels[-1] + output.bias)[:, 0]
    return scores


def sum_squared_weights(weights: Weights) -> float:
    """Return the L2 penalty of the regularized kernels before scaling by ``TrainingConfig.l2``."""
    return float(
        sum(
            np.square(layer.kernel).sum()
            for layer in weights.layers[:N_REGULARIZED_LAYERS]
        )
    )


class _ForwardCache(NamedTuple):
    """Intermediate values from a hidden layer's forward pass, cached for backpropagation."""

    inputs: np.ndarray
    activated: np.ndarray
    normalized: np.ndarray
    inverse_deviation: np.ndarray
    dropout_mask: np.ndarray | float


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _batch_normalize(
    layer: Layer, activations: np.ndarray, update_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize with the batch statistics and update the moving averages at ``update_rate``."""
    mean = _column_sums(activations) / len(activations)
    centered = activations - mean
    variance = _column_sums(np.square(centered)) / len(activations)
    layer.moving_mean[:] += update_rate * (mean - layer.moving_mean)
    layer.moving_variance[:] += update_rate * (variance - layer.moving_variance)
    inv_std = 1.0 / np.sqrt(variance + BATCH_NORM_EPSILON)
    return centered * inv_std, inv_std


def backpropagate(
    weights: Weights,
    gradient: Weights,
    recipe: TrainingConfig,
    batch: InputBatch,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fill ``gradient`` for one batch, update the moving statistics and return the scores."""
    activation_fn, derivative_fn = ACTIVATIONS[recipe.activation]
    *hidden, output = weights.layers
    x = _one_hot_encode_inputs(weights, batch.numbers, batch.codes)
    kernels = _effective_kernels(weights)
    caches = []
    # All shards step in parallel, so decay the moving statistics by their combined row count.
    update_rate = 1.0 - BATCH_NORM_MOMENTUM ** (
        recipe.shards * len(x) / recipe.batch_size
    )
    for layer, kernel, rate in zip(hidden, kernels, recipe.dropout):
        a = activation_fn(_saturating_matmul(x, kernel) + layer.bias)
        mask = (
            (rng.random(a.shape, a.dtype) >= rate) / a.dtype.type(1 - rate)
            if rate
            else 1.0
        )
        caches.append(
            _ForwardCache(x, a, *_batch_normalize(layer, a, update_rate), mask)
        )
        x = (layer.gamma * caches[-1].normalized + layer.beta) * mask
    scores = _sigmoid(x @ kernels[-1] + output.bias)

    # Backward pass: delta is the loss gradient w.r.t. a layer's pre-activations; x is its input.
    delta = (scores - batch.labels[:, None]) / len(scores)
    for index, cache in reversed(list(enumerate(caches))):
        grad, next_grad = gradient.layers[index : index + 2]
        next_grad.kernel[:], next_grad.bias[:] = x.T @ delta, _column_sums(delta)
        delta = np.dot(delta, kernels[index + 1].T) * cache.dropout_mask
        grad.beta[:], grad.gamma[:] = _column_sums(delta), _column_sums(
            delta * cache.normalized
        )
        delta -= grad.beta / len(delta) + cache.normalized * (grad.gamma / len(delta))
        delta *= (
            hidden[index].gamma
            * cache.inverse_deviation
            * derivative_fn(cache.activated)
        )
        x = cache.inputs
    gradient.layers[0].bias[:] = _column_sums(delta)
    _split_input_gradient(weights, gradient, x.T @ delta)
    for layer, grad in zip(weights.layers[:N_REGULARIZED_LAYERS], gradient.layers):
        grad.kernel[:] += 2.0 * recipe.l2 * layer.kernel
    return scores[:, 0]


def _split_input_gradient(
    weights: Weights, gradient: Weights, effective_grad: np.ndarray
) -> None:
    """Backpropagate the first effective kernel's gradient to the embeddings and the kernel."""
    widths = [table.shape[1] for table in weights.embeddings]
    numeric_grad, *block_grads = _split_trailing_blocks(
        effective_grad, [len(table) for table in weights.embeddings]
    )
    _, *blocks = _split_trailing_blocks(weights.layers[0].kernel, widths)
    out_numeric, *out_blocks = _split_trailing_blocks(gradient.layers[0].kernel, widths)
    out_numeric[:] = numeric_grad
    for index, block_grad in enumerate(block_grads):
        np.dot(weights.embeddings[index].T, block_grad, out=out_blocks[index])
        np.dot(block_grad, blocks[index].T, out=gradient.embeddings[index])


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply one Adam update in place. The rows of ``state`` are the parameters and both moments."""
    values, first_moment, second_moment = state
    beta1, beta2 = ADAM_BETAS
    first_moment += (1.0 - beta1) * (gradient - first_moment)
    second_moment += (1.0 - beta2) * (gradient * gradient - second_moment)
    step_size = learning_rate * (1.0 - beta2**step) ** 0.5 / (1.0 - beta1**step)
    values -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
