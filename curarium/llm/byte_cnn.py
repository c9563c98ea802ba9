"""A small byte-level convolutional neural network (CNN), implemented in NumPy.

The model embeds each byte, convolves the window with filters of several widths, applies max-over-time
pooling, and outputs class probabilities through a softmax layer (Kim, 2014, applied to bytes).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so it is safe for right-padding short windows.
PADDING = 0xFF
# Sized so that the activations of one chunk fit in the CPU cache.
_WINDOWS_PER_CHUNK = 16


@dataclass(frozen=True)
class ByteNetwork:
    """Model weights. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def reach(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the convolution outputs, both indexed by position and window."""
        padded = np.full(
            (windows.shape[1] + self.reach - 1, len(windows)), PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        patches = sliding_window_view(padded, self.reach, axis=0)
        embedded = self.embedding.take(patches, axis=0, mode="wrap").reshape(
            -1, len(self.filters)
        )
        return patches, (embedded @ self.filters).reshape(
            len(patches), len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a byte matrix."""
        pooled = np.empty((len(windows), self.filters.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            self._responses(windows[chunk])[1].max(axis=0, out=pooled[chunk])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        patches, activations = self._responses(windows)
        features, logits_grad = self._classify(activations.max(axis=0))
        logits_grad[np.arange(len(labels)), labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = (logits_grad @ self.output.T) * (features > 0)
        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        embedded = self.embedding[max_patches].reshape(*pooled_grad.shape, -1)
        byte_grads = (pooled_grad[:, :, None] * self.filters.T).reshape(
            max_patches.size, -1
        )
        embedding_grad = np.stack(
            [
                np.bincount(max_patches.ravel(), column, len(self.embedding))
                for column in byte_grads.T
            ],
            axis=1,
        )
        filters_grad = np.einsum("wfi,wf->if", embedded, pooled_grad)
        return ByteNetwork(
            embedding_grad,
            filters_grad,
            pooled_grad.sum(axis=0),
            features.T @ logits_grad,
            logits_grad.sum(axis=0),
        )


def train_network(
    sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
    class_count: int,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    embedding_dim: int = 8,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam and linear learning rate decay. ``sample_batch`` returns ``(windows, labels)`` for each step."""
    rng = np.random.default_rng(seed)
    fan_in = np.repeat(widths, filters_per_width) * embedding_dim
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = [
        rng.normal(0, 0.5, (256, embedding_dim)),
        rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.05, (len(fan_in), class_count)),
        np.zeros(class_count),
    ]
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1):
        gradients = network.gradients(*sample_batch(rng))
        gradients.filters[~filter_mask] = 0
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in vars(gradients).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            vars(network)[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return network
