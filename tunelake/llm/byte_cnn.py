"""A small CNN classifier for byte windows: embedding, filters of several widths, max pooling, softmax."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
# This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF
FILTER_WIDTHS = (2, 3, 4, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_PATCH_BYTES = max(FILTER_WIDTHS)
# Small enough for the feature maps of one pass to fit in the CPU cache.
_WINDOWS_PER_PASS = 64


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    """Build a mask for the shared filter matrix that zeroes each filter's weights beyond its width."""
    byte_positions = np.arange(_PATCH_BYTES).repeat(_EMBEDDING_SIZE)
    return byte_positions[:, None] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with about 20 KB of weights. Input is a `uint8` matrix of shape (windows, `WINDOW_BYTES`)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        """Create a network with randomly initialized weights."""
        mask = _build_filter_mask()
        weights = (
            rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.05, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All parameters, in the same order as the result of `gradients`."""
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and their feature maps, both indexed by (position, window, ...)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean cross-entropy. Max pooling backpropagates only to the argmax position."""
        patches, feature_maps = self._convolve(windows)
        window_idx = np.arange(len(windows))[:, None]
        max_pos = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[window_idx[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = (
            np.einsum("wf,wfp->pf", grad_hidden, patches[max_pos, window_idx])
            * _build_filter_mask()
        )

        argmax_bytes = sliding_window_view(windows, _PATCH_BYTES, axis=1)[
            window_idx, max_pos
        ].ravel()
        grad_bytes = (grad_hidden[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [np.bincount(argmax_bytes, column, 256) for column in grad_bytes.T]
        )
        return (
            grad_embedding,
            grad_filters,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.02,
    ) -> None:
        """Train in place with Adam on batches of (windows, labels), decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(
                self.weights,
                self.gradients(*next_batch()),
                first_moments,
                second_moments,
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
