"""A small convolutional classifier for fixed-length byte windows (based on Kim 2014).

The network consists of a byte embedding, convolutions with several kernel widths, max-over-time
pooling, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 256
# Windows per batch, chosen so that the feature maps fit in the CPU cache.
_BATCH_WINDOWS = 64


class ByteNetwork:
    """Byte-level CNN. Input is an integer matrix with one window per row, padded with `PADDING`."""

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int] = (2, 3, 5),
        num_filters: int = 16,
        embedding_dim: int = 8,
        seed: int = 0,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self.reach = max(widths)
        self.embedding = self._drawn(PADDING + 1, embedding_dim, spread=0.3)
        self.kernels = [
            self._drawn(w * embedding_dim, num_filters, (w * embedding_dim) ** -0.5)
            for w in widths
        ]
        self.kernel_bias = np.zeros(len(widths) * num_filters, np.float32)
        self.output = self._drawn(len(widths) * num_filters, num_classes, spread=0.1)
        self.output_bias = np.zeros(num_classes, np.float32)

    def _drawn(self, num_rows: int, num_cols: int, spread: float) -> np.ndarray:
        return self._random.normal(0, spread, (num_rows, num_cols)).astype(np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as `gradients`."""
        return [
            self.embedding,
            *self.kernels,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the input patches for the widest kernel, shaped (position, window, width)."""
        return sliding_window_view(windows.T, self.reach, axis=0)

    def _responses(self, patches: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the feature map for each kernel width, shaped (position, window, filter)."""
        num_positions, batch_size, _ = patches.shape
        embedded = self.embedding.take(patches, axis=0).reshape(
            num_positions * batch_size, -1
        )
        for kernel in self.kernels:
            yield (embedded[:, : len(kernel)] @ kernel).reshape(
                num_positions, batch_size, -1
            )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.kernel_bias, 0)
        logits = features.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, one row per window."""
        pooled = np.empty((len(windows), len(self.kernel_bias)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            feature_maps = self._responses(self._patches(windows[batch]))
            pooled[batch] = np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to `weights`."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        feature_maps = list(self._responses(patches))
        features, d_logits = self._classify(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        )
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (features > 0)

        d_embedding = np.zeros(self.embedding.shape)
        d_kernels = []
        d_pooled_splits = np.hsplit(d_pooled, len(self.kernels))
        for kernel, fmap, d_max in zip(
            self.kernels, feature_maps, d_pooled_splits, strict=True
        ):
            # Max pooling backpropagates only to the patch at each filter's argmax.
            width = len(kernel) // self.embedding.shape[1]
            max_patches = patches[fmap.argmax(axis=0), rows[:, None], :width]
            embedded = self.embedding[max_patches].reshape(*d_max.shape, -1)
            d_kernels.append(np.einsum("wfk,wf->kf", embedded, d_max))
            d_embedded = (d_max[:, :, None] * kernel.T).reshape(max_patches.size, -1)
            for acc, grad in zip(d_embedding.T, d_embedded.T, strict=True):
                acc += np.bincount(max_patches.ravel(), grad, PADDING + 1)
        return [
            d_embedding,
            *d_kernels,
            d_pooled.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, lr: float = 0.02
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        weights = self.weights
        moments = [
            (np.zeros(weight.shape), np.zeros(weight.shape)) for weight in weights
        ]
        for step in range(1, steps + 1):
            batch = self._random.integers(len(windows), size=_BATCH_WINDOWS)
            gradients = self.gradients(windows[batch], labels[batch])
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, grad, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
