"""A small convolutional text classifier in NumPy, based on Kim (2014).

The model embeds tokens, applies convolution filters of several widths, max-pools each filter over
the example and feeds the result to a softmax layer. Examples are split into fixed-length windows
so that texts of any length can share the same matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regiocast.llm.arrays import sizes_to_offsets, concat_ranges

PADDING = 0

_POSITIONS_PER_BATCH = 1 << 12


class TokenWindows(NamedTuple):
    """Token windows, one per row. Example ``i`` spans ``tokens[offsets[i]:offsets[i + 1]]``."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, tokens: np.ndarray, offsets: np.ndarray, length: int, overlap: int
    ) -> TokenWindows:
        """Split each text into one or more padded windows with a stride of ``length``."""
        counts = np.maximum(-(-np.diff(offsets) // length), 1)
        starts = offsets[:-1].repeat(counts) + length * concat_ranges(
            np.zeros_like(counts), counts
        )
        width = length + overlap
        rows = sliding_window_view(np.pad(tokens, (0, width)), width)[starts]
        rows[np.arange(width) >= (offsets[1:].repeat(counts) - starts)[:, None]] = (
            PADDING
        )
        return cls(rows, sizes_to_offsets(counts))

    @classmethod
    def apart(cls, tokens: np.ndarray) -> TokenWindows:
        """Treat each row of ``tokens`` as a separate example."""
        return cls(tokens, np.arange(len(tokens) + 1))

    def take(self, indices: np.ndarray) -> TokenWindows:
        counts = self.offsets[indices + 1] - self.offsets[indices]
        return TokenWindows(
            self.tokens[concat_ranges(self.offsets[indices], counts)],
            sizes_to_offsets(counts),
        )


@dataclass
class ConvNet:
    """Model weights. All filters share one ``kernel``; ``reach`` masks each to its own width."""

    embedding: np.ndarray
    kernel: np.ndarray
    reach: np.ndarray
    bias: np.ndarray
    readout: np.ndarray
    intercept: np.ndarray

    @classmethod
    def around(
        cls,
        embedding: np.ndarray,
        widths: Sequence[int],
        n_classes: int,
        rng: np.random.Generator,
    ) -> ConvNet:
        """Initialise an untrained model from ``embedding``, with one filter per entry in ``widths``."""
        embedding = embedding.astype(np.float32)
        embedding[PADDING] = 0
        kernel_mask = np.arange(max(widths)).repeat(embedding.shape[1])[
            :, None
        ] < np.array(widths)
        kernel = (
            rng.standard_normal(kernel_mask.shape)
            * kernel_mask
            / np.sqrt(kernel_mask.sum(axis=0))
        )
        readout = 0.1 * rng.standard_normal((len(widths), n_classes), np.float32)
        bias = np.zeros(len(widths), np.float32)
        intercept = np.zeros(n_classes, np.float32)
        return cls(
            embedding, kernel.astype(np.float32), kernel_mask, bias, readout, intercept
        )

    def probabilities(self, windows: TokenWindows) -> np.ndarray:
        """Return the class probabilities for each example."""
        batch_size = max(1, _POSITIONS_PER_BATCH // windows.tokens.shape[1])
        window_maxima = [
            self._responses(windows.tokens[start : start + batch_size]).max(axis=0)
            for start in range(0, len(windows.tokens), batch_size)
        ]
        return self._read(
            np.maximum.reduceat(np.concatenate(window_maxima), windows.offsets[:-1])
        )[1]

    def train(
        self,
        batches: Iterable[tuple[TokenWindows, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Minimise cross-entropy with one Adam step per entry in ``learning_rates``.

        Updates are sparse: embedding rows that a batch does not use are left unchanged.
        """
        moments: dict[str, np.ndarray] = {}
        for step, (lr, batch) in enumerate(zip(learning_rates.tolist(), batches), 1):
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, (rows, gradient) in self.gradients(*batch).items():
                weights = getattr(self, name)
                if name not in moments:
                    moments[name] = np.zeros((2, *weights.shape), np.float32)
                first_moment, second_moment = moments[name]
                first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * gradient
                second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * gradient**2
                weights[rows] -= (
                    lr * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-4)
                )

    def gradients(self, windows: TokenWindows, labels: np.ndarray) -> dict[str, tuple]:
        """Return the affected rows and the gradient of the mean loss for each weight array."""
        feature_maps = self._responses(windows.tokens)
        window_maxima = feature_maps.max(axis=0)
        example_starts = windows.offsets[:-1]
        pooled = np.maximum.reduceat(window_maxima, example_starts)
        hidden, grad_logits = self._read(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_hidden = grad_logits @ self.readout.T * (hidden > 0)

        # Max pooling passes the gradient only to each filter's argmax position.
        is_max = window_maxima == pooled.repeat(np.diff(windows.offsets), axis=0)
        argmax_window = np.maximum.reduceat(
            is_max * np.arange(len(window_maxima))[:, None], example_starts
        )
        argmax_position = feature_maps[
            :, argmax_window, np.arange(len(self.bias))
        ].argmax(axis=0)
        width = self._width
        embedding_dim = self.embedding.shape[1]
        tokens = windows.tokens[
            argmax_window[..., None], argmax_position[..., None] + np.arange(width)
        ]
        patches = self.embedding[tokens].reshape(*pooled.shape, -1)
        grad_pooled = (grad_hidden * (pooled > 0))[..., None]
        rows, inverse_indices = np.unique(tokens.ravel(), return_inverse=True)
        grad_embedding = np.zeros((len(rows), embedding_dim), np.float32)
        np.add.at(
            grad_embedding,
            inverse_indices,
            (grad_pooled * self.kernel.T).reshape(-1, embedding_dim),
        )
        grad_embedding[rows == PADDING] = 0
        return {
            "embedding": (rows, grad_embedding),
            "kernel": (..., (grad_pooled * patches).sum(axis=0).T * self.reach),
            "bias": (..., grad_hidden.sum(axis=0)),
            "readout": (..., hidden.T @ grad_logits),
            "intercept": (..., grad_logits.sum(axis=0)),
        }

    @property
    def _width(self) -> int:
        return len(self.kernel) // self.embedding.shape[1]

    def _responses(self, tokens: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, window, filter)."""
        embedded = self.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        patches = sliding_window_view(embedded, len(self.kernel), axis=1)
        patches = patches[:, :: self.embedding.shape[1]].transpose(1, 0, 2)
        flat_patches = np.ascontiguousarray(patches).reshape(-1, len(self.kernel))
        return (flat_patches @ self.kernel).reshape(*patches.shape[:2], -1)

    def _read(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Padding produces an output of 0, so clamp at 0 to treat padded and full windows the same.
        hidden = np.maximum(np.maximum(pooled, 0) + self.bias, 0)
        logits = hidden @ self.readout + self.intercept
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
