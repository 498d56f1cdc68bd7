"""A small byte-level convolutional network for document classification.

A document is split into overlapping chunks. Each chunk passes through a byte embedding, a
convolution, max pooling and a dense layer. The activations are max- and mean-pooled across chunks
and combined into one probability, so it reflects both a single bad passage and the proportion of
bad passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plaudit.llm.batches import logistic, lengths_to_offsets

CHUNK_BYTES = 256
CHUNK_STRIDE = 240

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_EMBEDDING_SIZE = 8
_FILTER_WIDTH = 4
_FILTERS = 32
_HIDDEN_UNITS = 16
_CHUNKS_IN_CACHE = 16

_PEAK_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping byte rows, the last aligned to its end. Short text is padded."""
    data = text.ljust(CHUNK_BYTES, _PADDING)
    last_start = len(data) - CHUNK_BYTES
    windows = np.ndarray((last_start + 1, CHUNK_BYTES), np.uint8, data, strides=(1, 1))
    return windows[[*range(0, last_start, CHUNK_STRIDE), last_start]]


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        """Initialise a network that predicts 0.5 for every document."""
        rng = np.random.default_rng(seed)
        fan_in = _FILTER_WIDTH * _EMBEDDING_SIZE
        params = (
            rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (_FILTERS, _FILTER_WIDTH, _EMBEDDING_SIZE)),
            # Offset the typical initial max-pooled response so that activations centre on 0.
            np.full(_FILTERS, -2.0),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(2 * _HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def fit(
        cls,
        documents: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int,
        seed: int,
    ) -> ByteNetwork:
        """Minimise cross entropy using Adam with weight decay on random batches of documents."""
        network = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1) if documents else ():
            batch_indices = rng.integers(len(documents), size=batch_size)
            grads = network.gradients(
                [documents[i] for i in batch_indices], labels[batch_indices]
            )
            lr = _PEAK_LEARNING_RATE * min(1, 2 * (1 - step / steps))
            bias_correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, grad, exp_avg, exp_avg_sq in zip(
                network, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= lr * (
                    bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
                    + _WEIGHT_DECAY * param
                )
        return network

    def probabilities(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Predict a probability for each document, given as an array of chunks."""
        max_responses = np.vstack(
            [conv.max(axis=2).T for conv in self._responses(np.vstack(documents))]
        )
        return self._head(
            max_responses, np.array([len(chunks) for chunks in documents])
        )[-1]

    def gradients(
        self, documents: Sequence[np.ndarray], labels: np.ndarray
    ) -> ByteNetwork:
        """Return the gradients of the mean cross entropy, in the same structure as the network."""
        chunks = np.vstack(documents)
        chunk_counts = np.array([len(doc) for doc in documents])
        blocks = [
            (conv.max(axis=2).T, conv.argmax(axis=2).T)
            for conv in self._responses(chunks)
        ]
        max_responses, max_positions = map(np.vstack, zip(*blocks))
        features, activations, pooled, probabilities = self._head(
            max_responses, chunk_counts
        )

        grad_logits = (probabilities - labels) / len(labels)
        grad_max, grad_mean = np.hsplit(np.outer(grad_logits, self.output), 2)
        doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = activations == pooled[doc_indices, :_HIDDEN_UNITS]
        ties = np.add.reduceat(
            is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        grad_activations = (
            is_max * (grad_max / ties)[doc_indices]
            + (grad_mean / chunk_counts[:, None])[doc_indices]
        )
        grad_activations *= activations > 0
        grad_responses = grad_activations @ self.hidden.T * (1 - features**2)

        # Max pooling passes gradient only to the bytes in each filter's highest-scoring window.
        window_indices = max_positions[:, :, None] + np.arange(_FILTER_WIDTH)
        window_bytes = np.take_along_axis(
            chunks, window_indices.reshape(len(chunks), -1), axis=1
        ).astype(np.int64)
        taps = self.filters.reshape(-1, _EMBEDDING_SIZE)
        grad_by_byte_and_tap = np.bincount(
            (window_bytes * len(taps) + np.arange(len(taps))).ravel(),
            np.repeat(grad_responses, _FILTER_WIDTH),
            256 * len(taps),
        ).reshape(256, -1)
        return ByteNetwork(
            grad_by_byte_and_tap @ taps,
            (grad_by_byte_and_tap.T @ self.embedding).reshape(self.filters.shape),
            grad_responses.sum(axis=0),
            features.T @ grad_activations,
            grad_activations.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (filter, chunk, position), a few chunks at a time."""
        filters = self.filters.reshape(_FILTERS, -1)
        for start in range(0, len(chunks), _CHUNKS_IN_CACHE):
            block = chunks[start : start + _CHUNKS_IN_CACHE]
            embedded = self.embedding.take(block, axis=0).reshape(len(block), -1)
            windows = sliding_window_view(embedded, filters.shape[1], axis=1)[
                :, ::_EMBEDDING_SIZE
            ]
            responses = filters @ windows.copy().reshape(-1, filters.shape[1]).T
            yield responses.reshape(_FILTERS, len(block), -1)

    def _head(
        self, max_responses: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the output of each layer after the convolution, ending with the probabilities."""
        features = np.tanh(max_responses + self.filter_bias)
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        starts = lengths_to_offsets(chunk_counts)[:-1]
        means = (
            np.add.reduceat(activations, starts, dtype=np.float64)
            / chunk_counts[:, None]
        )
        pooled = np.hstack([np.maximum.reduceat(activations, starts), means])
        return (
            features,
            activations,
            pooled,
            logistic(pooled @ self.output + self.output_bias),
        )
