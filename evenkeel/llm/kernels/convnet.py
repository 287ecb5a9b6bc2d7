"""A small byte-level convolutional network for text classification.

Filters are convolved over overlapping chunks and max-pooled per chunk. A hidden layer maps the
pooled values to a logit, and the byte-weighted mean of the chunk logits gives the probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from evenkeel.llm.kernels.blocks import flatten_bytes, run_indices, offsets

FILTERS = 32
WIDTH = 6
HIDDEN = 32
STRIDE = 128

# Chunks overlap so that every WIDTH-byte window fits in one. The pad byte never occurs in UTF-8.
_CHUNK, _PAD = STRIDE + WIDTH - 1, 255
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Chunks:
    """Fixed-size byte chunks, with each chunk's text index and its weight within that text."""

    rows: np.ndarray
    owner: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks, right-aligning the last chunk. Only short texts are padded."""
        data, bounds = flatten_bytes(texts)
        lengths = np.diff(bounds)
        n_positions = np.maximum(lengths - WIDTH + 1, 1)
        text_idx, chunk_idx = run_indices(-(-n_positions // STRIDE))
        start = np.minimum(
            chunk_idx * STRIDE, np.maximum(lengths[text_idx] - _CHUNK, 0)
        )
        rows = sliding_window_view(np.pad(data, (0, _CHUNK)), _CHUNK)[
            bounds[text_idx] + start
        ]
        rows[np.arange(_CHUNK) >= lengths[text_idx, None]] = _PAD
        n_new_positions = np.minimum(n_positions[text_idx] - chunk_idx * STRIDE, STRIDE)
        return cls(rows, text_idx, n_new_positions / n_positions[text_idx])


@dataclass(frozen=True)
class Network:
    """Network weights. Each filter has one weight per byte value at each of `WIDTH` offsets."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize random feature weights and a zero output layer, which always predicts 0.5."""
        weights = (
            rng.normal(0, 0.1, (WIDTH, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text."""
        chunks = Chunks.of(texts)
        logits = (
            self._features(self._pooled(chunks.rows)) @ self.output + self.output_bias
        )
        return pa.array(
            _sigmoid(np.bincount(chunks.owner, logits * chunks.share, len(texts)))
        )

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss. Every text must have the same number of rows."""
        activations = sum(
            self.filters[i][rows[:, i : i + STRIDE]] for i in range(WIDTH)
        )
        max_idx = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_idx[:, None], axis=1)[:, 0]
        features = self._features(pooled)
        logits = (features @ self.output + self.output_bias).reshape(len(labels), -1)
        grad_logits = np.repeat(
            _sigmoid(logits.mean(axis=1)) - labels, logits.shape[1]
        ) / len(rows)
        grad_features = np.outer(grad_logits, self.output) * (features > 0)
        grad_pooled = grad_features @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        for i in range(WIDTH):
            input_bytes = np.take_along_axis(rows, max_idx + i, axis=1)
            np.add.at(grad_filters[i], (input_bytes, np.arange(FILTERS)), grad_pooled)
        grad_hidden = [pooled.T @ grad_features, grad_features.sum(axis=0)]
        return [
            grad_filters,
            *grad_hidden,
            features.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0)

    def _pooled(self, rows: np.ndarray) -> np.ndarray:
        """Max-pool filter activations per row, using lookup tables for the byte pairs present."""
        pairs = rows[:, :-1].astype(np.uint16) << 8 | rows[:, 1:]
        present = np.zeros(1 << 16, bool)
        present[pairs] = True
        first, second = np.divmod(np.flatnonzero(present), 256)
        tables = self.filters[0::2].take(first, axis=1) + self.filters[1::2].take(
            second, axis=1
        )
        pair_ids = np.cumsum(present) - 1
        pooled = np.empty((len(rows), FILTERS), tables.dtype)
        for start in range(0, len(rows), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            ids_by_position = pair_ids.take(pairs[batch].T)
            activations = tables[0].take(ids_by_position[:STRIDE], axis=0)
            for i in range(2, WIDTH, 2):
                activations += tables[i // 2].take(
                    ids_by_position[i : i + STRIDE], axis=0
                )
            activations.max(axis=0, out=pooled[batch])
        return pooled


def fit_network(
    texts: pa.Array, labels: np.ndarray, prior: float, steps: int
) -> Network:
    """Train with Adam on class-balanced batches, then add the prior log odds to the output bias.

    Each step samples a few chunks uniformly from every text in the batch.
    """
    rng = np.random.default_rng(0)
    network = Network.untrained(rng)
    classes = [np.flatnonzero(labels == value) for value in (0, 1)]
    if all(map(len, classes)):
        chunks = Chunks.of(texts)
        bounds = offsets(np.bincount(chunks.owner))
        weights = list(vars(network).values())
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(idx, _TEXTS_PER_STEP // 2) for idx in classes]
            )
            text_idx = np.repeat(batch, _CHUNKS_PER_TEXT)
            rows = chunks.rows[rng.integers(bounds[text_idx], bounds[text_idx + 1])]
            learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
            learning_rate *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            grads = network.gradients(rows, labels[batch])
            for weight, (mean, mean_square), grad in zip(weights, moments, grads):
                mean += 0.1 * (grad - mean)
                mean_square += 0.001 * (grad**2 - mean_square)
                weight -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
    network.output_bias[0] += np.log(prior / (1 - prior))
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
