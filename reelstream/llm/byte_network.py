"""Training and inference for a small byte-level convolutional text classifier.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling
and a hidden layer, and the activations are averaged over the chunks to give one probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelstream.llm import arrays

CHUNK_BYTES = 192
OVERLAP_BYTES = 8
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 32

# Padding token for texts shorter than one chunk.
PADDING = 256

_CHUNKS_PER_BLOCK = 24
_BATCH_TEXTS = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


class Chunks:
    """Evenly spaced, overlapping byte chunks that cover each text in a batch."""

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.get_string_buffers(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = 1 - max_starts // (OVERLAP_BYTES - CHUNK_BYTES)
        text_indices, chunk_indices = arrays.ragged_indices(self.counts)
        num_strides = np.maximum(self.counts - 1, 1)
        self._starts = (
            offsets[text_indices]
            + chunk_indices * max_starts[text_indices] // num_strides[text_indices]
        )
        self._ends = offsets[text_indices + 1]
        self._data = np.append(data, np.int16(PADDING))

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, part: slice) -> np.ndarray:
        """Return the byte values of the selected chunks, one row per chunk."""
        positions = self._starts[part, None] + np.arange(CHUNK_BYTES)
        return self._data[np.where(positions < self._ends[part, None], positions, -1)]


class Network(NamedTuple):
    """Model parameters. ``filters[i, b]`` holds each filter's weight for byte ``b`` at offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks = Chunks(texts)
    pooled = [
        _convolve(network, chunks[start : start + _CHUNKS_PER_BLOCK]).max(axis=0)
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK)
    ]
    return _output_layer(
        network, _hidden_layer(network, np.concatenate(pooled)), chunks.counts
    )


def train(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network with Adam on the log loss. Each example is a text with one row per chunk."""
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(-0.1, 0.1, (FILTER_BYTES, PADDING + 1, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.1),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=_BATCH_TEXTS)
        grads = compute_gradients(
            network, [examples[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * (
                first_moment / (np.sqrt(second_moment) + 1e-5) + _WEIGHT_DECAY * weights
            )
    return network


def compute_gradients(
    network: Network, examples: list[np.ndarray], labels: np.ndarray
) -> Network:
    """Compute gradients of the mean log loss. Max pooling backpropagates only to the argmax."""
    chunks = np.concatenate(examples)
    counts = np.array([len(example) for example in examples])
    pooled, max_indices = _max_pool(network, chunks)
    hidden = _hidden_layer(network, pooled)
    logit_grads = (_output_layer(network, hidden, counts) - labels) / len(labels)

    chunk_grads = np.repeat(logit_grads / counts, counts)
    hidden_grads = chunk_grads[:, None] * network.output * (hidden > 0)
    pooled_grads = (hidden_grads @ network.hidden.T).astype(np.float32)
    filter_grads = np.zeros_like(network.filters)
    for offset, offset_grads in enumerate(filter_grads):
        input_bytes = np.take_along_axis(chunks, max_indices + offset, axis=1)
        np.add.at(offset_grads, (input_bytes, np.arange(FILTERS)), pooled_grads)
    return Network(
        filter_grads,
        pooled.T @ hidden_grads,
        hidden_grads.sum(0),
        chunk_grads @ hidden,
        logit_grads.sum(keepdims=True),
    )


def _max_pool(network: Network, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the max activation and its index per chunk and filter. Runs in blocks to bound memory."""
    pooled, max_indices = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
        activations = _convolve(network, chunks[start : start + _CHUNKS_PER_BLOCK])
        pooled.append(activations.max(axis=0))
        max_indices.append((activations == pooled[-1]).argmax(axis=0))
    return np.concatenate(pooled), np.concatenate(max_indices)


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Convolve one-hot bytes as a sum of table lookups. Output axes are (position, chunk, filter)."""
    bytes_by_position = chunks.T.astype(np.intp, order="C")
    output_length = CHUNK_BYTES - FILTER_BYTES + 1
    activations = network.filters[0].take(bytes_by_position[:output_length], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += network.filters[offset].take(
            bytes_by_position[offset : offset + output_length], axis=0
        )
    return activations


def _hidden_layer(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ network.hidden + network.hidden_bias, 0)


def _output_layer(
    network: Network, hidden: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    logit_sums = np.add.reduceat(
        hidden @ network.output, arrays.counts_to_offsets(counts)[:-1]
    )
    return 0.5 + 0.5 * np.tanh((logit_sums / counts + network.output_bias) / 2)
