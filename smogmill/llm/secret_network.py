"""A small character-level CNN in NumPy that classifies candidates as secrets or non-secrets.

Each character is embedded by its code, its class and its zone (before, inside or after the
candidate). A single ReLU convolution is followed by max and mean pooling, and a linear layer
produces the logit. Variable-length sequences are concatenated rather than padded to equal length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from smogmill.llm.arrays import iter_chunks, lengths_to_offsets, lengths_to_row_indices

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8

# Longer candidates are split into windows of this many characters and scored by the maximum logit.
WINDOW_CHARS = 128

EMBEDDING_SIZE, KERNEL_WIDTH, FILTERS = 12, 5, 32
BATCH_SIZE = 32
TRAINING_STEPS = 600
LEARNING_RATE = 0.01

# Non-ASCII characters map to code 127. Character classes: other, digit, lowercase, uppercase.
_CODES, _ZONES = 128, 3
_CHAR_CLASSES = np.array(
    [c.isdigit() + 2 * c.islower() + 3 * c.isupper() for c in map(chr, range(128))]
)

# Multi-hot encoding of the embedding rows to sum for each (zone, character) pair.
_FEATURE_MATRIX = np.hstack(
    [
        np.tile(np.eye(_CODES), (_ZONES, 1)),
        np.tile(np.eye(4)[_CHAR_CLASSES], (_ZONES, 1)),
        np.repeat(np.eye(_ZONES), _CODES, axis=0),
    ]
).astype(np.float32)


class CandidateContext(NamedTuple):
    """A candidate secret and its surrounding text."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> CandidateContext:
        """Extract the candidate ``text[start:end]`` and its surrounding text."""
        before = text[max(start - CONTEXT_BEFORE, 0) : start]
        return cls(before, text[start:end], text[end : end + CONTEXT_AFTER])

    def windows(self) -> list[CandidateContext]:
        """Split the value into windows, each with the full value's surrounding text."""
        last_start = max(len(self.value) - WINDOW_CHARS, 0)
        before = self.before[-CONTEXT_BEFORE:]
        after = self.after[:CONTEXT_AFTER]
        starts = [*range(0, last_start, WINDOW_CHARS), last_start]
        return [
            CandidateContext(before, self.value[start : start + WINDOW_CHARS], after)
            for start in starts
        ]


class SecretNetwork(NamedTuple):
    """Network weights. The last entry of ``output`` is the output layer's bias."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray

    def logits(self, contexts: Sequence[CandidateContext]) -> np.ndarray:
        """Return one logit per candidate."""
        windows, context_indices = _split_windows(contexts)
        logits = np.full(len(contexts), -np.inf)
        for chunk in iter_chunks(np.ones(len(windows), np.int64), 8 * BATCH_SIZE):
            np.maximum.at(
                logits,
                context_indices[chunk],
                _ForwardPass(self, windows[chunk]).logits,
            )
        return logits


def train_network(
    contexts: Sequence[CandidateContext], is_secret: np.ndarray, seed: int = 0
) -> SecretNetwork:
    """Train the network by minimizing logistic loss with Adam on class-balanced batches."""
    rng = np.random.default_rng(seed)
    shapes = [
        (_FEATURE_MATRIX.shape[1], EMBEDDING_SIZE),
        (KERNEL_WIDTH, EMBEDDING_SIZE, FILTERS),
        (FILTERS,),
        (2 * FILTERS + 1,),
    ]
    network = SecretNetwork(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    windows, context_indices = _split_windows(contexts)
    indices_by_class = [
        np.flatnonzero(is_secret[context_indices] == label) for label in (False, True)
    ]
    for step in range(1, TRAINING_STEPS + 1):
        batch = np.concatenate(
            [rng.choice(indices, BATCH_SIZE // 2) for indices in indices_by_class]
        )
        gradients = _ForwardPass(network, [windows[i] for i in batch]).gradients(
            is_secret[context_indices[batch]]
        )
        learning_rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _split_windows(
    contexts: Sequence[CandidateContext],
) -> tuple[list[CandidateContext], np.ndarray]:
    windows_by_context = [context.windows() for context in contexts]
    counts = np.array([len(windows) for windows in windows_by_context], np.int64)
    return [
        window for windows in windows_by_context for window in windows
    ], lengths_to_row_indices(counts)


class _ForwardPass:
    """A forward pass over one batch, with activations cached for backpropagation."""

    def __init__(self, network: SecretNetwork, windows: Sequence[CandidateContext]):
        # The convolution is causal, so this padding prevents leakage between adjacent sequences.
        padding = "\0" * KERNEL_WIDTH
        zones = [
            padding,
            *(
                part
                for before, value, after in windows
                for part in (before, value, after + padding)
            ),
        ]
        codes = np.frombuffer("".join(zones).encode("utf-32-le"), "<u4")
        zone_lengths = np.array([len(zone) for zone in zones])
        zone = (lengths_to_row_indices(zone_lengths) - 1) % _ZONES
        self.network = network
        self.lengths = zone_lengths[1:].reshape(-1, _ZONES).sum(axis=1)
        self.symbols = (np.minimum(codes, _CODES - 1) + _CODES * zone)[1:]
        self.inputs = (_FEATURE_MATRIX @ network.embedding)[self.symbols]

        starts = lengths_to_offsets(self.lengths)[:-1]
        total_length = self.lengths.sum()
        conv_output = sum(
            self.inputs[k : k + total_length] @ network.kernel[k]
            for k in range(KERNEL_WIDTH)
        )
        self.hidden = np.maximum(conv_output + network.kernel_bias, 0)
        self.peaks = np.maximum.reduceat(self.hidden, starts)
        means = np.add.reduceat(self.hidden, starts) / self.lengths[:, None]
        self.pooled = np.hstack([self.peaks, means, np.ones((len(starts), 1))])
        self.logits = self.pooled @ network.output

    def gradients(self, is_secret: np.ndarray) -> SecretNetwork:
        """Compute the gradients of the mean logistic loss with respect to the weights."""
        row = lengths_to_row_indices(self.lengths)
        output_weights = self.network.output
        grad_logits = ((sigmoid(self.logits) - is_secret) / len(is_secret)).astype(
            np.float32
        )
        inv_lengths = (1 / self.lengths).astype(np.float32)[row, None]
        grad_hidden = (self.hidden == self.peaks[row]) * output_weights[
            :FILTERS
        ] + inv_lengths * output_weights[FILTERS:-1]
        grad_conv = grad_hidden * grad_logits[row, None] * (self.hidden > 0)
        grad_inputs = np.zeros_like(self.inputs)
        grad_kernel = np.zeros_like(self.network.kernel)
        for k in range(KERNEL_WIDTH):
            grad_kernel[k] = self.inputs[k : k + len(row)].T @ grad_conv
            grad_inputs[k : k + len(row)] += grad_conv @ self.network.kernel[k].T
        grad_symbols = np.stack(
            [np.bincount(self.symbols, c, len(_FEATURE_MATRIX)) for c in grad_inputs.T],
            1,
        )
        return SecretNetwork(
            _FEATURE_MATRIX.T @ grad_symbols,
            grad_kernel,
            grad_conv.sum(axis=0),
            grad_logits @ self.pooled,
        )
