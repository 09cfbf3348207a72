"""Text quality classifier based on a small byte-level convolutional neural network.

Each text is split into overlapping chunks. A chunk's bytes pass through an embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is
the sigmoid of its mean chunk logit. The model is language-agnostic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from offerloom.llm.arrays import segment_offsets, segment_ids, concat_ranges, sigmoid
from offerloom.llm.texts import TextBatch, with_text_derived_columns
from offerloom.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    sample_labelled_texts,
    prior_logit,
)

EMBEDDING_DIM = 8
NUM_FILTERS = 32
FILTER_BYTES = 4
HIDDEN_DIM = 16

# Chunks overlap so that every window of FILTER_BYTES bytes is fully contained in some chunk.
CHUNK_STRIDE = 96
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1
CHUNK_BATCH_SIZE = 64

# Token ID used to pad texts shorter than one chunk.
PADDING_ID = 256

TRAINING_STEPS = 800
TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT = 4
LEARNING_RATE = 0.01
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Chunks:
    """Overlapping fixed-size chunks of a text batch.

    Every text has at least one chunk, and its last chunk is aligned to the end of the text.
    """

    def __init__(self, texts: TextBatch) -> None:
        self.counts = np.maximum(
            -(-(texts.sizes - FILTER_BYTES + 1) // CHUNK_STRIDE), 1
        )
        self.offsets = segment_offsets(self.counts)
        last_starts = texts.offsets[:-1] + np.maximum(texts.sizes - CHUNK_BYTES, 0)
        strided_starts = concat_ranges(texts.offsets[:-1], self.counts, CHUNK_STRIDE)
        self._starts = np.minimum(strided_starts, np.repeat(last_starts, self.counts))
        self._ends = np.repeat(texts.offsets[1:], self.counts)
        self._symbols = np.append(texts.data, np.int16(PADDING_ID))

    def __getitem__(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one row of token IDs per selected chunk."""
        positions = self._starts[indices, None] + np.arange(CHUNK_BYTES)
        return self._symbols[
            np.where(positions < self._ends[indices, None], positions, -1)
        ]


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN (about 15 kB)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with a zero output layer, so every logit starts at 0."""
        fan_in = FILTER_BYTES * EMBEDDING_DIM
        weights = [
            rng.normal(0, 0.3, (PADDING_ID + 1, EMBEDDING_DIM)),
            rng.normal(0, fan_in**-0.5, (fan_in, NUM_FILTERS)),
            np.full(NUM_FILTERS, -0.5),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.zeros(1),
        ]
        return cls(*(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls, texts: TextBatch, labels: np.ndarray, steps: int = TRAINING_STEPS
    ) -> ByteNetwork:
        """Train with Adam on class-balanced mini-batches of randomly sampled chunks.

        The prior log-odds are added to the output bias afterwards. If either class has no
        examples, training is skipped and the model predicts the prior.
        """
        rng = np.random.default_rng(0)
        chunks = Chunks(texts)
        network = cls.random(rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            steps = 0
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_ids = np.concatenate(
                [rng.choice(ids, TEXTS_PER_STEP // 2) for ids in class_indices]
            )
            text_ids = np.repeat(batch_ids, CHUNKS_PER_TEXT)
            chunk_ids = rng.integers(
                chunks.offsets[text_ids], chunks.offsets[text_ids + 1]
            )
            gradients = network.gradients(chunks[chunk_ids], labels[batch_ids])
            step_size = LEARNING_RATE * min(1, 2 * (1 - step / steps))
            step_size *= (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
            for param, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += (1 - MEAN_DECAY) * (gradient - m)
                v += (1 - SQUARE_DECAY) * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network._replace(output_bias=network.output_bias + prior_logit(labels))

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts)
        logits = [
            self.chunk_logits(chunks[start : start + CHUNK_BATCH_SIZE])
            for start in range(0, chunks.offsets[-1], CHUNK_BATCH_SIZE)
        ]
        logit_sums = np.bincount(segment_ids(chunks.counts), np.concatenate(logits))
        return sigmoid(logit_sums / chunks.counts)

    def chunk_logits(self, token_ids: np.ndarray) -> np.ndarray:
        """Run the forward pass and return one logit per row of token IDs."""
        _, feature_maps = self._convolve(token_ids)
        return self._activate(feature_maps.max(axis=0)) @ self.output + self.output_bias

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean log loss.

        Each entry in ``labels`` must correspond to the same number of consecutive chunks.
        """
        n_chunks = len(token_ids)
        chunks_per_text = len(token_ids) // len(labels)
        windows, feature_maps = self._convolve(token_ids)
        max_pos = feature_maps.argmax(axis=0)
        chunk_ids = np.arange(n_chunks)[:, None]
        pooled = feature_maps[max_pos, chunk_ids, np.arange(NUM_FILTERS)]
        activations = self._activate(pooled)
        logits = (
            (activations @ self.output + self.output_bias)
            .reshape(-1, chunks_per_text)
            .mean(axis=1)
        )

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / n_chunks, chunks_per_text
        ).astype(pooled.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        max_tokens = token_ids[
            chunk_ids[:, :, None], max_pos[:, :, None] + np.arange(FILTER_BYTES)
        ]
        grad_tokens = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        grad_embedding = [
            np.bincount(max_tokens.ravel(), grad, PADDING_ID + 1)
            for grad in grad_tokens.T
        ]
        return ByteNetwork(
            embedding=np.column_stack(grad_embedding),
            filters=np.einsum("cfi,cf->if", windows[max_pos, chunk_ids], grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, both shaped (position, chunk, feature)."""
        token_windows = sliding_window_view(token_ids.T, FILTER_BYTES, axis=0)
        windows = self.embedding.take(token_windows, axis=0).reshape(
            -1, FILTER_BYTES * EMBEDDING_DIM
        )
        shape = (CHUNK_STRIDE, len(token_ids), -1)
        return windows.reshape(shape), (windows @ self.filters).reshape(shape)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )


def train_byte_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ByteNetwork:
    """Train on ``labels.quality``, sampling up to ``max_rows`` texts and ``max_bytes`` in total."""
    return ByteNetwork.fit(*sample_labelled_texts(docs, labels, max_rows, max_bytes))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 predicted from the full ``text``.

    The score depends only on ``text`` and requires no shuffle. Null or empty text is scored as one
    chunk of padding. Duplicate rows are preserved and get the same score up to rounding error.
    """
    return with_text_derived_columns(
        docs,
        "text",
        lambda texts: {"score": network.probabilities(texts)},
        "score double",
    )
