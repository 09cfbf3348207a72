"""Quality filtering with word-count and repetition rules and a calibrated n-gram classifier.

The classifier is a logistic regression over word and character n-grams. It uses feature hashing
into a fixed number of buckets, so it needs no vocabulary and its size doesn't depend on the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from offerloom.llm.arrays import (
    window_coverage_mask,
    hash64,
    segment_offsets,
    segment_ids,
    find_runs,
    segment_sums,
    sigmoid,
    window_hashes,
)
from offerloom.llm.texts import Columns, TextBatch, with_text_derived_columns
from offerloom.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    sample_labelled_texts,
    prior_logit,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (3,)
BUCKET_BITS = 17

NUM_FOLDS = 4
UPDATES_PER_FOLD = 10_000
LEARNING_RATE = 4.0

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A logistic regression whose per-bucket weights and intercept include the calibration."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, texts: TextBatch, labels: np.ndarray) -> NgramModel:
        """Train one model per fold, average their weights, and calibrate on out-of-fold scores.

        If either class has too few examples, fall back to predicting the positive class prior.
        """
        if min(labels.sum(), len(labels) - labels.sum()) < NUM_FOLDS:
            return cls(np.zeros(2**BUCKET_BITS, np.float32), prior_logit(labels))
        examples = []
        for batch in texts.slices():
            buckets, values, sizes = _hashed_ngram_features(batch)
            split_points = segment_offsets(sizes)[1:-1]
            examples += zip(
                np.split(buckets, split_points), np.split(values, split_points)
            )

        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % NUM_FOLDS
        mean_weights = np.zeros(2**BUCKET_BITS)
        scores = np.zeros(len(labels))
        for fold in range(NUM_FOLDS):
            weights = _fit_sgd(examples, labels, np.flatnonzero(fold_ids != fold))
            mean_weights += weights / NUM_FOLDS
            for row in np.flatnonzero(fold_ids == fold):
                buckets, values = examples[row]
                scores[row] = weights[buckets] @ values
        slope, intercept = _fit_platt_scaling(scores, labels)
        return cls((slope * mean_weights).astype(np.float32), intercept)

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncating it."""
        buckets, values, sizes = _hashed_ngram_features(texts)
        scores = np.bincount(
            segment_ids(sizes), self.weights[buckets] * values, len(texts)
        )
        return sigmoid(scores + self.intercept)


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> NgramModel:
    """Fit the model to ``labels.quality`` on a sample capped at ``max_rows`` and ``max_bytes``."""
    return NgramModel.fit(*sample_labelled_texts(docs, labels, max_rows, max_bytes))


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the rules on each full ``text``, without a shuffle. Adds or replaces these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``probability``: the model's prediction;
    - ``kept``: whether ``probability`` meets its threshold and no other rule failed.

    A null or empty text has counts of 0 and fails. Rows, including duplicates, are evaluated
    independently.
    """
    return with_text_derived_columns(
        docs,
        "text",
        partial(_evaluate_rules, model=model, thresholds=thresholds),
        _RESULT_SCHEMA,
    )


def _evaluate_rules(
    texts: TextBatch, model: NgramModel, thresholds: QualityThresholds
) -> Columns:
    words = texts.words
    n_repeat_words = _count_repeated_words(texts)
    word_bytes = segment_sums(words.ends - words.starts, words.counts)
    base_failed = (words.counts < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
    )
    probability = model.probabilities(texts)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - _count_continuation_bytes(texts),
        "n_symbols": texts.count(np.isin(texts.data, list(SYMBOLS), kind="sort")),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= thresholds.min_probability),
        "probability": probability,
    }


def _count_continuation_bytes(texts: TextBatch) -> np.ndarray:
    return texts.count((texts.data & 0xC0) == 0x80)


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines, counts = texts.lines()
    has_word = lines.stripped().sizes > 0
    text_ids = segment_ids(counts)[has_word]
    hashes = lines.hashes()[has_word]
    run_starts, _ = find_runs(text_ids, hashes[np.lexsort((hashes, text_ids))])
    return np.bincount(np.delete(text_ids, run_starts), minlength=len(texts))


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    words = texts.words
    starts = words.window_starts(REPEAT_WINDOW)
    salts = np.repeat(hash64(np.arange(len(texts))), words.window_counts(REPEAT_WINDOW))
    keys = words.window_hashes(starts, REPEAT_WINDOW) ^ salts
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    return segment_sums(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(words)), words.counts
    )


def _hashed_ngram_features(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as bucket indices, values, and the nonzero count per text.

    A value is the square root of the bucket's relative frequency among the text's n-grams, so every
    vector has unit L2 norm.
    """
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    token_streams = [
        (texts.words.hashes(), texts.words.counts, WORD_NGRAM_SIZES),
        (code_points, texts.sizes - _count_continuation_bytes(texts), CHAR_NGRAM_SIZES),
    ]
    key_dtype = np.min_scalar_type(len(texts) << BUCKET_BITS)
    text_keys = np.arange(len(texts), dtype=key_dtype) << BUCKET_BITS
    keys = [
        (
            window_hashes(tokens, sizes, ngram_size) >> np.uint64(64 - BUCKET_BITS)
        ).astype(key_dtype)
        | np.repeat(text_keys, sizes)
        for tokens, sizes, ngram_sizes in token_streams
        for ngram_size in ngram_sizes
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    sizes = np.diff(np.searchsorted(keys, text_keys), append=len(keys))
    frequencies = counts / np.repeat(segment_sums(counts, sizes), sizes)
    return (
        (keys & (2**BUCKET_BITS - 1)).astype(np.int32),
        np.sqrt(frequencies, dtype=np.float32),
        sizes,
    )


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    train_rows: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression by SGD, with a learning rate that decays linearly to zero."""
    weights = np.zeros(2**BUCKET_BITS, np.float32)
    sampled_rows = np.random.default_rng(0).choice(train_rows, UPDATES_PER_FOLD)
    for row, learning_rate in zip(
        sampled_rows, np.linspace(LEARNING_RATE, 0, UPDATES_PER_FOLD)
    ):
        buckets, values = examples[row]
        active_weights = weights[buckets]
        step = learning_rate * (labels[row] - sigmoid(active_weights @ values))
        weights[buckets] = active_weights + np.float32(step) * values
    return weights


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate scores into probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        fitted = sigmoid(design @ params)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        params += step
    return float(params[0]), float(params[1])
