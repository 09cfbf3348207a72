import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm.quality_rules import (
    NgramModel,
    apply_quality_rules,
    train_ngram_model,
)
from offerloom.llm.queries import is_held_out
from offerloom.llm.tables import read_table
from offerloom.llm.texts import TextBatch
from offerloom.llm.training import sample_labelled_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    junk,
    make_labelled_texts,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import rows_of

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_texts(120, seed=1)
    return NgramModel.fit(TextBatch(pa.array(texts)), np.array(labels))


def test_counts_match_python_reference(spark, model):
    rng = random.Random(2)
    passage = prose(rng, 15)
    boundary_texts = [
        f"{passage} {prose(rng, 70 - delta)} {passage}" for delta in (0, 1)
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, passage, passage]
    texts += [prose(rng, n_words) for n_words in (19, 20, 90_000)]
    scored_df = apply_quality_rules(documents(spark, texts).coalesce(1), model)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert rows_of(scored_df, "doc_id", *COUNT_COLUMNS) == expected
    assert scored_df.filter(
        "kept AND base_failed OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_model_rejects_junk_that_passes_base_rules(spark, model):
    rng = random.Random(3)
    texts = [prose(rng, 60), junk(rng, 60), f"{prose(rng, 300)} {junk(rng, 5_000)}"]
    docs = add_colliding_columns(
        documents(spark, texts * 2, [1, 2, 3] * 2), "kept", "n_words"
    )
    scored_df = apply_quality_rules(docs, model)
    expected = [(1, False, True), (2, False, False), (3, False, False)]
    assert rows_of(scored_df, "doc_id", "base_failed", "kept") == sorted(expected * 2)
    assert_colliding_columns_preserved(scored_df)


def test_probabilities_are_calibrated_under_noisy_labels():
    texts, labels = make_labelled_texts(1_200, seed=4)
    rng = random.Random(5)
    noisy_labels = np.array(
        [label if rng.random() < 0.8 else 1 - label for label in labels]
    )
    test_texts, test_labels = map(np.array, make_labelled_texts(400, seed=6))
    probs = NgramModel.fit(TextBatch(pa.array(texts)), noisy_labels).probabilities(
        TextBatch(pa.array(test_texts))
    )
    assert probs[test_labels == 1].mean() == pytest.approx(0.8, abs=0.07)
    assert probs[test_labels == 0].mean() == pytest.approx(0.2, abs=0.15)


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_ngram_model(docs, labels.filter(~is_held_out()))
    scored_df = apply_quality_rules(
        docs.join(labels.filter(is_held_out()), "doc_id"), trained_model
    )
    is_correct = [
        row.kept == row.quality for row in scored_df.collect() if row.n_words >= 20
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95


@pytest.mark.parametrize("labels, prior", [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)])
def test_falls_back_to_prior_with_too_few_labels(spark, labels, prior):
    docs = documents(spark, ["a", None])
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, quality int"
    )
    scored_df = apply_quality_rules(docs, train_ngram_model(docs, labels_df))
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        [prior] * 2
    )


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(spark, ["a", "a", None, "c" * 100, "d", "e"], [1, 1, 2, 3, 4, 5])
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (6, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
    texts, sampled_labels = sample_labelled_texts(docs, labels, max_bytes=50)
    assert (texts.strings.to_pylist(), list(sampled_labels)) == (["a", ""], [1, 0])
    assert len(sample_labelled_texts(docs, labels, max_rows=2)[0]) == 2
