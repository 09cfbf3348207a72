from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offerloom.llm.blocks import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    BlockedCorpus,
    choose_block_size,
)
from offerloom.llm.count_min import hash_to_locations, merge_sketches, read_estimates
from offerloom.llm.texts import TextBatch, with_text_derived_columns
from tests.llm.corpora import documents, words_of

texts_strategy = st.lists(st.text("ab\x00é \t\n\x1c", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_tokenization_matches_regex_and_equal_words_share_a_hash(strings):
    texts = TextBatch(pa.array(["cut off", *strings], pa.string()).slice(1))
    words = texts.words
    actual = [
        bytes(texts.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for string in strings for word in words_of(string)]
    assert list(words.counts) == [len(words_of(string)) for string in strings]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(texts_strategy, st.integers(1, 50))
def test_slices_preserve_text_boundaries_and_order(strings, slice_bytes):
    slices = TextBatch(pa.array(strings, pa.string())).slices(slice_bytes)
    assert [
        string for batch in slices for string in batch.strings.to_pylist()
    ] == strings


def test_nulls_and_invalid_utf8_are_sanitized_before_udf(spark):
    # The byte 0xFF is deliberately invalid UTF-8.
    df = spark.createDataFrame([(None,), (b"a\xff",)], "text binary")
    df = df.select(col("text").cast("string"))
    result = with_text_derived_columns(
        df, "text", lambda texts: {"text": texts.strings}, "text string"
    )
    assert [row.text for row in result.collect()] == ["", "a\N{REPLACEMENT CHARACTER}"]


def test_block_size_scales_within_bounds_to_avoid_tiny_shuffle_records():
    for corpus_bytes in (10**9, 10**12, 10**14):
        n_shuffle_records = (corpus_bytes / choose_block_size(corpus_bytes)) ** 2
        assert corpus_bytes / n_shuffle_records > 150
    assert (choose_block_size(0), choose_block_size(10**18)) == (
        MIN_BLOCK_BYTES,
        MAX_BLOCK_BYTES,
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_key_is_distributed_across_blocks(spark, hot_id):
    docs = documents(spark, ["x" * 92] * 3_000, [hot_id] * 1_000 + list(range(2_000)))
    blocks = BlockedCorpus.of(docs, block_bytes=10_000)
    sizes = [row["count"] for row in blocks.rows.groupBy("block").count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) < 200


def test_merged_sketch_never_underestimates_and_rarely_overestimates(spark):
    unique_texts = [" ".join(f"w{n}x{m}" for m in range(50)) for n in range(200)]
    texts = [
        f"{'all ' * 9} pair{n // 2} {words}" for n, words in enumerate(unique_texts)
    ]
    blocks = BlockedCorpus.of(documents(spark, texts), block_bytes=4_000)
    n_shards = blocks.count

    def estimate_word_counts(block, responses):
        word_counts = read_estimates(
            hash_to_locations(block.texts.words.hashes(), n_shards), responses, np.uint8
        )
        return pa.table(
            {
                "word": " ".join(block.texts.strings.to_pylist()).split(),
                "n": word_counts,
            }
        )

    responses = merge_sketches(
        blocks, lambda block: block.texts.words.hashes(), np.uint8
    )
    estimates = set(
        blocks.revisit(responses, estimate_word_counts, "word string, n int").collect()
    )
    exact_counts = Counter(" ".join(texts).split())
    assert n_shards > 8 and len(estimates) == len(exact_counts)
    assert all(n >= min(exact_counts[word], 255) for word, n in estimates)
    assert sum(n > exact_counts[word] for word, n in estimates) < 0.03 * len(
        exact_counts
    )
