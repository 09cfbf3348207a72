import math
import random

import pytest

from offerloom.llm.substring_dedup import remove_repeated_passages
from offerloom.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import CLUSTER_LIKE_CONF, sort_rows, rows_of


def reference_substring_dedup(ids, texts, width):
    """Yield ``(doc_id, kept words, removed word positions)`` using an index of all n-grams."""
    ranks = [math.inf if n is None else n for n in ids]
    tokenized = list(map(words_of, texts))
    ngrams_per_doc = [
        list(zip(*(words[shift:] for shift in range(width)))) for words in tokenized
    ]
    min_rank = {}
    for rank, ngrams in zip(ranks, ngrams_per_doc):
        min_rank.update(
            (ngram, min(rank, min_rank.get(ngram, rank))) for ngram in ngrams
        )
    for doc_id, rank, words, ngrams in zip(ids, ranks, tokenized, ngrams_per_doc):
        starts = [start for start, ngram in enumerate(ngrams) if min_rank[ngram] < rank]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, [
            word for n, word in enumerate(words) if n not in removed
        ], sorted(removed)


@pytest.mark.parametrize("width, block_bytes", [(13, None), (13, 30_000), (1, 200_000)])
def test_matches_python_reference(spark, width, block_bytes):
    rng = random.Random(1)
    passages = [prose(rng, length) for length in (12, 13, 14, 60)] + ["again " * 40]

    def make_text():
        parts = [
            rng.choice([*passages, prose(rng, 9), prose(rng, 30)]) for _ in range(3)
        ]
        return rng.choice([" ", "\n\t"]).join(parts)

    long_text = prose(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text() for _ in range(200)),
        long_text,
        f"new {long_text[-900:]}",
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    repeated = prose(rng, 20)
    ids = [*ids, 5, 5, None, None]
    texts = [*texts, repeated, repeated, repeated, prose(rng, 20)]
    deduped_rows = remove_repeated_passages(
        documents(spark, texts, ids), width, block_bytes
    ).collect()

    def get_removed_positions(row):
        return [
            start + offset for start, length in row.removed for offset in range(length)
        ]

    actual = [
        (row.doc_id, words_of(row.text), get_removed_positions(row))
        for row in deduped_rows
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(ids, texts, width))
    for row, (_, kept, removed) in zip(deduped_rows, actual):
        assert (row.n_words, row.n_removed) == (len(kept) + len(removed), len(removed))


def test_preserves_whitespace_in_remaining_text_and_other_columns(spark):
    docs = documents(spark, ["a b c", " x\n\ty  a b\nc  z a b c ", "A b c"])
    joined_df = docs.join(docs.select("doc_id"), "doc_id")
    deduped_df = remove_repeated_passages(
        add_colliding_columns(joined_df, "removed"), window_words=3
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, "a b c"),
        (1, " x\n\ty  z "),
        (2, "A b c"),
    ]
    assert_colliding_columns_preserved(deduped_df)


def test_all_three_passes_share_one_text_shuffle(spark, capsys):
    deduped_df = remove_repeated_passages(
        documents(spark, ["a b c"] * 2), window_words=3
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_lost_shuffle_output_is_recomputed_deterministically(spark):
    rng = random.Random(2)
    passages = [prose(rng, 20) for _ in range(30)]
    docs = documents(spark, [" ".join(rng.sample(passages, 3)) for _ in range(200)])
    with settings(spark, CLUSTER_LIKE_CONF):
        deduped_df = remove_repeated_passages(docs, block_bytes=5_000)
        expected = deduped_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        tracker = spark_env.mapOutputTracker()
        block_manager = spark_env.blockManager()
        shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
        for shuffle_id in sorted(map(int, shuffle_ids))[-5:]:
            tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
        assert sort_rows(deduped_df.collect()) == sort_rows(expected)


def test_duplicate_rows_with_same_id_stay_intact_across_blocks(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = add_colliding_columns(
        documents(spark, [passage] * 301, [5] * 300 + [6]), "n_words"
    )
    deduped_df = remove_repeated_passages(docs, block_bytes=2_000)
    assert rows_of(deduped_df, "doc_id", "n_removed") == [(5, 0)] * 300 + [(6, 20)]
    assert_colliding_columns_preserved(deduped_df)
