import random
from collections import Counter

import numpy as np
import pytest

from offerloom.llm.line_dedup import (
    BROADCAST_BYTES,
    build_line_index,
    drop_common_lines,
)
from offerloom.llm.perfect_hash import PerfectHash
from offerloom.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    lower_ascii,
    add_colliding_columns,
)
from tests.support import CLUSTER_LIKE_CONF, sort_rows, rows_of


def key_of(line):
    return lower_ascii(line.strip(" \t\n\v\f\r"))


def reference_line_dedup(texts, min_documents):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequencies = Counter(
        key for lines in lines_by_doc for key in set(map(key_of, lines)) if key
    )
    for lines in lines_by_doc:
        retained_lines = [
            line for line in lines if doc_frequencies[key_of(line)] < min_documents
        ]
        yield "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("count", [1, 2, 63, 50_000])
def test_hash_is_minimal_and_perfect_when_keys_share_high_bits(count):
    high_bits = np.random.default_rng(count).integers(0, 20, count).astype(np.uint64)
    low_bits = np.arange(count, dtype=np.uint64)
    perfect_hash = PerfectHash.build(high_bits, low_bits)
    assert sorted(perfect_hash.slots(high_bits, low_bits)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 4 * count + 256


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_line_dedup_matches_python_reference(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_random_line():
        text = f"Line é{int(rng.paretovariate(0.4))}"
        return rng.choice(
            [text, text.upper(), f" {text}\r", f"{text}\N{NO-BREAK SPACE}", "", " "]
        )

    texts = [
        "\n".join(make_random_line() for _ in range(rng.choice([1, 9, 30])))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "only here\n" * 50_000,
        "thrice",
        "thrice",
        "thrice",
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 5), 7, 7, 7, None, None]
    docs_df = add_colliding_columns(documents(spark, texts, ids), "n_lines")
    with settings(spark, CLUSTER_LIKE_CONF):
        index = build_line_index(docs_df, min_documents=2, lines_per_shard=100)
        cleaned_df = drop_common_lines(
            docs_df, 3, index, broadcast_bytes, block_bytes=4_000
        )
        actual = rows_of(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")
    assert index.n_shards > 1
    assert actual == sort_rows(
        (doc_id, *result) for doc_id, result in zip(ids, reference_line_dedup(texts, 3))
    )
    assert_colliding_columns_preserved(cleaned_df)


def test_line_index_is_reusable_across_corpora(spark):
    index = build_line_index(
        documents(spark, ["Menu\nfirst", "menu\nsecond"]), min_documents=2
    )
    other_docs_df = documents(spark, ["\n".join(["MENU", *map(str, range(5_000))])])
    assert rows_of(drop_common_lines(other_docs_df, 2, index), "n_dropped") == [(1,)]
    with pytest.raises(ValueError, match="lacks lines"):
        drop_common_lines(other_docs_df, 1, index)


def test_documents_are_neither_joined_nor_shuffled(spark, capsys):
    drop_common_lines(documents(spark, ["a"] * 10)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
