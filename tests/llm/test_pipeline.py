import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, length

import corpus_pipeline
from offerloom.llm.sentence_pieces import decode_ids, load_model
from offerloom.llm.tables import read_table
from offerloom.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    make_labelled_texts,
    prose,
    add_colliding_columns,
    words_of,
    write_tables,
)
from tests.support import rows_of

FOOTER = "Subscribe to our newsletter"
ORIGINAL, COPY, NEAR_COPY, JUNK, STUB = range(1_000, 1_005)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    texts, labels = make_labelled_texts(120, seed=2)
    original = prose(rng, 200)
    injected_texts = [
        original,
        original,
        f"{original} again",
        junk(rng, 60),
        "too short",
    ]
    id_text_pairs = [*enumerate(texts), *enumerate(injected_texts, ORIGINAL)]
    documents = [
        (n, f"{text}\n{FOOTER}", "xx", f"source{n % 3}", 0) for n, text in id_text_pairs
    ]
    label_rows = [(doc_id, label, 0) for doc_id, label in enumerate(labels)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(spark, data_dir, documents=documents, labels=label_rows)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    results = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, line_deduped, deduped, mixed = (
        rows_of(df, "doc_id", "text") for df in results[:-1]
    )

    clean_ids = [doc_id for doc_id in range(120) if doc_id % 4]
    assert [doc_id for doc_id, _ in filtered] == [*clean_ids, ORIGINAL, COPY, NEAR_COPY]
    assert line_deduped == [
        (doc_id, text.removesuffix(f"\n{FOOTER}")) for doc_id, text in filtered
    ]
    assert results[2].filter(col("n_chars") != length("text")).isEmpty()
    assert deduped == line_deduped[:-2]
    n_words, n_mixed = (
        sum(len(words_of(text)) for _, text in rows) for rows in (deduped, mixed)
    )
    assert set(mixed) <= set(deduped) and n_mixed == pytest.approx(
        1.5 * n_words, rel=0.03
    )
    assert rows_of(decode_ids(results[-1], load_model()), "doc_id", "text") == mixed


@pytest.mark.parametrize(
    "name, fewest, most",
    [
        ("quality_rules", 2, 2),
        ("line_dedup", 13, 13),
        ("near_duplicates", 12, 12),
        ("mix_sources", 13, 26),
        ("sentence_pieces", 13, 13),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, fewest, most):
    duplicate_row = (50, prose(random.Random(3), 40_000))
    rows = [
        (*row, None, None, None)
        for row in [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row]
    ]
    schema = read_table(spark, corpus_dir, "documents").schema
    docs = add_colliding_columns(
        spark.createDataFrame([*rows, (None,) * 5], schema), "kept", "ids"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert fewest <= len(result.collect()) <= most


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert "ids" in tokens.columns and tokens.collect() == []


def test_cli_writes_tokens_and_refuses_to_overwrite(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_path = str(tmp_path / "tokens")
    corpus_pipeline.main([corpus_dir, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.main([corpus_dir, output_path])
    assert spark.read.parquet(output_path).filter("round_trips").count() == 125
