"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. Each result is materialized as Parquet, so losing an
executor only requires recomputing tasks from the current stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from offerloom.llm.jaccard_join import drop_near_duplicates
from offerloom.llm.line_dedup import drop_common_lines
from offerloom.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_weights_round_robin,
)
from offerloom.llm.quality_rules import apply_quality_rules, train_ngram_model
from offerloom.llm.queries import BUDGET_SHARE, MAX_EPOCHS, SOURCE_WEIGHTS
from offerloom.llm.sentence_pieces import encode_texts, load_model
from offerloom.llm.tables import read_table
from offerloom.session import build_session
from offerloom.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    model = train_ngram_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents left empty are retained."""
    cleaned_df = drop_common_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return cleaned_df.select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles.

    Keeps the lowest id in each group. Documents with empty text are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words; a document appears 0, 1 or 2 times."""
    mixed_df = mix_sources(
        docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    return repeat_documents(mixed_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that it round-trips. Empty text yields no tokens."""
    encoded_df = encode_texts(docs, load_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
