"""Predefined queries over a corpus table directory, with DuckDB reference SQL where applicable."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from offerloom.llm.byte_network import score_quality, train_byte_network
from offerloom.llm.html_text import extract_main_text
from offerloom.llm.jaccard_join import near_duplicate_groups
from offerloom.llm.line_dedup import drop_common_lines
from offerloom.llm.mixing import (
    mix_sources,
    prose_ratio,
    assign_weights_round_robin,
    word_count,
)
from offerloom.llm.neighbours import build_index, search
from offerloom.llm.quality_rules import apply_quality_rules, train_ngram_model
from offerloom.llm.sentence_pieces import encode_texts, load_model
from offerloom.llm.substring_dedup import remove_repeated_passages
from offerloom.llm.tables import read_table
from offerloom.llm.url_filter import ALLOW, BLOCK, filter_urls
from offerloom.sources.scratch import materialize

HELD_OUT_ONE_IN = 5
MIN_QUALITY_SCORE = 0.3

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

QUERY_ONE_IN = 100


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    docs = _read_texts(spark, sf_dir)
    model = train_ngram_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the 20% holdout labels."""
    docs = _read_texts(spark, sf_dir)
    network = train_byte_network(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, network).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its URL or an alias."""
    rule_structs = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1)
        .select(inline(array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(read_table(spark, sf_dir, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    metrics = word_count("text").alias("size"), prose_ratio("text").alias("quality")
    docs = materialize(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", *metrics)
    )
    weights = assign_weights_round_robin(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(
        docs, weights, BUDGET_SHARE, MAX_EPOCHS, col("size"), col("quality")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_texts(_read_texts(spark, sf_dir), load_model()).drop("text")


def dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return counts and a hash of the remaining text."""
    cleaned = drop_common_lines(_read_texts(spark, sf_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_sha256(col("text")))


def find_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of every vector whose id is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_ONE_IN == 0)
    )


def dedup_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop passages found in earlier documents; return counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, sf_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _text_sha256(normalized_text)
    )


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    return near_duplicate_groups(_read_texts(spark, sf_dir), 4, Fraction(85, 100))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, based on the CRC32 of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _text_sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256).alias("kept_sha256")


KEPT_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ), judged AS (
        SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_common), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id"""

KEPT_WORDS_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS parts
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no,
            len(parts) AS n_words
        FROM split
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS passage
        FROM words
    ), repeats AS (
        SELECT *, word_no + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage)
            AS is_repeat
        FROM windows
    ), judged AS (
        SELECT *, bool_or(is_repeat) OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
        ) AS is_removed
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_removed), ''))
            AS kept_sha256
    FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+') AS parts
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no,
            len(parts) AS n_words
        FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS shingle
        FROM words QUALIFY word_no = 1 OR word_no + 3 <= n_words
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
            GROUP BY ALL
        ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
