"""Small test corpora and helpers. All texts, including the low-quality samples, are synthetic."""

import random
import re

import duckdb
from pyspark.sql.functions import lit

from offerloom.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n",
    "one",
    "One\N{NO-BREAK SPACE}word\x1cstill\x85 \x00 \N{ELECTRIC LIGHT BULB}É",
    " padded  line \r\n padded  line \r\npadded  line",
    "#$% a|b <c> &*",
    "again " * 50,
    "x" * 70_000,
]

# Names that the operators use internally for temporary columns.
COLLIDING_COLUMNS = "block shard carried key node high low address component range doc own count".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def prose(rng, n_words):
    syllables = "an el to mi ra su ö ké lin dor".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(rng, n_words):
    return " ".join(
        word.upper() + rng.choice("#$%!") * 3 for word in prose(rng, n_words).split()
    )


def make_labelled_texts(n_texts, seed):
    """Generate texts and quality labels: 1 for prose and 0 for junk (every fourth text)."""
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(n_texts)]
    return [
        (prose if label else junk)(rng, rng.randint(25, 80)) for label in labels
    ], labels


def documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def add_colliding_columns(df, *output_columns):
    """Add columns that an operator must preserve, and output columns that it must overwrite."""
    names = [*COLLIDING_COLUMNS, "odd.name", *(name.upper() for name in output_columns)]
    return df.withColumns({name: lit("mine") for name in names})


def assert_colliding_columns_preserved(df):
    names = [name.lower() for name in df.columns]
    assert len(names) == len(set(names))
    assert {
        row[name] for row in df.collect() for name in (*COLLIDING_COLUMNS, "odd.name")
    } == {"mine"}


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_duckdb_query(docs_df, sql):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        return connection.sql(sql).fetchall()
