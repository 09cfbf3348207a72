"""Schemas and readers for the standard input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.layouts import PROPERTY_COLUMNS

LINES_SCHEMA = (
    "line_no bigint, file_name string, crawled_at timestamp_ntz, json_line string"
)

SCHEMAS = {
    "offer_lines_v1": LINES_SCHEMA,
    "offer_lines_v2": LINES_SCHEMA,
    "offers": "offer_key bigint, cluster_id bigint, prop string, "
    + ", ".join(f"{column} string" for column in PROPERTY_COLUMNS),
    "offer_keys": "offer_key bigint, url string, node_id string",
    "catalog_offers": "id bigint, cluster_id bigint, category string, title string, "
    "description string, brand string, price string, spectablecontent string, keyvaluepairs string",
    "catalog_identifiers": "prod_id bigint, id_type string, id_val string",
    "dictionary_texts": "text_id bigint, dict_name string, attr string, vardef string",
    "tagged_values": "dict_name string, cluster_id bigint, attr string, val string, "
    "sentence string",
    "value_reviews": "review_id bigint, cluster_id bigint, attr string, val string, "
    "is_correct boolean, reviewed_at timestamp_ntz",
    "pair_labels": "pair_id bigint, left_id bigint, right_id bigint, is_match boolean",
}

V1_TABLE_NAMES = ("offers", "offer_keys")
CATALOG_TABLE_NAMES = ("catalog_offers", "catalog_identifiers")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple standard tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("no_row")
    return spark.range(1).select(null_struct).select("no_row.*").limit(0)
