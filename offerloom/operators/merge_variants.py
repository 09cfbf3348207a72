"""Variants of the default merge that define or weight alternatives differently."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lower,
    min_by,
    octet_length,
    pandas_udf,
    struct,
    when,
)

from offerloom.functions.json_values import parse_json_map, json_type
from offerloom.functions.sentences import uniform_probability
from offerloom.functions.text import normalize_whitespace
from offerloom.operators.alternatives import (
    VALUE_KEY,
    VARIABLE_KEY,
    distinct_values,
    number_alternatives,
    count_value_support,
    uncertain_values,
)
from offerloom.operators.skew import add_group_aggregates
from offerloom.sources.scratch import materialize


def build_factored_alternatives(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Return the alternatives of all attributes in one table, avoiding their Cartesian product."""
    numbered = number_alternatives(distinct_values(offers, attrs))
    prob = uniform_probability(col("cnt"))
    return numbered.select(*VALUE_KEY, "varnum", "alt", prob.alias("prob"))


def weight_by_support(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Return each value's share of its cluster's non-null values, and its uniform probability."""
    values = add_group_aggregates(
        count_value_support(offers, attrs),
        VARIABLE_KEY,
        all_support=F.sum("support"),
        equal_prob=uniform_probability(count("*")),
    )
    prob = col("support") / col("all_support")
    return values.select(*VALUE_KEY, "support", prob.alias("prob"), "equal_prob")


def observed_records(offers: DataFrame, attrs: Sequence[str], prefix: str) -> DataFrame:
    """Merge the attributes as one struct, so only observed combinations become alternatives."""
    record = when(coalesce(*attrs).isNotNull(), struct(*attrs))
    values = uncertain_values(offers.withColumn("record", record), {"record": prefix})
    prob = uniform_probability(col("cnt"))
    return values.select("cluster_id", "val.*", "var", "alt", prob.alias("prob"))


def normalize_names(offers: DataFrame) -> DataFrame:
    """Deduplicate each cluster's names after normalizing case, whitespace and Unicode form.

    Keeps the most frequent original spelling of each name.
    """
    spellings = (
        offers.filter(isnotnull("p_name"))
        .groupBy("cluster_id", "p_name")
        .agg(count("*").alias("_rows"))
        .withColumn("normal_name", normalize_whitespace(_normalize_text(col("p_name"))))
    )
    names = spellings.groupBy("cluster_id", "normal_name").agg(
        min_by("p_name", struct(-col("_rows"), "p_name")).alias("p_name"),
        count("*").alias("n_spellings"),
        F.sum("_rows").alias("n_offers"),
    )
    non_empty_names = materialize(names).filter(col("normal_name") != "")
    return add_group_aggregates(
        non_empty_names, ["cluster_id"], prob=uniform_probability(count("*"))
    )


def build_specification_alternatives(catalog: DataFrame) -> DataFrame:
    """Return each cluster's string-valued specifications, with one uncertain attribute per key."""
    entries = catalog.select(
        "cluster_id", explode(parse_json_map(col("keyvaluepairs")))
    )
    spec_counts = materialize(
        entries.filter(json_type(col("value")) == "string")
        .withColumns(
            {"spec_key": col("key"), "spec_value": col("value").cast("string")}
        )
        .groupBy("cluster_id", "spec_key", "spec_value")
        .agg(count("*").alias("n_offers"))
    )
    return add_group_aggregates(
        spec_counts, ["cluster_id", "spec_key"], prob=uniform_probability(count("*"))
    )


def _normalize_text(text: Column) -> Column:
    """Normalize text to Unicode NFKC and lowercase it.

    Spark has no built-in Unicode normalization, so non-ASCII strings go through a pandas UDF.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC").str.lower()

    non_ascii = when(octet_length(text) > length(text), text)
    return coalesce(pandas_udf(normalize, "string")(non_ascii), lower(text))
