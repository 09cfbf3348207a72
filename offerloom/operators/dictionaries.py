"""Build, parse and validate dictionaries of alternative probabilities, as rows or definition text."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from offerloom.functions.sentences import (
    ENTRY_SEPARATOR,
    extract_alternative,
    is_entry,
    extract_probability,
    split_definitions,
    uniform_entry,
    uniform_probability,
    variable_of,
)
from offerloom.operators.alternatives import VALUE_KEY, filter_conflicting_values
from offerloom.operators.integrity import check_unique, require_no_violations
from offerloom.operators.numbering import number_rows
from offerloom.operators.skew import lookup_join, union_all, add_group_aggregates
from offerloom.sources.tables import create_empty_table

DICTIONARY_SCHEMA = (
    "dict_name string, var string, alt bigint, attr string, cluster_id bigint, val string, "
    "prob double, altdef string"
)
ALTERNATIVE_KEY = ("dict_name", "var", "alt")
VARIABLES_PER_BLOCK = 1000
SUM_TOLERANCE = Decimal("0.000001")


def create_dictionary(spark: SparkSession) -> DataFrame:
    """Create an empty dictionary table."""
    return create_empty_table(spark, DICTIONARY_SCHEMA)


def build_uniform_definitions(values: DataFrame, dict_name: str) -> DataFrame:
    """Build dictionary rows with a uniform distribution over each variable's conflicting values."""
    count = col("cnt")
    return filter_conflicting_values(values).select(
        lit(dict_name).alias("dict_name"),
        "var",
        "alt",
        *VALUE_KEY,
        uniform_probability(count).alias("prob"),
        uniform_entry(col("var"), col("alt"), count).alias("altdef"),
    )


def add_alternatives(dictionary: DataFrame, *additions: DataFrame) -> DataFrame:
    """The dictionary with the additions; raises if an alternative would be defined twice."""
    extended = union_all([dictionary, *additions])
    require_no_violations(
        check_unique(extended, ALTERNATIVE_KEY), "alternatives are defined twice"
    )
    return extended


def list_dictionary(dictionary: DataFrame, dict_name: str) -> DataFrame:
    """Return the entries of the given dictionary, one per row."""
    return dictionary.filter(col("dict_name") == dict_name).select(
        col("altdef").alias("entry")
    )


def format_dictionaries(dict_names: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return ``(dict_name, entry_no, entry)`` for the given dictionaries, with entries verbatim.

    Entries are numbered from 1, ordered by variable and alternative. An empty dictionary produces
    one empty entry.
    """
    entries = lookup_join(definitions, dict_names, ["dict_name"], "left_semi")
    numbered = number_rows(
        entries.select(*ALTERNATIVE_KEY, "altdef"), "_number", ALTERNATIVE_KEY
    )
    offsets = numbered.groupBy("dict_name").agg(F.min("_number").alias("_first"))
    empty_dicts = dict_names.join(offsets, "dict_name", "left_anti")
    return union_all(
        [lookup_join(numbered, offsets, ["dict_name"]), empty_dicts]
    ).select(
        "dict_name",
        coalesce(col("_number") - col("_first") + 1, lit(1)).alias("entry_no"),
        coalesce("altdef", lit("")).alias("entry"),
    )


def dictionary_text(
    variables: DataFrame, attrs: Sequence[str], block_size: int = VARIABLES_PER_BLOCK
) -> DataFrame:
    """Serialize the variables' uniform distributions as ``(attr, block_no, n_entries, vardef)``.

    A single string per attribute would grow with the data, so the text is split into blocks of
    ``block_size`` variables, to be concatenated in order. An attribute without variables gets one
    block with a null ``vardef``.
    """
    var, count = col("var"), col("cnt")
    entries = transform(
        sequence(lit(1), count), lambda alt: uniform_entry(var, alt, count)
    )
    placeholders = variables.sparkSession.range(1).select(
        explode(lit(list(attrs))).alias("attr"), lit(1).alias("varnum")
    )
    sorted_texts = sort_array(collect_list(struct("varnum", "_text")))["_text"]
    return (
        union_all([variables, placeholders])
        .withColumn("_text", array_join(entries, ENTRY_SEPARATOR))
        .groupBy("attr", floor((col("varnum") - 1) / block_size).alias("block_no"))
        .agg(
            coalesce(F.sum(count), lit(0)).alias("n_entries"),
            nullif(array_join(sorted_texts, ENTRY_SEPARATOR), lit("")).alias("vardef"),
        )
    )


def split_definition_texts(texts: DataFrame) -> DataFrame:
    """Split definition texts into numbered pieces, including malformed and empty ones."""
    pieces = texts.select(
        "*", posexplode(split_definitions(col("vardef"))).alias("_index", "piece")
    )
    return pieces.select(
        "text_id",
        (col("_index") + 1).cast("long").alias("piece_no"),
        "dict_name",
        "attr",
        "piece",
        is_entry(col("piece")).alias("is_entry"),
    )


def parse_entries(pieces: DataFrame) -> DataFrame:
    """Keep well-formed entries and extract ``var``, ``alt`` and the raw probability ``written``."""
    piece = col("piece")
    return pieces.filter("is_entry").withColumns(
        {
            "var": variable_of(piece),
            "alt": extract_alternative(piece),
            "written": extract_probability(piece),
        }
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep each alternative's first entry as its definition, and count its entries."""
    altdef = col("piece").alias("altdef")
    first_entry = F.min(struct("text_id", "piece_no", "attr", "written", altdef))
    return (
        entries.groupBy(*ALTERNATIVE_KEY)
        .agg(first_entry.alias("_first"), F.count("*").alias("n_entries"))
        .select(*ALTERNATIVE_KEY, "_first.*", "n_entries")
        .withColumn("prob", col("written").cast("double"))
    )


def parse_definitions(texts: DataFrame) -> DataFrame:
    """Parse definition texts into one row per dictionary and alternative."""
    return deduplicate_entries(parse_entries(split_definition_texts(texts)))


def normalize_probabilities(definitions: DataFrame) -> DataFrame:
    """Keep alternatives with positive probability, normalized to sum to 1 per variable."""
    positive = definitions.filter(col("prob") > 0)
    with_totals = add_group_aggregates(
        positive, ["dict_name", "var"], _total=F.sum("prob")
    )
    return with_totals.select(
        *ALTERNATIVE_KEY, (col("prob") / col("_total")).alias("prob")
    )


def find_invalid_variables(texts: DataFrame) -> DataFrame:
    """Return variables with duplicate entries, missing alternatives or a total probability not 1."""
    # Use decimals to compare sums exactly at the tolerance boundary; values that overflow become null.
    decimal_prob = col("written").try_cast("decimal(28,27)")
    fits_decimal = F.count(decimal_prob) == F.count("*")
    variables = (
        parse_definitions(texts)
        .groupBy("dict_name", "var")
        .agg(
            F.count("*").alias("n_alts"),
            F.sum(col("n_entries") - 1).alias("n_repeats"),
            when(fits_decimal, F.sum(decimal_prob).cast("double"))
            .otherwise(F.sum("prob"))
            .alias("total_prob"),
            (
                ~fits_decimal
                | ~F.sum(decimal_prob).between(1 - SUM_TOLERANCE, 1 + SUM_TOLERANCE)
            ).alias("bad_sum"),
            (F.max("alt") != F.count("*")).alias("has_gap"),
        )
    )
    return variables.filter(col("bad_sum") | col("has_gap") | (col("n_repeats") > 0))
