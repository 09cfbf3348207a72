"""Queries on dictionaries and on the uncertain rows that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from offerloom.layouts import NAME_AND_PRICE
from offerloom.operators import dictionaries, tagged
from offerloom.operators.alternatives import (
    DEFAULT_PREFIXES,
    list_variables,
    uncertain_values,
)
from offerloom.operators.confidence import value_confidence
from offerloom.operators.dictionaries import ALTERNATIVE_KEY, VARIABLES_PER_BLOCK
from offerloom.plans.dictionaries import (
    DEFINITIONS_TABLE,
    add_texts,
    build_dictionary,
    format_stored_dictionaries,
    quarantine_table_name,
)
from offerloom.plans.merge import MergeSpec
from offerloom.queries.common_sql import (
    DEFINITIONS_CTE,
    IS_CONTRADICTORY,
    MERGED_OFFERS_CTE,
    UNIFORM_PROBABILITY_EXPR,
    SENTENCES_CTE,
)
from offerloom.sources.tables import read_table, read_tables
from offerloom.sources.warehouse import Warehouse


def merge_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a uniform probability dictionary for each cluster's conflicting names and prices."""
    return build_dictionary(
        Warehouse.scratch(spark), read_table(spark, data_dir, "offers")
    )


UNIFORM_DICTIONARY_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT 'offer_dict' AS dict_name, var, alt, attr, cluster_id, val, 1 / cnt AS prob,
    assignment || ':' || {UNIFORM_PROBABILITY_EXPR} AS altdef
FROM numbered WHERE cnt > 1
"""


def list_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in the merge dictionary."""
    spec = MergeSpec()
    values = uncertain_values(read_table(spark, data_dir, "offers"), spec.prefixes)
    dictionary = dictionaries.build_uniform_definitions(values, spec.dictionary)
    return dictionaries.list_dictionary(dictionary, spec.dictionary)


DICTIONARY_ENTRIES_SQL = f"SELECT altdef AS entry FROM ({UNIFORM_DICTIONARY_SQL})"


def export_dictionary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merge dictionary as definition text, in blocks of variables."""
    variables = list_variables(read_table(spark, data_dir, "offers"), DEFAULT_PREFIXES)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        {"dictionary_text": dictionaries.dictionary_text(variables, NAME_AND_PRICE)}
    )
    return warehouse.read("dictionary_text")


DICTIONARY_TEXT_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT attr, coalesce((varnum - 1) // {VARIABLES_PER_BLOCK}, 0) AS block_no,
    count(alt) AS n_entries,
    string_agg(assignment || ':' || {UNIFORM_PROBABILITY_EXPR}, ';' ORDER BY varnum, alt) AS vardef
FROM (VALUES ('p_name'), ('p_price')) attrs(attr)
LEFT JOIN (FROM numbered WHERE cnt > 1) USING (attr) GROUP BY attr, block_no
"""


def add_dictionary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the definition texts and return each entry with its count of rejected duplicates."""
    warehouse = Warehouse.scratch(spark)
    add_texts(warehouse, read_table(spark, data_dir, "dictionary_texts"))
    rejected_counts = (
        warehouse.read(quarantine_table_name(DEFINITIONS_TABLE))
        .groupBy(*ALTERNATIVE_KEY)
        .count()
    )
    n_rejected = coalesce("count", lit(0)).alias("n_refused")
    definitions = warehouse.read(DEFINITIONS_TABLE).join(
        rejected_counts, list(ALTERNATIVE_KEY), "left"
    )
    return definitions.select(*ALTERNATIVE_KEY, "prob", "text_id", "attr", n_rejected)


STORED_DEFINITIONS_SQL = f"""
WITH {DEFINITIONS_CTE}
SELECT dict_name, var, alt, prob, text_id, attr, n_refused FROM definitions
"""


def print_added_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the definition texts and return the stored dictionaries as formatted entries."""
    warehouse = Warehouse.scratch(spark)
    add_texts(warehouse, read_table(spark, data_dir, "dictionary_texts"))
    return format_stored_dictionaries(warehouse)


FORMATTED_DICTIONARIES_SQL = f"""
WITH {DEFINITIONS_CTE}
SELECT dict_name, row_number() OVER (PARTITION BY dict_name ORDER BY var, alt) AS entry_no,
    coalesce(var || '=' || alt || ':' || written, '') AS entry
FROM (SELECT DISTINCT dict_name FROM dictionary_texts) LEFT JOIN definitions USING (dict_name)
"""


def list_dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the definition texts into one row per segment, for inspection."""
    return dictionaries.split_definition_texts(
        read_table(spark, data_dir, "dictionary_texts")
    )


TEXT_SEGMENTS_SQL = f"WITH {DEFINITIONS_CTE} SELECT * FROM pieces"


def check_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables whose definitions do not form a valid probability distribution."""
    return dictionaries.find_invalid_variables(
        read_table(spark, data_dir, "dictionary_texts")
    )


INVALID_VARIABLES_SQL = f"""
WITH {DEFINITIONS_CTE}
SELECT dict_name, var, count(*) AS n_alts, sum(n_refused)::BIGINT AS n_repeats,
    sum(prob) AS total_prob, abs(sum(written::DECIMAL(38, 25)) - 1) > 0.000001 AS bad_sum,
    max(alt) <> count(*) AS has_gap
FROM definitions GROUP BY dict_name, var HAVING bad_sum OR has_gap OR n_repeats > 0
"""


def check_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose sentence is unparseable, contradictory or undefined in their dictionary."""
    values, texts = read_tables(spark, data_dir, "tagged_values", "dictionary_texts")
    return tagged.faulty_sentences(values, dictionaries.parse_definitions(texts))


INVALID_SENTENCES_SQL = f"""
WITH {DEFINITIONS_CTE}, {SENTENCES_CTE},
known AS (SELECT dict_name, list(var || '=' || alt) AS defined FROM definitions GROUP BY dict_name)
SELECT dict_name, cluster_id, attr, val, sentence,
    CASE WHEN assignments IS NULL THEN 'unreadable' WHEN {IS_CONTRADICTORY} THEN 'contradictory'
        WHEN NOT list_has_all(coalesce(defined, []), assignments) THEN 'undefined' END AS fault,
    n_rows
FROM sentences LEFT JOIN known USING (dict_name) WHERE fault IS NOT NULL
"""


def join_tagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uncertain names and prices per cluster, dropping contradictory combinations."""
    return tagged.join_tagged(
        read_table(spark, data_dir, "tagged_values"), NAME_AND_PRICE
    )


JOINED_TAGGED_VALUES_SQL = f"""
WITH {SENTENCES_CTE},
readable AS (FROM sentences WHERE assignments IS NOT NULL),
records AS (
    SELECT dict_name, cluster_id, n.val AS p_name, p.val AS p_price,
        list_distinct(list_concat(n.assignments, p.assignments)) AS assignments
    FROM (FROM readable WHERE attr = 'p_name') n
    FULL JOIN (FROM readable WHERE attr = 'p_price') p USING (dict_name, cluster_id))
SELECT DISTINCT dict_name, cluster_id, p_name, p_price,
    coalesce(list_aggregate([s[2] FOR s IN list_sort(
        [[split_part(a, '=', 1), a] FOR a IN assignments])], 'string_agg', '&'), '1') AS sentence
FROM records WHERE NOT {IS_CONTRADICTORY}
"""


def tagged_value_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact probability of each uncertain value, even when its rows share variables."""
    values, texts = read_tables(spark, data_dir, "tagged_values", "dictionary_texts")
    return value_confidence(values, dictionaries.parse_definitions(texts))
