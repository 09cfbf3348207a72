"""Jobs that build a dictionary from offers or add other teams' definition texts to stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from offerloom.operators.alternatives import uncertain_values
from offerloom.operators.dictionaries import (
    ALTERNATIVE_KEY,
    add_alternatives,
    create_dictionary,
    deduplicate_entries,
    format_dictionaries,
    parse_entries,
    split_definition_texts,
    build_uniform_definitions,
)
from offerloom.operators.skew import union_all
from offerloom.plans.merge import MergeSpec
from offerloom.sources.warehouse import Append, Replace, Warehouse

DEFINITIONS_TABLE = "definitions"


def build_dictionary(
    warehouse: Warehouse, offers: DataFrame, spec: MergeSpec = MergeSpec()
) -> DataFrame:
    """Overwrite a merge's dictionary without building its records, and return the new table.

    Alternatives are added to an empty dictionary one attribute at a time.
    """
    if spec.merged in warehouse:
        raise ValueError(
            f"{spec.merged} depends on this dictionary; run the merge again instead"
        )
    definitions = build_uniform_definitions(
        uncertain_values(offers, spec.prefixes), spec.dictionary
    )
    with warehouse.step() as update:
        written = update.write(spec.dictionary, Replace(definitions))
        # Commit the table only if all of its alternatives can be added.
        additions = (written.filter(col("attr") == attr) for attr in spec.prefixes)
        add_alternatives(create_dictionary(warehouse.spark), *additions)
    return warehouse.read(spec.dictionary)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table holding the pieces rejected from a definitions table."""
    return f"{table}_quarantine"


def names_table_name(table: str) -> str:
    """Return the name of the table listing the dictionaries in ``table``, including empty ones."""
    return f"{table}_dictionaries"


def format_stored_dictionaries(
    warehouse: Warehouse, dict_name: str | None = None, table: str = DEFINITIONS_TABLE
) -> DataFrame:
    """Return the numbered entries of one stored dictionary, or of all if ``dict_name`` is None."""
    dict_names = warehouse.read(names_table_name(table))
    definitions = warehouse.read(table)
    name_filter = lit(True) if dict_name is None else col("dict_name") == dict_name
    return format_dictionaries(
        dict_names.filter(name_filter), definitions.filter(name_filter)
    )


def add_texts(
    warehouse: Warehouse, texts: DataFrame, table: str = DEFINITIONS_TABLE
) -> None:
    """Add texts ``(text_id, dict_name, attr, vardef)`` to their dictionaries.

    Only the first entry for each alternative is kept, so stored rows are immutable. Later entries
    are quarantined as ``redefined``, and malformed pieces as ``broken``.
    """
    pieces = split_definition_texts(texts)
    entries = parse_entries(pieces)
    columns = [*ALTERNATIVE_KEY, "prob", "altdef", "text_id", "piece_no", "attr"]
    accepted = deduplicate_entries(entries).select(*columns)
    dict_names = texts.select("dict_name").distinct()
    if table in warehouse:
        existing = warehouse.read_matching(table, entries, ALTERNATIVE_KEY)
        accepted = accepted.join(existing, list(ALTERNATIVE_KEY), "left_anti")
        dict_names = dict_names.subtract(
            warehouse.read_matching(names_table_name(table), dict_names, ["dict_name"])
        )
    with warehouse.step() as update:
        update.write(names_table_name(table), Append(dict_names))
        accepted = update.write(table, Append(accepted))
        redefined = entries.join(accepted, ["text_id", "piece_no"], "left_anti")
        fault = when(col("is_entry"), "redefined").otherwise("broken")
        rejected = union_all([redefined, pieces.filter(~col("is_entry"))]).select(
            "text_id", "piece_no", *ALTERNATIVE_KEY, "piece", fault.alias("fault")
        )
        update.write(quarantine_table_name(table), Append(rejected))
