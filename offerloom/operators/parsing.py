"""Parse numbered JSON lines into flat offers and validate each line.

A line's ``fault`` is the first of these that applies, or null for a valid line:

``blank``                 empty or whitespace only
``malformed``             not exactly one JSON object
``missing_field``         a field of the layout is missing
``null_field``            a non-nullable field is null
``bad_id``                an id is not a 64-bit integer (quoted or unquoted)
``bad_list``              a list field is not a list of objects
``null_value``            a loaded property (v1) or an identifier (v2) is null
``repeated_identifier``   a v2 line contains a duplicate identifier
``repeated_id``           an earlier valid v2 line has the same id (:func:`find_duplicate_id_lines`)

Every line is parsed once with its layout's schema. Only non-conforming lines are parsed again, to
determine which of the first six faults applies; their fields are null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    min_by,
    size,
    struct,
    when,
)

from offerloom.functions.json_values import (
    is_id,
    parse_json_map,
    parse_json_struct,
    pairs_to_text,
    to_id,
    evaluate_once,
)
from offerloom.functions.properties import (
    all_keys,
    all_values,
    first_property,
    extract_identifier_pairs,
    property_key,
    resolve_property,
)
from offerloom.functions.text import strip
from offerloom.layouts import (
    CATALOG_COLUMNS,
    DEFAULT_LABELS,
    V1,
    V2,
    V2_TEXT_FIELDS,
    Layout,
    property_columns,
)
from offerloom.operators.skew import lookup_join
from offerloom.sources.scratch import materialize


def parse_v1(lines: DataFrame, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """Add ``fault``, ``url``, ``node_id``, ``cluster_id`` and the property arrays to v1 lines.

    ``property_keys`` and ``property_values`` hold the identifiers followed by the schema.org
    properties, which is the lookup order for a label.
    """
    return _build_v1_parser(tuple(labels)).apply(lines)


def pivot_properties(
    parsed: DataFrame, labels: Sequence[str] = DEFAULT_LABELS
) -> DataFrame:
    """Replace the property arrays with one ``p_<label>`` column per label."""
    properties = dict(zip(property_columns(labels), map(_extract_property, labels)))
    return parsed.withColumns(properties).drop("property_keys", "property_values")


def flatten_v1(lines: DataFrame, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """Parse v1 lines into ``fault``, the offer fields and one column per label."""
    return pivot_properties(parse_v1(lines, labels), labels)


def parse_names_and_prices(lines: DataFrame) -> DataFrame:
    """Return valid v1 lines with only the name and price properties that a default merge needs."""
    return pivot_properties(good_lines(parse_v1(lines)), ("name", "price"))


def parse_v2(lines: DataFrame) -> DataFrame:
    """Add ``fault``, the catalog columns and the ``identifiers`` array to v2 lines."""
    return _build_v2_parser().apply(lines)


PARSERS = {"v1": parse_v1, "v2": parse_v2}


def find_duplicate_id_lines(parsed: DataFrame) -> DataFrame:
    """Return ``(line_no, fault)`` for all valid v2 lines except the first for each id.

    Reads ``parsed`` twice, so materialize it first. Only duplicate ids are joined back.
    """
    ids = good_lines(parsed).select("id", "line_no")
    duplicate_ids = (
        ids.groupBy("id")
        .agg(F.min("line_no").alias("_first_line"), count("*").alias("_lines"))
        .filter(col("_lines") > 1)
    )
    duplicate_lines = lookup_join(ids, duplicate_ids, ["id"]).filter(
        col("line_no") > col("_first_line")
    )
    return duplicate_lines.select("line_no", lit("repeated_id").alias("fault"))


def add_faults(parsed: DataFrame, faults: DataFrame) -> DataFrame:
    """Merge ``(line_no, fault)`` rows into the parsed lines; existing faults take precedence."""
    joined = parsed.join(faults.toDF("line_no", "_fault"), "line_no", "left")
    return joined.withColumn("fault", coalesce("fault", "_fault")).drop("_fault")


def validate_json(lines: DataFrame, layout: str) -> DataFrame:
    """Return ``(line_no, file_name, fault)`` for every line that a load would reject."""
    parsed = PARSERS[layout](lines)
    if layout == "v2":
        parsed = materialize(parsed.select("line_no", "file_name", "id", "fault"))
        parsed = add_faults(parsed, find_duplicate_id_lines(parsed))
    return parsed.filter(isnotnull("fault")).select("line_no", "file_name", "fault")


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed.filter(isnull("fault")).drop("fault", "json_line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return quarantine rows with each invalid line's location, fault and raw text."""
    return parsed.filter(isnotnull("fault")).select(
        "line_no", "file_name", "fault", "json_line"
    )


def project_offers_v2(offers: DataFrame) -> DataFrame:
    """Select the columns of the v2 offer table."""
    return offers.select(*CATALOG_COLUMNS)


def explode_identifiers(offers: DataFrame) -> DataFrame:
    """Explode identifiers into v2 identifier table rows: ``(prod_id, id_type, id_val)``."""
    return offers.select(col("id").alias("prod_id"), inline("identifiers"))


def summarize_file_validity(parsed: DataFrame) -> DataFrame:
    """Return each file's total and invalid line counts, first invalid line and overall validity.

    Line numbers must be consecutive within a file, as assigned by :func:`read_lines`.
    """
    bad_line_no = when(isnotnull("fault"), col("line_no"))
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count("fault").alias("n_bad"),
        (F.min(bad_line_no) - F.min("line_no") + 1).alias("first_bad_position"),
        min_by("fault", bad_line_no).alias("first_fault"),
        (count("fault") == 0).alias("loaded"),
    )


class _Parser(NamedTuple):
    """Column expressions that parse a layout, built once and reused for every streaming batch."""

    line: Column
    fields: dict[str, Column]
    fault: Column

    def apply(self, lines: DataFrame) -> DataFrame:
        # Emit the new columns from a single-row generator to block predicate pushdown. A filter
        # pushed into the projections would parse the line again for each field it references.
        result = struct(self.fault.alias("fault"), *self.fields)
        parsed = lines.withColumn("_line", self.line).withColumns(self.fields)
        return parsed.select(*lines.columns, inline(array(result)))


@cache
def _build_v1_parser(labels: tuple[str, ...]) -> _Parser:
    line = col("_line")
    keys = col("property_keys")
    values = col("property_values")
    list_fields = [line[name] for name in V1.lists]
    fields = {
        "url": line["url"],
        "node_id": line["nodeID"],
        "cluster_id": line["cluster_id"].cast("long"),
        "property_keys": concat(*map(all_keys, list_fields)),
        "property_values": concat(*map(all_values, list_fields)),
    }
    loaded_keys = [property_key(label) for label in labels]
    has_null_property = exists(values, isnull) & exists(
        keys,
        lambda key: key.isin(loaded_keys) & first_property(keys, values, key).isNull(),
    )
    fault = when(line.isNull(), _classify_schema_fault(V1)).when(
        has_null_property, "null_value"
    )
    return _Parser(_parse_conforming_line(V1), fields, fault)


@cache
def _build_v2_parser() -> _Parser:
    line = col("_line")
    identifiers = col("identifiers")
    fields = {
        **{name: line[name].cast("long") for name in V2.ids},
        **{name.lower(): line[name] for name in V2_TEXT_FIELDS},
        "keyvaluepairs": pairs_to_text(line["keyValuePairs"]),
        "identifiers": extract_identifier_pairs(line["identifiers"]),
    }
    fault = (
        when(line.isNull(), _classify_schema_fault(V2))
        .when(identifiers.isNull(), "null_value")
        .when(
            size(array_distinct(identifiers)) < size(identifiers), "repeated_identifier"
        )
    )
    return _Parser(_parse_conforming_line(V2), fields, fault)


@cache
def _extract_property(label: str) -> Column:
    return resolve_property(col("property_keys"), col("property_values"), label)


def _parse_conforming_line(layout: Layout) -> Column:
    """Parse the line into a struct, or null if its fields, ids or lists violate the layout."""
    json_line = col("json_line")

    def matches_layout(line: Column) -> Column:
        checks = [
            *(line[name].isNotNull() for name in layout.never_null),
            *(to_id(line[name]).isNotNull() for name in layout.ids),
            *(forall(line[name], isnotnull) for name in layout.lists),
        ]
        if layout.nullable:
            missing_fields = array_except(
                lit(list(layout.nullable)), json_object_keys(json_line)
            )
            checks.append(array_size(missing_fields) == 0)
        return reduce(and_, checks)

    return parse_json_struct(json_line, layout.schema, matches_layout)


def _classify_schema_fault(layout: Layout) -> Column:
    """Return the fault code for a line that does not conform to its layout."""
    json_line = col("json_line")

    def classify(json_map: Column) -> Column:
        def any_field_matches(
            names: Sequence[str], predicate: Callable[[Column], Column]
        ) -> Column:
            return exists(lit(list(names)), lambda name: predicate(json_map[name]))

        return (
            when(json_map.isNull(), "malformed")
            .when(any_field_matches(layout.fields, isnull), "missing_field")
            .when(any_field_matches(layout.never_null, is_variant_null), "null_field")
            .when(any_field_matches(layout.ids, lambda value: ~is_id(value)), "bad_id")
            .otherwise("bad_list")
        )

    return when(strip(json_line) == "", "blank").otherwise(
        evaluate_once(parse_json_map(json_line), classify)
    )
