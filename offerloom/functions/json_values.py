"""Strict JSON parsing.

Spark's parsers ignore anything after the first value, which would silently drop the second of two
concatenated offers. To detect this, the input is wrapped in an envelope that ends with a sentinel,
and the result is only accepted if the parser reaches that sentinel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

_END_SENTINEL = "end_of_embedded_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json_struct(
    text: Column, schema: str, predicate: Callable[[Column], Column]
) -> Column:
    """Parse one JSON object as a struct; null unless it satisfies ``schema`` and ``predicate``."""
    envelope = from_json(
        concat(lit('{"value":'), text, lit(f',"{_END_SENTINEL}":true}}')),
        f"value struct<{schema}>, {_END_SENTINEL} boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_well_formed = parsed[_END_SENTINEL] & parsed["unreadable"].isNull()
        return when(is_well_formed & predicate(parsed["value"]), parsed["value"])

    return evaluate_once(envelope, unwrap_if_valid)


def parse_json_map(text: Column) -> Column:
    """Parse one JSON object as a map of field name to variant; null for any other input.

    Slower than :func:`parse_json_struct`, but needs no schema and preserves each field's JSON type.
    """
    elements = try_parse_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    )
    objects = elements.try_cast("array<map<string,variant>>")
    return evaluate_once(
        objects,
        lambda parsed: when(get(parsed, 1)[_END_SENTINEL].isNotNull(), get(parsed, 0)),
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    first_char = substring(to_json(value), 1, 1)
    # A number that overflows a double is serialized as the quoted string "Infinity".
    return (
        when((first_char == '"') & (schema_of_variant(value) == "STRING"), "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def to_id(text: Column) -> Column:
    """Cast the text of a quoted or unquoted JSON integer to a 64-bit id; null for other input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def is_id(value: Column) -> Column:
    """Check whether a variant holds a valid id.

    The type check is needed because ``12.0`` would look like an integer once cast to a string.
    """
    has_id_type = schema_of_variant(value).isin("BIGINT", "STRING")
    return has_id_type & to_id(value.try_cast("string")).isNotNull()


def pairs_to_text(text: Column) -> Column:
    """Return the JSON text if it is a non-empty object, otherwise null."""
    return when(text.rlike(r'\A\{\s*"'), text)


def pair_count(text: Column) -> Column:
    """Count the key-value pairs in a JSON object string; 0 for null."""
    return coalesce(array_size(json_object_keys(text)), lit(0)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive column, evaluating it once even if referenced repeatedly."""
    return get(transform(array(value), func), 0)
