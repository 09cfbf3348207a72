"""Lookups in an offer's arrays of objects, such as ``[{"/name": "[Lamp]"}, {"/sku": "[A1]"}]``.

Each array is flattened once into parallel key and value arrays. Every label lookup is then an array
search that runs in generated code, regardless of the number of labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    flatten,
    get,
    map_entries,
    map_keys,
    map_values,
    struct,
    transform,
)

from offerloom.functions.text import unbracket, unpack_list


def property_key(label: str) -> str:
    """Return the JSON key for a property label."""
    return f"/{label}"


def all_keys(objects: Column) -> Column:
    """Return the keys of all objects in order; null if the array or any element is null."""
    return flatten(transform(objects, map_keys))


def all_values(objects: Column) -> Column:
    """Return the values of all objects, in the same order as :func:`all_keys`."""
    return flatten(transform(objects, map_values))


def first_property(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the raw value for the first occurrence of ``key``; null if it is missing."""
    return get(values, (array_position(keys, key) - 1).cast("int"))


def resolve_property(keys: Column, values: Column, label: str) -> Column:
    """Return the first value for a property label, with its brackets stripped."""
    return unbracket(first_property(keys, values, property_key(label)))


def extract_identifier_pairs(objects: Column) -> Column:
    """Extract all ``(id_type, id_val)`` pairs from packed identifiers, including duplicates."""

    def unpack_entry(entry: Column) -> Column:
        return transform(
            unpack_list(entry["value"]),
            lambda id_val: struct(
                entry["key"].alias("id_type"), id_val.alias("id_val")
            ),
        )

    return flatten(transform(flatten(transform(objects, map_entries)), unpack_entry))
