"""Normalization and tokenization of offer text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    translate,
    trim,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F. Spark's default trim only removes ' '.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_tokens(text: Column) -> Column:
    """Extract the distinct ASCII alphanumeric tokens, lowercased."""
    return array_distinct(regexp_extract_all(lower_ascii(text), lit("[a-z0-9]+"), 0))


def words(text: Column) -> Column:
    """Extract the distinct lowercase words in any Unicode script; empty array for null input."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def unbracket(value: Column) -> Column:
    """Strip the brackets and padding from a property value: ``[ Lamp ]`` becomes ``Lamp``.

    Only the opening bracket is checked; if it is present, the last character is always removed.
    Values without an opening bracket are returned unchanged, with no trimming.
    """
    return when(
        value.startswith("["), strip(_strip_first_and_last_char(value))
    ).otherwise(value)


def unpack_list(value: Column) -> Column:
    """Split a list serialized as ``[a, b]``, preserving whitespace and empty elements."""
    return split(_strip_first_and_last_char(value), ", ", -1)


def _strip_first_and_last_char(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)
