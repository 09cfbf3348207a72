"""Column expressions for the sentences and dictionary entries used by uncertain tables.

An *assignment* such as ``pn7=2`` means that the random variable ``pn7`` takes its second
alternative. A *sentence* is the condition under which a row exists: assignments joined by ``&``,
or ``1`` for always true. A parsed sentence is an array of assignments, where the empty array is
always true. A dictionary *entry* such as ``pn7=2:0.25`` gives an assignment's probability.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_char,
    transform,
    when,
)

from offerloom.functions.text import WHITE_SPACE

TRUE_SENTENCE = "1"
ENTRY_SEPARATOR = ";"
PROBABILITY_DECIMALS = 20

_ASSIGNMENT_PATTERN = "[a-z]+[0-9]+=[1-9][0-9]{0,8}"


def assignment(var: Column, alt: Column) -> Column:
    """Format an assignment as ``var=alt``; null if the value has no variable."""
    return concat(var, lit("="), alt.cast("string"))


def variable_of(text: Column) -> Column:
    """Extract the variable name from an assignment or entry."""
    return substring_index(text, "=", 1)


def extract_alternative(text: Column) -> Column:
    """Extract the alternative number from an assignment or entry."""
    return substring_index(substring_index(text, ":", 1), "=", -1).try_cast("long")


def format_sentence(*assignments: Column) -> Column:
    """Format assignments, or arrays of assignments, as a conjunction, skipping nulls."""
    return coalesce(nullif(concat_ws("&", *assignments), lit("")), lit(TRUE_SENTENCE))


def read_sentence(text: Column) -> Column:
    """Parse a sentence into its distinct assignments; null if it is malformed."""
    is_conjunction = text.rlike(
        rf"\A{_ASSIGNMENT_PATTERN}(?: *& *{_ASSIGNMENT_PATTERN})*+\z"
    )
    return when(text == TRUE_SENTENCE, _empty_assignments()).when(
        is_conjunction, array_distinct(split(replace(text, lit(" ")), "&"))
    )


def conjoin(left: Column, right: Column) -> Column:
    """Union the assignments of two sentences and sort by variable, treating null as empty."""
    combined = array_union(
        coalesce(left, _empty_assignments()), coalesce(right, _empty_assignments())
    )
    by_variable = transform(
        combined, lambda text: struct(variable_of(text), text.alias("text"))
    )
    return sort_array(by_variable)["text"]


def is_contradictory(assignments: Column) -> Column:
    """Check whether deduplicated assignments give any variable more than one alternative."""
    return size(array_distinct(transform(assignments, variable_of))) < size(assignments)


def uniform_probability(count: Column) -> Column:
    """Return the probability of each of ``count`` equally likely alternatives."""
    return lit(1.0) / count


def uniform_entry(var: Column, alt: Column, count: Column) -> Column:
    """Format a dictionary entry with probability ``1 / count``, rounded half up."""
    # These operand precisions give the quotient a scale of exactly 20, avoiding double rounding.
    quotient = lit(1).cast("decimal(1,0)") / count.cast(
        f"decimal({PROBABILITY_DECIMALS - 1},0)"
    )
    formatted = to_char(quotient, lit("0." + "0" * PROBABILITY_DECIMALS))
    return concat(assignment(var, alt), lit(":"), formatted)


def split_definitions(definitions: Column) -> Column:
    """Split a definition string on the entry separator and any whitespace that follows it."""
    return split(definitions, f"{ENTRY_SEPARATOR}[{WHITE_SPACE}]*", -1)


def is_entry(text: Column) -> Column:
    """Check whether the entire string is a single well-formed dictionary entry."""
    return text.rlike(rf"\A{_ASSIGNMENT_PATTERN}:[0-9]+(\.[0-9]+)?\z")


def extract_probability(entry: Column) -> Column:
    """Extract an entry's probability as an unparsed string."""
    return substring_index(entry, ":", -1)


def _empty_assignments() -> Column:
    return array().cast("array<string>")
