"""Probabilistic merge: model conflicting values as alternatives of random variables.

Offers in a cluster describe the same product but may conflict on an attribute. All values are
retained. Each conflicting attribute of a cluster gets a variable with one alternative per distinct
value, and each merged record is tagged with the sentence (condition) under which it is true.

Attributes are unpivoted into ``(attr, cluster_id, val)`` rows and processed together, so the offers
are scanned once and the number of shuffles doesn't grow with the number of attributes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from offerloom.functions.sentences import assignment, format_sentence
from offerloom.operators.numbering import number_rows, renumber_rows
from offerloom.operators.skew import (
    combine_sides,
    lookup_join,
    filter_by_batch_keys,
    union_all,
)
from offerloom.sources.scratch import materialize

# The attributes merged by default, mapped to their variable name prefixes.
DEFAULT_PREFIXES = {"p_name": "pn", "p_price": "pp"}
CATALOG_PREFIXES = {"title": "pt", "brand": "pb", "price": "pp"}

VARIABLE_KEY = ("attr", "cluster_id")
VALUE_KEY = (*VARIABLE_KEY, "val")
NUMBERED_COLUMNS = (*VALUE_KEY, "value_key", "cnt", "varnum", "alt")


def validate_prefixes(prefixes: Mapping[str, str]) -> None:
    """Reject prefixes that could produce duplicate variable names or names invalid in a sentence."""
    if not prefixes:
        raise ValueError("a merge needs at least one attribute")
    invalid = [
        prefix for prefix in prefixes.values() if not re.fullmatch("[a-z]+", prefix)
    ]
    if invalid:
        raise ValueError(f"prefixes must be letters a to z, without digits: {invalid}")
    if len(set(prefixes.values())) < len(prefixes):
        raise ValueError(f"each attribute needs a prefix of its own: {dict(prefixes)}")


def unpivot_attributes(
    offers: DataFrame, attrs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot offers into one ``(cluster_id, attr, val)`` row per offer and attribute.

    Nulls are dropped and empty strings are kept. If the attribute types differ, all values are
    cast to string.
    """
    columns = {attr: col(attr) for attr in attrs}
    if len({data_type for _, data_type in offers.select(*columns).dtypes}) > 1:
        columns = {attr: column.cast("string") for attr, column in columns.items()}
    # Unlike ``unpivot``, a generator lets Spark reuse the shuffles above it within one plan.
    structs = [
        struct(lit(attr).alias("attr"), columns[attr].alias("val")) for attr in columns
    ]
    return offers.select("cluster_id", *keep, inline(array(*structs))).filter(
        isnotnull("val")
    )


def distinct_values(offers: DataFrame, attrs: Iterable[str]) -> DataFrame:
    """Return the distinct values per cluster and attribute, using exact comparison."""
    return unpivot_attributes(offers, attrs).select(*VALUE_KEY).distinct()


def count_value_support(offers: DataFrame, attrs: Iterable[str]) -> DataFrame:
    """Return each distinct value with ``support``, the number of distinct offer keys that have it."""
    unpivoted = unpivot_attributes(offers, attrs, keep=["offer_key"])
    return unpivoted.groupBy(*VALUE_KEY).agg(
        count_distinct("offer_key").alias("support")
    )


def conflict_counts(values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``(attr, cluster_id)`` groups with multiple values and their count ``cnt``."""
    counts = values.groupBy(*VARIABLE_KEY).agg(count("*").alias("cnt"), *extra_aggs)
    return counts.filter(col("cnt") > 1)


def count_values(
    values: DataFrame, count_columns: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Count values per cluster; ``count_columns`` maps each attribute to its output column."""
    attr_counts = [
        count_if(col("attr") == attr).alias(name)
        for attr, name in count_columns.items()
    ]
    return values.groupBy("cluster_id").agg(*attr_counts, *extra_aggs)


def number_values(values: DataFrame) -> DataFrame:
    """Add ``value_key``, which numbers each attribute's values by cluster and then byte order."""
    return number_rows(values, "value_key", ["cluster_id", "val"], within=["attr"])


def number_variables(conflicts: DataFrame) -> DataFrame:
    """Add ``varnum``, which numbers each attribute's conflicts by cluster."""
    return number_rows(conflicts, "varnum", ["cluster_id"], within=["attr"])


def number_alternatives(values: DataFrame) -> DataFrame:
    """Add ``value_key`` and ``cnt``, plus ``varnum`` and ``alt`` for conflicting values.

    A cluster's values have consecutive keys, so ``alt`` is computed as an offset from the first key.
    This avoids a window partitioned by cluster, which could be arbitrarily large.
    """
    numbered = number_values(values)
    conflicts = conflict_counts(numbered, F.min("value_key").alias("_first_key"))
    variables = renumber_rows(conflicts, "varnum", "_first_key", within=["attr"])
    return (
        lookup_join(numbered, variables, VARIABLE_KEY, "left")
        .withColumn("alt", col("value_key") - col("_first_key") + 1)
        .fillna({"cnt": 1})
        .select(*NUMBERED_COLUMNS)
    )


def get_high_water_marks(numbered: DataFrame) -> dict[str, list[int]]:
    """Return the maximum ``value_key`` and ``varnum`` for each attribute that has values."""
    max_rows = (
        numbered.groupBy("attr").agg(F.max("value_key"), F.max("varnum")).collect()
    )
    return {attr: [value_key, varnum or 0] for attr, value_key, varnum in max_rows}


def extend_alternatives(
    existing: DataFrame,
    values: DataFrame,
    high_water_marks: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Return all numbered values, existing and new, for the clusters that gain a value.

    ``values`` must be materialized, and ``existing`` holds the stored values of the same clusters.
    Stored values keep their numbers, so previously issued sentences keep their meaning. New keys
    and variables continue from the high-water marks of the whole stored table (see
    :func:`get_high_water_marks`), and new alternatives from their variable's last alternative.
    """
    existing = materialize(existing.select(*NUMBERED_COLUMNS))
    new_values = number_values(values.join(existing, list(VALUE_KEY), "left_anti"))
    affected = filter_by_batch_keys(existing, new_values, ["cluster_id"])
    combined = materialize(
        union_all([affected, new_values.withColumnRenamed("value_key", "_new_no")])
    )

    conflicts = materialize(
        conflict_counts(
            combined,
            count("value_key").alias("_n_stored"),
            F.max("varnum").alias("_stored_varnum"),
            F.min("_new_no").alias("_first_new"),
        )
    )
    is_new_variable = isnull("_stored_varnum")
    new_variables = renumber_rows(
        conflicts.filter(is_new_variable), "varnum", "_first_new", within=["attr"]
    )
    variables = union_all([conflicts.filter(~is_new_variable), new_variables])
    offsets = lit([0, 0])
    for attr, numbers in high_water_marks.items():
        offsets = when(col("attr") == attr, lit(list(numbers))).otherwise(offsets)
    new_alt = col("_n_stored") + col("_new_no") - col("_first_new") + 1
    numbers = {
        "value_key": coalesce("value_key", offsets[0] + col("_new_no")),
        "varnum": coalesce("_stored_varnum", offsets[1] + col("varnum")),
        "alt": when(col("cnt") > 1, coalesce("alt", new_alt, lit(1))),
    }
    return (
        lookup_join(combined.drop("cnt", "varnum"), variables, VARIABLE_KEY, "left")
        .fillna({"cnt": 1})
        .withColumns(numbers)
        .select(*NUMBERED_COLUMNS)
    )


def name_variables(numbered: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Add ``var``, the attribute's prefix followed by ``varnum``, e.g. ``pn7``."""
    prefix_map = create_map(*(lit(text) for pair in prefixes.items() for text in pair))
    return numbered.withColumn("var", concat(prefix_map[col("attr")], col("varnum")))


def list_variables(offers: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Return the variables a merge would create, without sorting the values."""
    validate_prefixes(prefixes)
    conflicts = conflict_counts(distinct_values(offers, prefixes))
    return name_variables(number_variables(conflicts), prefixes)


def tag_sentences(numbered: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Add ``var`` and ``sentence``: the value's assignment, or '1' if there is no conflict."""
    sentence = format_sentence(assignment(col("var"), col("alt")))
    return name_variables(numbered, prefixes).withColumn("sentence", sentence)


def uncertain_values(offers: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Return every distinct attribute value, numbered and tagged with its sentence."""
    validate_prefixes(prefixes)
    return tag_sentences(
        number_alternatives(distinct_values(offers, prefixes)), prefixes
    )


def filter_conflicting_values(values: DataFrame) -> DataFrame:
    """Keep the numbered values that are alternatives of a variable."""
    return values.filter(isnotnull("varnum"))


def extract_variables(values: DataFrame) -> DataFrame:
    """Return one ``(attr, cluster_id, cnt, varnum, var)`` row per variable in the tagged values."""
    return values.filter(col("alt") == 1).select(*VARIABLE_KEY, "cnt", "varnum", "var")


def filter_clusters_below(df: DataFrame, upper_bound: int | None) -> DataFrame:
    """Keep rows with ``cluster_id < upper_bound``, or all rows if the bound is ``None``."""
    return df if upper_bound is None else df.filter(col("cluster_id") < upper_bound)


def combine_attributes(values: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Build one merged record, with its sentence, per combination of a cluster's tagged values.

    An attribute without values is null and is omitted from the sentence.
    """
    condition = assignment(col("var"), col("alt")).alias("condition")
    combined = combine_sides(
        values.select(*VALUE_KEY, condition), ["cluster_id"], "attr", attrs
    )
    return combined.select(
        "cluster_id",
        *(col(attr)["val"].alias(attr) for attr in attrs),
        format_sentence(*(col(attr)["condition"] for attr in attrs)).alias("sentence"),
    )


def compute_merge_sizes(
    values: DataFrame, count_columns: Mapping[str, str]
) -> DataFrame:
    """Extend :func:`count_values` with ``merged_rows``, each cluster's merged record count."""
    merged_rows = lit(1).cast("decimal(38,0)")
    for name in count_columns.values():
        merged_rows = merged_rows * greatest(name, lit(1))
    return count_values(values, count_columns).withColumn("merged_rows", merged_rows)


def find_oversized_clusters(
    values: DataFrame, count_columns: Mapping[str, str], limit: int
) -> DataFrame:
    """Return clusters that would produce more than ``limit`` records, with their output share."""
    sizes = materialize(compute_merge_sizes(values, count_columns))
    merged_rows = col("merged_rows")
    total = sizes.agg(F.sum(merged_rows).cast("double")).scalar()
    return sizes.filter(merged_rows > limit).withColumn(
        "output_share", merged_rows.cast("double") / total
    )
