"""Database-style integrity constraints, implemented as checks that return the violating rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from offerloom.operators.parsing import good_lines, parse_v1, parse_v2
from offerloom.operators.skew import lookup_join, union_all

MAX_ERROR_EXAMPLES = 3


class IntegrityError(ValueError):
    """Raised when rows violate a constraint that must hold before a job writes its output."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`IntegrityError` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def count_and_checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum of the rows."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return count, int(checksum or 0)


def compute_fingerprint(df: DataFrame) -> str:
    """Format the result of :func:`count_and_checksum` as a short string."""
    count, checksum = count_and_checksum(df)
    return f"{count} rows, checksum {checksum}"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.filter(reduce(or_, map(isnull, columns)))


def check_unique(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count ``n`` and any extra aggregates."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n"), *extra_aggs)
        .filter(col("n") > 1)
    )


def require_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise :class:`IntegrityError` if any key is duplicated or contains a null."""
    require_no_violations(
        check_not_null(df.select(*key_cols), key_cols),
        f"the key {list(key_cols)} has nulls",
    )
    require_no_violations(
        check_unique(df, key_cols), f"the key {list(key_cols)} is repeated"
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` has no matching parent."""
    return lookup_join(
        children,
        parents.select(col(parent_key).alias(foreign_key)),
        [foreign_key],
        "left_anti",
    )


def find_duplicate_keys(v1_lines: DataFrame, v2_lines: DataFrame) -> DataFrame:
    """Find duplicate values in the input lines for each target table's primary key."""

    def build_key(name: str, offer_id: Column, part1: Column, part2: Column) -> Column:
        return struct(lit(name), offer_id, part1, part2).cast(
            "struct<key_name:string,id:bigint,part1:string,part2:string>"
        )

    null, offer_id = lit(None), col("id")
    v1_keys = array(build_key("v1_pair", null, col("url"), col("node_id")))
    identifier_keys = transform(
        "identifiers",
        lambda pair: build_key(
            "v2_identifier", offer_id, pair["id_type"], pair["id_val"]
        ),
    )
    v2_keys = array_append(identifier_keys, build_key("v2_id", offer_id, null, null))
    is_usable_v2 = isnull("fault") | (col("fault") == "repeated_identifier")
    occurrences = union_all(
        [
            good_lines(parse_v1(v1_lines)).select("line_no", inline(v1_keys)),
            parse_v2(v2_lines).filter(is_usable_v2).select("line_no", inline(v2_keys)),
        ]
    )
    return check_unique(
        occurrences,
        ["key_name", "id", "part1", "part2"],
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def find_broken_references(
    offers: DataFrame, keys: DataFrame, catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return ``(problem, id, n_rows)`` for orphaned foreign keys and unreferenced v1 keys.

    A single aggregation over the parent and child keys replaces three anti joins.
    """

    def select_tagged_keys(
        df: DataFrame, key_col: str, layout: str, is_parent: bool
    ) -> DataFrame:
        return df.select(
            lit(layout).alias("layout"),
            col(key_col).alias("id"),
            lit(is_parent).alias("parent"),
        )

    tagged_keys = union_all(
        [
            select_tagged_keys(keys, "offer_key", "v1", is_parent=True),
            select_tagged_keys(offers, "offer_key", "v1", is_parent=False),
            select_tagged_keys(catalog, "id", "v2", is_parent=True),
            select_tagged_keys(identifiers, "prod_id", "v2", is_parent=False),
        ]
    )
    is_v1 = col("layout") == "v1"
    has_no_parent = ~bool_or("parent")
    problem = (
        when(is_v1 & has_no_parent, "offer_without_key")
        .when(is_v1 & bool_and("parent"), "key_without_offer")
        .when(has_no_parent, "identifier_without_offer")
    )
    return (
        tagged_keys.groupBy("layout", "id")
        .agg(problem.alias("problem"), F.count("*").alias("n_rows"))
        .filter(isnotnull("problem"))
        .select("problem", "id", "n_rows")
    )
