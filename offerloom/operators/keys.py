"""Surrogate key assignment for v1 offers, and row selection by line number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc_nulls_last, lit, row_number

from offerloom.layouts import NATURAL_KEY, property_columns
from offerloom.operators.numbering import number_rows
from offerloom.operators.skew import lookup_join, union_all
from offerloom.sources.scratch import materialize


def assign_keys(offers: DataFrame) -> DataFrame:
    """Return ``(offer_key, url, node_id)``, mapping each natural key to its first line number."""
    first_lines = offers.groupBy(*NATURAL_KEY).agg(F.min("line_no").alias("offer_key"))
    return first_lines.select("offer_key", *NATURAL_KEY)


def add_offer_keys(offers: DataFrame) -> DataFrame:
    """Add ``offer_key`` to each offer, as defined by :func:`assign_keys`.

    Reads ``offers`` twice, so materialize it first. Most natural keys occur once and use their own
    line number as the surrogate key, so only duplicates need a lookup.
    """
    duplicate_keys = (
        offers.groupBy(*NATURAL_KEY)
        .agg(F.min("line_no").alias("offer_key"), F.count("*").alias("_lines"))
        .filter(col("_lines") > 1)
        .drop("_lines")
    )
    keyed_offers = lookup_join(offers, materialize(duplicate_keys), NATURAL_KEY, "left")
    return keyed_offers.withColumn("offer_key", coalesce("offer_key", "line_no"))


def build_key_rows(keyed_offers: DataFrame) -> DataFrame:
    """Build the key table rows from the output of :func:`add_offer_keys`."""
    return keyed_offers.filter(col("offer_key") == col("line_no")).select(
        "offer_key", *NATURAL_KEY
    )


def split_known_and_new_keys(
    offers: DataFrame, known_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return known keys with their stored ``offer_key``, and new keys as in :func:`assign_keys`."""
    all_keys = materialize(
        union_all([offers.select("line_no", *NATURAL_KEY), known_keys])
        .groupBy(*NATURAL_KEY)
        .agg(
            coalesce(F.min("offer_key"), F.min("line_no")).alias("offer_key"),
            (F.count("offer_key") > 0).alias("is_known"),
        )
    )
    columns = ["offer_key", *NATURAL_KEY]
    is_known = col("is_known")
    return all_keys.filter(is_known).select(*columns), all_keys.filter(
        ~is_known
    ).select(*columns)


def renumber_keys_after(keys: DataFrame, max_key: int) -> DataFrame:
    """Renumber surrogate keys consecutively from ``max_key + 1``, preserving their order."""
    numbered = number_rows(keys, "_position", ["offer_key", *NATURAL_KEY])
    return numbered.select(
        (col("_position") + max_key).alias("offer_key"), *NATURAL_KEY
    )


def attach_keys(
    offers: DataFrame,
    keys: DataFrame,
    labels: Sequence[str],
    keep_line_no: bool = False,
) -> DataFrame:
    """Join offers to the key table and apply :func:`build_offer_rows`."""
    return build_offer_rows(
        lookup_join(offers, keys, NATURAL_KEY), labels, keep_line_no
    )


def build_offer_rows(
    keyed_offers: DataFrame, labels: Sequence[str], keep_line_no: bool = False
) -> DataFrame:
    """Project keyed offers to the v1 offer table schema, keeping duplicates.

    ``prop`` is part of the table's existing schema and is always null.
    """
    return keyed_offers.select(
        "offer_key",
        "cluster_id",
        lit(None).cast("string").alias("prop"),
        *property_columns(labels),
        *(["line_no"] if keep_line_no else []),
    )


def take_first_lines(lines: DataFrame, max_lines: int | None) -> DataFrame:
    """Return the first ``max_lines`` lines by ``line_no``, or all lines if it is ``None``.

    Line numbers may have gaps. A sorted ``limit`` would send the selected lines through a single
    task, so this ranks only the line numbers and applies a filter that is pushed down to the scan.
    """
    if max_lines is None:
        return lines
    if max_lines < 0:
        raise ValueError(f"the cap must not be negative: {max_lines}")
    count, min_line_no, max_line_no = lines.agg(
        F.count("*"), F.min("line_no"), F.max("line_no")
    ).first()
    if count <= max_lines:
        return lines
    if max_line_no - min_line_no + 1 == count or max_lines == 0:
        return lines.filter(col("line_no") < min_line_no + max_lines)
    ranked = number_rows(lines.select("line_no"), "_position", ["line_no"])
    cutoff_line_no = ranked.filter(col("_position") == max_lines).first()["line_no"]
    return lines.filter(col("line_no") <= cutoff_line_no)


def compute_batch_boundaries(lines: DataFrame, batch_size: int) -> list[int]:
    """Return the last ``line_no`` of each batch of ``batch_size`` lines, in ascending order."""
    if batch_size < 1:
        raise ValueError(f"a batch needs at least one line: {batch_size}")
    ranked = number_rows(lines.select("line_no"), "_position", ["line_no"])
    batches = ranked.groupBy(ceil(col("_position") / batch_size))
    return sorted(
        row["end"] for row in batches.agg(F.max("line_no").alias("end")).collect()
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating null as the oldest version.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *(desc_nulls_last(name) for name in version_cols)
    )
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")
