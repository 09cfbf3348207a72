"""Consecutive row numbering and ranking for tables too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from offerloom.operators.skew import lookup_join
from offerloom.sources.scratch import materialize

ROW_ID = "_row_id"
ROW_OFFSET = "_shift"

# Maximum number of rows per window partition in :func:`renumber_rows`.
POSITIONS_PER_BLOCK = 20_000


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, a 1-based row number ordered by ``order_by`` in each ``within`` group.

    Equivalent to ``row_number()`` without a window over the rows. They are range-partitioned,
    numbered per partition and offset by the sizes of the preceding partitions. The sorted rows are
    materialized first, so the numbers are stable across repeated reads and task retries.

    ``within`` is meant for low-cardinality columns, such as attribute names. The broadcast table
    has at most one row per shuffle partition plus one per group.
    """
    sort_cols = [*within, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), ROW_ID: monotonically_increasing_id()}
        )
    )
    return _apply_offsets(
        partitioned,
        broadcast(compute_run_offsets(partitioned, ["_range"], within)),
        output_col,
    )


def renumber_rows(
    df: DataFrame, output_col: str, position_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Renumber a subset of rows whose ``position_col`` was assigned by :func:`number_rows`.

    The original positions are dense and unique, so they give bounded-size blocks without a sort.
    """
    block_window = Window.partitionBy(*within, "_range").orderBy(position_col)
    partitioned = df.withColumn(
        "_range", floor(col(position_col) / POSITIONS_PER_BLOCK)
    )
    partitioned = partitioned.withColumn(ROW_ID, row_number().over(block_window))
    return _apply_offsets(
        partitioned, compute_run_offsets(partitioned, ["_range"], within), output_col
    )


def compute_run_offsets(
    df: DataFrame, run_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the offset that makes each run of consecutive row ids follow the preceding runs.

    A run holds the rows one task read or sorted, so the running total is over one row per task.
    """
    run_stats = df.groupBy(*within, *run_cols).agg(
        count("*").alias("_rows"), F.max(ROW_ID).alias("_last_id")
    )
    running_total = F.sum("_rows").over(Window.partitionBy(*within).orderBy(*run_cols))
    return run_stats.select(
        *within, *run_cols, (running_total - col("_last_id")).alias(ROW_OFFSET)
    )


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the rank by descending ``count_col``, with ties handled as in ``rank()``.

    Only the histogram is sorted. For counts, or products of two counts, it grows much more slowly
    than the data: producing ``k`` distinct counts takes about ``k * k / 2`` items.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("_rows"))
    running_total = F.sum("_rows").over(Window.orderBy(desc(count_col)))
    ranks = histogram.select(
        count_col, (running_total - col("_rows") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [count_col])


def _apply_offsets(
    partitioned: DataFrame, offsets: DataFrame, output_col: str
) -> DataFrame:
    joined = partitioned.join(offsets, offsets.drop(ROW_OFFSET).columns)
    original_cols = partitioned.drop("_range", ROW_ID).columns
    return joined.select(
        *original_cols, (col(ROW_ID) + col(ROW_OFFSET)).alias(output_col)
    )
