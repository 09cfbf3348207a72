"""Skew-resistant joins, aggregations and per-group Cartesian products."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize_with_metrics

# Approximate number of output rows per tile of a large group.
TILE_ROWS = 65_536

# Size limit for broadcasting batch keys, and the per-key overhead added to the size estimate.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
BYTES_PER_KEY = 32


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup ``table`` with one row per key.

    The join is null-safe. Null-safe equality also forces a separate shuffle on each side, which
    adaptive query execution (AQE) needs to split a hot key across tasks: a plain equi-join would
    reuse the partitioning of an aggregated ``table``, and Spark does not split such a join. Spark
    broadcasts ``table`` instead when it is small enough.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [equal_null(left, right) for left, right in right_keys.items()]
    return df.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_batch_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a batch's distinct keys, with a broadcast hint if their measured size allows it.

    Broadcasting lets a stored table be joined to the keys with a scan but no shuffle.
    """
    size_bytes = F.sum(octet_length(concat_ws("", *keys)) + BYTES_PER_KEY)
    batch_keys, metrics = materialize_with_metrics(
        batch.select(*keys).distinct(), size=size_bytes
    )
    return (
        broadcast(batch_keys)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else batch_keys
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch. Incremental jobs apply this first."""
    return lookup_join(stored, get_batch_keys(batch, keys), keys, "left_semi")


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates to each row; a window would move the whole group into one task."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, aggregated, keys)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into groups of at most ``max_rows`` rows, which fit in one task, and the rest.

    Counting shuffles only the keys. The keys of large groups are materialized, so Spark knows
    their size and broadcasts them only when there are few enough.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys, metrics = materialize_with_metrics(
        group_sizes.filter(col("_rows") > max_rows).select(*keys), n=count("*")
    )
    if not metrics["n"]:
        return df, df.limit(0)
    return lookup_join(df, hot_keys, keys, "left_anti"), lookup_join(
        df, hot_keys, keys, "left_semi"
    )


def combine_sides(
    df: DataFrame,
    keys: Sequence[str],
    side_col: str,
    sides: Sequence[str],
    tile_rows: int | None = TILE_ROWS,
) -> DataFrame:
    """Full outer join several sides on ``keys``, splitting large groups into tiles.

    ``side_col`` identifies which of the ``sides`` a row belongs to. Rows must be distinct. The
    result has the keys, one struct of the remaining columns per side (null where a group has no
    rows on that side), and ``n_combinations``, the group's output row count.

    AQE cannot split a full outer join, and it detects skew by input size, whereas here the output
    is skewed. Each side of a large group is therefore hashed into blocks, and each combination of
    one block per side forms a tile that can be expanded independently. A small group is one tile.
    Rows of large groups are repartitioned before being replicated to their tiles, and all sides
    then share one shuffle.

    Pass ``tile_rows=None`` to disable tiling when all groups are known to be small. Input that is
    already partitioned by ``keys`` then needs no shuffle.
    """
    item = struct(*(name for name in df.columns if name not in (*keys, side_col)))
    items = df.filter(col(side_col).isin(*sides)).select(
        *keys, side_col, item.alias("_item")
    )
    side_conditions = [col(side_col) == name for name in sides]
    size_cols = [f"_size_{i}" for i in range(len(sides))]
    if tile_rows is None:
        tiles = items.groupBy(
            *keys, *(lit(None).cast("long").alias(size_col) for size_col in size_cols)
        )
    else:
        tiles = _group_by_tile(items, keys, side_conditions, size_cols, tile_rows)

    item_lists = [
        collect_list(when(is_side, col("_item"))) for is_side in side_conditions
    ]
    factors = [
        greatest(size_col, size(name), lit(1))
        for size_col, name in zip(size_cols, sides)
    ]
    # An empty hash block must not be mistaken for a side that has no rows.
    completeness_checks = [
        (size(name) > 0) | (coalesce(size_col, lit(0)) == 0)
        for size_col, name in zip(size_cols, sides)
    ]
    combined = (
        tiles.agg(
            *(item_list.alias(name) for item_list, name in zip(item_lists, sides))
        )
        .filter(reduce(and_, completeness_checks))
        .select(*keys, *sides, reduce(mul, factors).alias("n_combinations"))
    )
    for name in sides:
        combined = combined.withColumn(name, explode_outer(name))
    return combined


def _group_by_tile(
    items: DataFrame,
    keys: Sequence[str],
    side_conditions: Sequence[Column],
    size_cols: Sequence[str],
    tile_rows: int,
) -> GroupedData:
    """Group items by tile. ``size_cols`` hold per-side row counts, or null for small groups."""
    block_rows = max(2, round(tile_rows ** (1 / len(size_cols))))
    block_cols = [f"_block_{i}" for i in range(len(size_cols))]
    large_groups = (
        items.groupBy(*keys)
        .agg(
            *(
                count_if(is_side).alias(size_col)
                for is_side, size_col in zip(side_conditions, size_cols)
            )
        )
        .filter(array_max(array(*size_cols)) > block_rows)
    )
    n_partitions = get_shuffle_partitions(items.sparkSession)
    tiled = lookup_join(items, large_groups, keys).repartition(
        n_partitions, *keys, "_item"
    )
    tiled = union_all([tiled, lookup_join(items, large_groups, keys, "left_anti")])
    for is_side, size_col, block_col in zip(side_conditions, size_cols, block_cols):
        n_blocks = greatest(ceil(col(size_col) / block_rows), lit(1))
        assigned_block = array(pmod(xxhash64("_item"), n_blocks))
        all_blocks = sequence(lit(0), n_blocks - 1)
        tiled = tiled.withColumn(
            block_col, explode(when(is_side, assigned_block).otherwise(all_blocks))
        )
    return tiled.repartition(n_partitions, *keys, *block_cols).groupBy(
        *keys, *block_cols, *size_cols
    )
