from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from offerloom.operators.skew import (
    combine_sides,
    lookup_join,
    split_by_group_size,
    add_group_aggregates,
)
from offerloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, sort_rows, rows_of, table


def test_lookup_join_is_null_safe(spark):
    df = table(spark, "k string, n bigint", [(None, 1), ("", 2), ("a", 3)])
    lookup_df = table(spark, "k string, label string", [(None, "none"), ("", "empty")])
    assert rows_of(lookup_join(df, lookup_df, ["k"], "left")) == [
        (None, 1, "none"),
        ("", 2, "empty"),
        ("a", 3, None),
    ]


def test_add_group_aggregates_distributes_hot_key_across_tasks(spark):
    key = when(col("id") % 2 == 0, -1).when(col("id") > 9, col("id"))
    df = spark.range(200_000, numPartitions=16).withColumn("key", key)
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, CLUSTER_LIKE_CONF | small_partition_conf):
        totals_df = add_group_aggregates(df, ["key"], n=F.count("*"))
        totals_df = totals_df.withColumn("task", spark_partition_id())
        hot_key_pdf = totals_df.toPandas().query("key == -1")
    assert set(hot_key_pdf["n"]) == {100_000}
    assert hot_key_pdf["task"].value_counts().max() <= 25_000


@pytest.mark.parametrize("limit, large", [(1, [None, ""]), (2, [None]), (3, [])])
def test_split_by_group_size_preserves_rows_and_groups_null_keys(spark, limit, large):
    rows = [(None,), (None,), (None,), ("",), ("",), ("a",)]
    small_df, large_df = split_by_group_size(
        table(spark, "k string", rows), ["k"], limit
    )
    assert rows_of(small_df) == [row for row in rows if row[0] not in large]
    assert rows_of(large_df) == [row for row in rows if row[0] in large]


@pytest.mark.parametrize("tile_rows", [8, 10**6, None])
def test_combine_sides_matches_full_outer_join(spark, tile_rows):
    sizes = {1: (11, 7, 3), 2: (9, 0, 1), 3: (0, 0, 1), 4: (1, 1, 1), 5: (0, 25, 0)}
    rows = [
        (key, side, item)
        for key, counts in sizes.items()
        for side, count in zip("abc", counts)
        for item in range(count)
    ]
    expected = []
    for key, counts in sizes.items():
        combinations = list(product(*(range(count) or [None] for count in counts)))
        expected += [(key, *items, len(combinations)) for items in combinations]
    df = table(spark, "key bigint, side string, item bigint", [*rows, (6, "other", 0)])
    combined_df = combine_sides(df, ["key"], "side", ["a", "b", "c"], tile_rows)
    columns = ["key", "a.item", "b.item", "c.item", "n_combinations"]
    assert rows_of(combined_df, *columns) == sort_rows(expected)


def test_cartesian_product_of_single_group_is_distributed_across_tasks(spark):
    df = table(
        spark, "key bigint, side string, item bigint", product([1], "ab", range(1000))
    )
    combined_df = combine_sides(df, ["key"], "side", ["a", "b"], tile_rows=2500)
    partition_sizes = [
        row["count"]
        for row in combined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000
    assert max(partition_sizes) < sum(partition_sizes) / 4
