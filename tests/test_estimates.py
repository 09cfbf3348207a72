from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from offerloom.layouts import PROPERTY_COLUMNS
from offerloom.operators.estimates import (
    estimate_distinct_counts,
    find_heavy_hitters,
    estimate_merge_size,
)
from offerloom.queries import estimates
from offerloom.queries.common_sql import HOST_EXPR, MERGED_OFFERS_CTE, amount
from tests.support import rows_of, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_distinct_values(spark, data_dir).collect()
    }
    assert sorted(actual) == sorted(PROPERTY_COLUMNS)
    for attr, (non_null_count, *estimated) in actual.items():
        counts_sql = (
            f"count(*), count(DISTINCT {attr}), count(DISTINCT (cluster_id, {attr}))"
        )
        [exact] = fetch_sql_rows(
            data_dir, f"SELECT {counts_sql} FROM offers WHERE {attr} IS NOT NULL"
        )
        assert non_null_count == exact[0]
        assert estimated == pytest.approx(exact[1:], rel=0.05)


def test_high_cardinality_estimate_ignores_duplicates_and_partitioning(spark):
    df = spark.range(150_000).select(
        lit(1).alias("cluster_id"), F.hex("id").alias("p_name")
    )
    [(_, _, *baseline)] = rows_of(estimate_distinct_counts(df, ["p_name"]))
    [(_, _, *duplicated)] = rows_of(
        estimate_distinct_counts(df.union(df).repartition(3), ["p_name"])
    )
    assert baseline == duplicated == pytest.approx([150_000] * 2, rel=0.05)


def test_price_quantile_rank_error_is_within_tolerance(spark, data_dir):
    prices_sql = f"SELECT p_pricecurrency, ({amount('p_price')})::DOUBLE AS a FROM offers WHERE a >= 0"
    amounts = dict(
        fetch_sql_rows(
            data_dir, f"SELECT #1, list_sort(list(a)) FROM ({prices_sql}) GROUP BY 1"
        )
    )
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts) * len(estimates.PRICE_PERCENTS)
    for currency, pct, n, value in actual:
        min_rank = bisect_left(amounts[currency], value) + 1
        max_rank = bisect_right(amounts[currency], value)
        tolerance = 0.001 * n + 1
        assert n == len(amounts[currency]) and min_rank <= max_rank
        assert min_rank - tolerance <= pct / 100 * n <= max_rank + tolerance


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    keys = {
        "cluster": "cluster_id::TEXT FROM offers",
        "host": f"{HOST_EXPR} FROM offer_keys",
    }
    keys["node"] = "node_id FROM offer_keys"
    union_sql = " UNION ALL ".join(
        f"SELECT '{kind}', {source}" for kind, source in keys.items()
    )
    exact_sql = f"""
        SELECT kind, key, count(*) AS n, sum(n) OVER (PARTITION BY kind) AS total
        FROM ({union_sql}) keys(kind, key) GROUP BY kind, key
        QUALIFY n >= {estimates.HEAVY_HITTER_SHARE} * total"""
    actual = estimates.approx_heavy_keys(spark, data_dir)
    assert rows_of(actual) == sorted(fetch_sql_rows(data_dir, exact_sql))


def test_finds_heavy_hitters_regardless_of_partitioning(spark):
    row_id = col("id")
    key = when(row_id < 1000, -1).when(row_id % 99 == 0, -2).otherwise(row_id)
    actual = find_heavy_hitters(
        spark.range(100_000, numPartitions=20), {"k": key}, share=0.01
    )
    assert rows_of(actual) == [("k", "-1", 1000, 100_000), ("k", "-2", 1000, 100_000)]


def test_merge_size_estimate_is_within_ten_percent(spark, data_dir):
    exact_sql = f"""
        WITH {MERGED_OFFERS_CTE}
        SELECT 'merged_rows', count(*) FROM merged
        UNION ALL SELECT 'variables', count(*) FROM variables
        UNION ALL SELECT 'dictionary_rows', count(alt) FROM numbered"""
    actual = dict(rows_of(estimates.approx_merge_size(spark, data_dir)))
    assert actual == pytest.approx(dict(fetch_sql_rows(data_dir, exact_sql)), rel=0.1)


def test_merge_size_estimate_handles_cluster_skew(spark):
    cluster_id = greatest(col("id"), lit(49_999)).alias("cluster_id")
    df = spark.range(60_000).select(
        cluster_id, F.hex("id").alias("a"), F.bin("id").alias("b")
    )
    actual = dict(rows_of(estimate_merge_size(df, ["a", "b"])))
    exact = {
        "merged_rows": 50_000**2 + 10_000,
        "variables": 2,
        "dictionary_rows": 100_000,
    }
    assert actual == pytest.approx(exact, rel=0.1)
