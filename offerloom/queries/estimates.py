"""Queries that compute approximate statistics using data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.functions.addresses import host_of
from offerloom.layouts import NAME_AND_PRICE, PROPERTY_COLUMNS
from offerloom.operators import estimates
from offerloom.sources.tables import V1_TABLE_NAMES, read_table, read_tables

PRICE_PERCENTS = (1, 25, 50, 75, 99)
HEAVY_HITTER_SHARE = 0.003


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's distinct count, to size its value table."""
    return estimates.estimate_distinct_counts(
        read_table(spark, data_dir, "offers"), PROPERTY_COLUMNS
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per currency, to help detect outliers."""
    return estimates.estimate_price_quantiles(
        read_table(spark, data_dir, "offers"), PRICE_PERCENTS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clusters, hosts and node ids that account for a large share of rows."""
    offers, keys = read_tables(spark, data_dir, *V1_TABLE_NAMES)
    heavy_clusters = estimates.find_heavy_hitters(
        offers, {"cluster": col("cluster_id")}, HEAVY_HITTER_SHARE
    )
    key_exprs = {"host": host_of(col("url")), "node": col("node_id")}
    return heavy_clusters.unionByName(
        estimates.find_heavy_hitters(keys, key_exprs, HEAVY_HITTER_SHARE)
    )


def approx_merge_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the merged table and its dictionary without building them."""
    return estimates.estimate_merge_size(
        read_table(spark, data_dir, "offers"), NAME_AND_PRICE
    )
