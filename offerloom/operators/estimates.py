"""Approximate statistics from bounded-size sketches, for sizing jobs before running them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from offerloom.functions.prices import plain_amount
from offerloom.operators.alternatives import unpivot_attributes
from offerloom.operators.profiles import fill_missing_attributes
from offerloom.operators.skew import add_group_aggregates

# Sketches hold 2**14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_distinct_counts(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values and (cluster, value) pairs for each attribute."""
    estimates = (
        unpivot_attributes(_hash_values(offers, attrs), attrs)
        .groupBy("attr")
        .agg(
            F.count("*").alias("n_filled"),
            _approx_distinct_count(col("val")).alias("distinct_values"),
            _approx_distinct_count(xxhash64("cluster_id", "val")).alias(
                "cluster_values"
            ),
        )
    )
    return fill_missing_attributes(estimates, attrs)


def estimate_price_quantiles(
    offers: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0001
) -> DataFrame:
    """Estimate quantiles of plain prices per currency, within ``relative_error`` in rank."""
    amounts = offers.select(
        "p_pricecurrency", plain_amount(col("p_price")).alias("amount")
    )
    quantiles = percentile_approx(
        col("amount").cast("double"),
        [pct / 100 for pct in percentiles],
        math.ceil(1 / relative_error),
    )
    return (
        amounts.filter(isnotnull("amount"))
        .groupBy("p_pricecurrency")
        .agg(F.count("*").alias("n"), quantiles.alias("amounts"))
        .select("*", posexplode("amounts").alias("index", "amount"))
        .withColumn("pct", get(lit(list(percentiles)), "index"))
        .select("p_pricecurrency", "pct", "n", "amount")
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], share: float
) -> DataFrame:
    """For each named key, find the values that occur in at least ``share`` of the rows.

    A frequent-items sketch yields at most ``2 / share`` candidates per key, with no false
    negatives. They are broadcast and counted in a second pass, so rare values are never shuffled.
    """
    key_names = list(keys)
    key_values = df.select(
        *(key.cast("string").alias(name) for name, key in keys.items())
    )
    candidates = (
        key_values.freqItems(key_names, share / 2)
        .toDF(*key_names)
        .unpivot([], key_names, "kind", "candidates")
        .select("kind", explode("candidates").alias("key_value"))
        .withColumn("candidate", col("key_value"))
    )
    counts = (
        key_values.unpivot([], key_names, "kind", "key_value")
        .join(broadcast(candidates), ["kind", "key_value"], "left")
        .groupBy("kind", col("candidate").alias("key_value"))
        .agg(F.count("*").alias("est_rows"))
    )
    return add_group_aggregates(counts, ["kind"], n_total=F.sum("est_rows")).filter(
        when(isnotnull("key_value"), col("est_rows")) >= col("n_total") * share
    )


def estimate_merge_size(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Return ``(quantity, estimate)`` for a merge's output rows, variables and dictionary rows.

    Uses one sketch per cluster and attribute, which is exact at low cardinality. No strings are
    shuffled and no sampling is used, so a single very large cluster cannot be missed.
    """
    clusters = _hash_values(offers.dropna("all", subset=list(attrs)), attrs).groupBy(
        "cluster_id"
    )
    counts = [col(attr) for attr in attrs]
    metrics = {
        "merged_rows": math.prod(greatest(count, lit(1)) for count in counts),
        "variables": sum((count > 1).cast("long") for count in counts),
        "dictionary_rows": sum(when(count > 1, count).otherwise(0) for count in counts),
    }
    totals = [
        coalesce(F.sum(value), lit(0)).alias(name) for name, value in metrics.items()
    ]
    return (
        clusters.agg(*(_approx_distinct_count(col(attr)).alias(attr) for attr in attrs))
        .agg(*totals)
        .unpivot([], list(metrics), "quantity", "estimate")
    )


def _hash_values(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Hash the non-null attribute values, because a sketch would skip empty strings."""
    return offers.withColumns(
        {attr: when(isnotnull(attr), xxhash64(attr)) for attr in attrs}
    )


def _approx_distinct_count(hashes: Column) -> Column:
    """Estimate the number of distinct hashes.

    A theta sketch retains the smallest hashes, so neither duplicates nor row order affect the
    estimate.
    """
    return theta_sketch_estimate(theta_sketch_agg(hashes, SKETCH_BITS))
