"""Exact data profiling for input files and loaded tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    map_zip_with,
    posexplode,
    when,
)

from offerloom.functions.addresses import host_of, is_url_style
from offerloom.functions.json_values import parse_json_map, json_type
from offerloom.functions.properties import property_key
from offerloom.layouts import DEFAULT_LABELS, LAYOUTS
from offerloom.operators.alternatives import VALUE_KEY, VARIABLE_KEY, unpivot_attributes
from offerloom.operators.audits import count_offers_by_key_and_cluster
from offerloom.operators.integrity import check_unique
from offerloom.operators.numbering import rank_by_count
from offerloom.operators.parsing import good_lines, parse_v1
from offerloom.operators.skew import lookup_join, union_all
from offerloom.sources.scratch import materialize


def profile_field_types(lines: DataFrame, layout: str) -> DataFrame:
    """Count JSON objects by top-level field and type, including missing layout fields."""
    fields = list(LAYOUTS[layout].fields)
    expected = map_from_arrays(lit(fields), lit(fields))
    field_map = map_zip_with(
        parse_json_map(col("json_line")), expected, lambda _, value, __: value
    )
    return (
        lines.select(
            lit(layout).alias("layout"), explode(field_map).alias("field", "value")
        )
        .withColumn("json_type", coalesce(json_type(col("value")), lit("absent")))
        .groupBy(
            "layout", "field", "json_type", col("field").isin(fields).alias("in_layout")
        )
        .agg(count("*").alias("n_lines"))
    )


def profile_property_usage(
    lines: DataFrame, labels: Sequence[str] = DEFAULT_LABELS
) -> DataFrame:
    """Rank property keys by the number of valid v1 lines that contain them."""
    key = col("property_key")
    occurrences = good_lines(parse_v1(lines, labels)).select(
        "property_keys", posexplode("property_keys").alias("index", "property_key")
    )
    is_first_in_line = array_position("property_keys", key) == col("index") + 1
    usage = occurrences.groupBy(key).agg(
        count_if(is_first_in_line).alias("n_lines"), count("*").alias("n_uses")
    )
    ranked = rank_by_count(materialize(usage), "n_lines", "usage_rank")
    return ranked.withColumn(
        "is_loaded", key.isin([property_key(label) for label in labels])
    )


def property_conflicts(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Profile each attribute's completeness and value conflicts within clusters."""
    value_counts = (
        unpivot_attributes(offers, attrs).groupBy(*VALUE_KEY).agg(count("*").alias("n"))
    )
    cluster_stats = value_counts.groupBy(*VARIABLE_KEY).agg(
        count("*").alias("cnt"),
        F.sum("n").alias("n_filled"),
        _sum_where(col("val") == "", "n").alias("n_empty"),
    )
    has_conflict = col("cnt") > 1
    profile = cluster_stats.groupBy("attr").agg(
        F.sum("n_filled").alias("n_filled"),
        F.sum("n_empty").alias("n_empty"),
        count("*").alias("n_clusters"),
        count_if(has_conflict).alias("n_variables"),
        _sum_where(has_conflict, "cnt").alias("n_alternatives"),
        F.max("cnt").alias("max_values"),
    )
    return fill_missing_attributes(profile, attrs)


def fill_missing_attributes(counts: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Return one row of counts per attribute in ``attrs``, with zeros for missing attributes."""
    all_attrs = counts.sparkSession.range(1).select(
        explode(lit(list(attrs))).alias("attr")
    )
    return all_attrs.join(broadcast(counts), "attr", "left").fillna(0)


def profile_cluster_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each layout's cluster size histogram, with the cumulative share of offers.

    The window runs over the histogram, which has fewer than ``sqrt(2 * n)`` rows for ``n`` offers.
    """
    offers = union_all(
        df.select(lit(layout).alias("layout"), "cluster_id")
        for layout, df in tables.items()
    )
    histogram = (
        offers.groupBy("layout", "cluster_id")
        .agg(count("*").alias("cluster_size"))
        .groupBy("layout", "cluster_size")
        .agg(count("*").alias("n_clusters"))
    )
    offer_count = F.sum(col("cluster_size") * col("n_clusters"))
    window = Window.partitionBy("layout")
    cumulative_share = offer_count.over(
        window.orderBy("cluster_size")
    ) / offer_count.over(window)
    return histogram.withColumn("cumulative_offer_share", cumulative_share)


def shop_profile(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Count offers, missing values, malformed node ids and conflicting prices per host."""
    prices = (
        offers.filter(isnotnull("p_price")).select("cluster_id", "p_price").distinct()
    )
    price_conflicts = check_unique(prices, ["cluster_id"]).withColumnRenamed(
        "n", "n_rival_prices"
    )
    offer_counts = count_offers_by_key_and_cluster(
        offers,
        keys,
        count("p_name").alias("n_named"),
        count("p_price").alias("n_priced"),
    )
    return (
        lookup_join(offer_counts, price_conflicts, ["cluster_id"], "left")
        .groupBy(host_of(col("url")).alias("host"))
        .agg(
            F.sum("n_offers").alias("n_offers"),
            count_distinct("url").alias("n_pages"),
            count_distinct("cluster_id").alias("n_clusters"),
            F.sum(col("n_offers") - col("n_named")).alias("n_no_name"),
            F.sum(col("n_offers") - col("n_priced")).alias("n_no_price"),
            _sum_where(is_url_style(col("node_id")), "n_offers").alias("n_url_nodes"),
            _sum_where(isnotnull("n_rival_prices"), "n_priced").alias(
                "n_disputed_prices"
            ),
        )
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
