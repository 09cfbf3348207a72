"""Data quality audits: node ids, duplicate offers, shared identifiers and changes between crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    equal_null,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from offerloom.functions.addresses import is_url_style
from offerloom.layouts import NATURAL_KEY
from offerloom.operators.integrity import check_unique
from offerloom.operators.keys import get_latest_per_key
from offerloom.operators.numbering import rank_by_count
from offerloom.operators.skew import lookup_join, add_group_aggregates
from offerloom.sources.scratch import materialize


def count_offers_by_key_and_cluster(
    offers: DataFrame, keys: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return ``n_offers`` per key and cluster, with the key's ``url`` and ``node_id``.

    Offers are aggregated before the join, so duplicates of a hot key don't skew it. Offers with no
    match in the key table are dropped.
    """
    n_offers = count("*").alias("n_offers")
    counts = offers.groupBy("offer_key", "cluster_id").agg(n_offers, *extra_aggs)
    return lookup_join(counts, keys, ["offer_key"])


def count_offers_per_key(offers: DataFrame) -> DataFrame:
    """Return ``(offer_key, n_offers)``, including exact duplicates in the count."""
    return offers.groupBy("offer_key").agg(count("*").alias("n_offers"))


def summarize_key_usage(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the key table with each key's offer count and distinct cluster count."""
    usage = offers.groupBy("offer_key").agg(
        count("*").alias("n_offers"), count_distinct("cluster_id").alias("n_clusters")
    )
    return keys.join(usage, "offer_key", "left").fillna(
        {"n_offers": 0, "n_clusters": 0}
    )


def with_identifier_counts(catalog: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add ``n_identifiers``, each v2 offer's row count in the identifier table."""
    by_offer = identifiers.groupBy(col("prod_id").alias("id"))
    counts = by_offer.agg(count("*").alias("n_identifiers"))
    return catalog.join(counts, "id", "left").fillna({"n_identifiers": 0})


def find_duplicate_nodes(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Return node ids shared by multiple offers. ``count_cluster`` counts offers, not clusters."""
    return (
        count_offers_per_key(offers)
        .join(keys, "offer_key")
        .groupBy("node_id")
        .agg(F.sum("n_offers").alias("count_cluster"))
        .filter(col("count_cluster") > 1)
    )


def sort_duplicate_nodes(duplicates: DataFrame) -> DataFrame:
    """Sort duplicate nodes by descending offer count, then by node id."""
    return duplicates.orderBy(desc("count_cluster"), "node_id")


def audit_nodes(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Build the node report: duplicate node ids, ranked and sorted by offer count."""
    duplicates = materialize(find_duplicate_nodes(offers, keys))
    return sort_duplicate_nodes(
        rank_by_count(duplicates, "count_cluster", "count_rank")
    )


def find_url_style_nodes(keys: DataFrame) -> DataFrame:
    """Return the keys whose node id is a URL instead of a blank node."""
    return keys.filter(is_url_style(col("node_id")))


def url_style_report(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Extend :func:`find_url_style_nodes` with offer counts per key and per node id."""
    url_style_keys = find_url_style_nodes(keys).join(
        count_offers_per_key(offers), "offer_key", "left"
    )
    key_counts = url_style_keys.select(
        "offer_key",
        *NATURAL_KEY,
        (col("node_id") == concat(lit("<"), "url", lit(">"))).alias("is_own_page"),
        coalesce("n_offers", lit(0)).alias("n_offers"),
    )
    return add_group_aggregates(
        key_counts, ["node_id"], n_node_offers=F.sum("n_offers")
    )


def find_cross_cluster_nodes(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Return node ids whose offers span more than one cluster."""
    return (
        count_offers_by_key_and_cluster(offers, keys)
        .groupBy("node_id")
        .agg(
            count_distinct("cluster_id").alias("n_clusters"),
            F.min("cluster_id").alias("min_cluster_id"),
            F.max("cluster_id").alias("max_cluster_id"),
            F.sum("n_offers").alias("n_offers"),
            count_distinct("url").alias("n_pages"),
        )
        .filter(col("n_clusters") > 1)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row count, distinct version count and differing columns.

    Duplicates are detected from the key column alone, and only their rows are compared.
    """
    columns = [name for name in df.columns if name != key]
    duplicates = lookup_join(df, check_unique(df, [key]), [key], "left_semi")
    versions = duplicates.groupBy(key, *columns).agg(count("*").alias("_copies"))

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("n_versions"),
        concat_ws(",", *map(name_if_differing, columns)).alias("differing"),
    )


def join_identifiers_to_clusters(
    catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Add each identifier's ``cluster_id``, dropping identifiers with no matching offer."""
    clusters = catalog.select(col("id").alias("prod_id"), "cluster_id")
    return lookup_join(identifiers, clusters, ["prod_id"])


def find_cross_cluster_identifiers(
    catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return identifiers that occur in multiple clusters, each with its most frequent cluster."""
    cluster_counts = (
        join_identifiers_to_clusters(catalog, identifiers)
        .groupBy("id_type", "id_val", "cluster_id")
        .agg(count_distinct("prod_id").alias("n"))
    )
    return (
        cluster_counts.groupBy("id_type", "id_val")
        .agg(
            F.sum("n").alias("n_offers"),
            count("*").alias("n_clusters"),
            min_by("cluster_id", struct(-col("n"), "cluster_id")).alias(
                "main_cluster_id"
            ),
            F.max("n").alias("n_main"),
        )
        .filter(col("n_clusters") > 1)
    )


def find_changed_offers(
    incoming: DataFrame, offers: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return existing offers whose latest cluster, name or price matches none of their stored rows."""
    flags = {
        "cluster_id": "cluster_changed",
        "p_name": "name_changed",
        "p_price": "price_changed",
    }
    latest = get_latest_per_key(incoming, NATURAL_KEY, ["line_no"])
    matched = latest.join(keys, list(NATURAL_KEY)).select("offer_key", *flags)
    stored = offers.select("offer_key", struct(*flags).alias("stored"))
    change_aggs = [
        bool_and(~equal_null(column, f"stored.{column}")).alias(flag)
        for column, flag in flags.items()
    ]
    compared = (
        lookup_join(stored, matched, ["offer_key"])
        .groupBy("offer_key", *flags)
        .agg(*change_aggs)
    )
    return compared.filter(greatest(*flags.values()))
