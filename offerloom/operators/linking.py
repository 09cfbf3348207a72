"""Link clusters whose offers share product codes or node ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    length,
    when,
)

from offerloom.functions.addresses import is_blank_node
from offerloom.functions.sentences import uniform_probability
from offerloom.operators.alternatives import distinct_values, unpivot_attributes
from offerloom.operators.audits import join_identifiers_to_clusters
from offerloom.operators.components import connected_components
from offerloom.operators.integrity import check_unique
from offerloom.operators.skew import lookup_join, add_group_aggregates
from offerloom.sources.scratch import materialize

# Shorter codes, such as 'N/A' or '0', are treated as placeholders.
MIN_CODE_LENGTH = 8
V1_CODE_COLUMNS = ("p_sku", "p_productid")


def is_product_code(identifier: Column) -> Column:
    """Check whether an identifier is long enough to be a product code."""
    return length(identifier) >= MIN_CODE_LENGTH


def group_linked_clusters(df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Return ``(cluster_id, group_id)`` for clusters transitively linked by equal ``link_cols``.

    Clusters sharing a value are linked to their minimum cluster id rather than pairwise, so the
    graph has at most one edge per input row. Unlinked clusters are excluded.
    """
    members = df.select(*link_cols, col("cluster_id").alias("a")).distinct()
    min_cluster_ids = check_unique(members, link_cols, F.min("a").alias("b"))
    edges = lookup_join(members, min_cluster_ids, link_cols).select("a", "b")
    return connected_components(edges).toDF("cluster_id", "group_id")


def group_clusters_by_identifier(
    catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Assign every v2 cluster to a group by shared identifiers, and add the group's size."""
    codes = join_identifiers_to_clusters(
        catalog, identifiers.filter(is_product_code(col("id_val")))
    )
    clusters = (
        catalog.groupBy("cluster_id")
        .count()
        .join(group_linked_clusters(codes, ["id_type", "id_val"]), "cluster_id", "left")
        .withColumn("group_id", coalesce("group_id", "cluster_id"))
    )
    return add_group_aggregates(
        clusters, ["group_id"], group_clusters=count("*"), group_offers=F.sum("count")
    ).drop("count")


def remerge_by_node(
    offers: DataFrame, keys: DataFrame, attrs: Sequence[str]
) -> DataFrame:
    """Compute the alternatives for each group of v1 clusters connected by blank node ids."""
    blank_node_offers = lookup_join(
        offers, keys.filter(is_blank_node(col("node_id"))), ["offer_key"]
    )
    groups = add_group_aggregates(
        group_linked_clusters(blank_node_offers, ["node_id"]),
        ["group_id"],
        group_clusters=count("*"),
    )
    values = (
        lookup_join(distinct_values(offers, attrs), groups, ["cluster_id"])
        .groupBy("group_id", "attr", "val", "group_clusters")
        .agg(count("*").alias("n_clusters"))
    )
    return add_group_aggregates(
        materialize(values), ["group_id", "attr"], prob=uniform_probability(count("*"))
    )


def match_clusters_across_layouts(
    offers: DataFrame, catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Match v1 clusters to v2 clusters on product codes that belong to exactly one v2 cluster."""
    v1_codes = (
        unpivot_attributes(offers, V1_CODE_COLUMNS)
        .filter(is_product_code(col("val")))
        .select(col("cluster_id").alias("v1_cluster_id"), col("val").alias("code"))
        .distinct()
    )
    unique_cluster_id = when(
        F.min("cluster_id") == F.max("cluster_id"), F.min("cluster_id")
    )
    v2_codes = (
        join_identifiers_to_clusters(
            catalog, identifiers.filter(is_product_code(col("id_val")))
        )
        .groupBy(col("id_val").alias("code"))
        .agg(unique_cluster_id.alias("v2_cluster_id"))
        .filter(isnotnull("v2_cluster_id"))
    )
    links = materialize(
        lookup_join(v1_codes, v2_codes, ["code"])
        .groupBy("v1_cluster_id", "v2_cluster_id")
        .agg(count("*").alias("n_codes"))
    )
    links_with_counts = links
    for cluster_col in ("v1_cluster_id", "v2_cluster_id"):
        link_counts = links.groupBy(cluster_col).agg(
            count("*").alias(f"_{cluster_col}_links")
        )
        links_with_counts = lookup_join(links_with_counts, link_counts, [cluster_col])
    is_one_to_one = greatest("_v1_cluster_id_links", "_v2_cluster_id_links") == 1
    return links_with_counts.select(
        *links.columns, is_one_to_one.alias("is_one_to_one")
    )
