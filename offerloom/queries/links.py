"""Record linkage queries that find clusters representing the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.layouts import NAME_AND_PRICE
from offerloom.operators import linking
from offerloom.operators.similarity import find_similar_clusters
from offerloom.queries.common_sql import lowered, stated
from offerloom.sources.tables import (
    CATALOG_TABLE_NAMES,
    V1_TABLE_NAMES,
    read_table,
    read_tables,
)

# Connected components of ``members(cluster_id, tie)``: ``linked`` maps each cluster to the
# smallest cluster id in its component.
_LINKED_CLUSTERS_CTE = """
edges AS (
    SELECT DISTINCT a.cluster_id, b.cluster_id AS neighbour
    FROM members a JOIN members b USING (tie)),
reached(cluster_id, origin) AS (
    SELECT cluster_id, cluster_id FROM edges GROUP BY cluster_id HAVING cluster_id = min(neighbour)
    UNION SELECT neighbour, origin FROM reached JOIN edges USING (cluster_id)),
linked AS (SELECT cluster_id, min(origin) AS group_id FROM reached GROUP BY cluster_id)"""


def link_clusters_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group v2 clusters connected by shared identifiers, directly or transitively."""
    return linking.group_clusters_by_identifier(
        *read_tables(spark, data_dir, *CATALOG_TABLE_NAMES)
    )


IDENTIFIER_GROUPS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT cluster_id, [id_type, id_val] AS tie
    FROM catalog_identifiers JOIN catalog_offers ON prod_id = id WHERE length(id_val) >= 8),
{_LINKED_CLUSTERS_CTE},
clusters AS (
    SELECT cluster_id, coalesce(group_id, cluster_id) AS group_id, count(*) AS n
    FROM catalog_offers LEFT JOIN linked USING (cluster_id) GROUP BY ALL)
SELECT cluster_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_clusters,
    (sum(n) OVER (PARTITION BY group_id))::BIGINT AS group_offers
FROM clusters
"""


def remerge_clusters_linked_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters that share blank node ids, and re-merge their names and prices."""
    return linking.remerge_by_node(
        *read_tables(spark, data_dir, *V1_TABLE_NAMES), NAME_AND_PRICE
    )


REMERGED_GROUPS_SQL = f"""
WITH RECURSIVE {stated("offers", NAME_AND_PRICE)},
members AS (
    SELECT DISTINCT cluster_id, node_id AS tie
    FROM offers JOIN offer_keys USING (offer_key) WHERE starts_with(node_id, '_:')),
{_LINKED_CLUSTERS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS group_clusters FROM linked)
SELECT group_id, attr, val, group_clusters, count(DISTINCT cluster_id) AS n_clusters,
    1 / count(*) OVER (PARTITION BY group_id, attr) AS prob
FROM stated JOIN sized USING (cluster_id) WHERE group_clusters > 1
GROUP BY group_id, attr, val, group_clusters
"""


def link_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match v1 clusters to v2 clusters on shared product codes."""
    return linking.match_clusters_across_layouts(
        *read_tables(spark, data_dir, "offers", *CATALOG_TABLE_NAMES)
    )


LAYOUT_LINKS_SQL = f"""
WITH {stated("offers", ("p_sku", "p_productid"))},
codes AS (
    SELECT id_val AS val, min(cluster_id) AS v2_cluster_id
    FROM catalog_identifiers JOIN catalog_offers ON prod_id = id WHERE length(id_val) >= 8
    GROUP BY id_val HAVING count(DISTINCT cluster_id) = 1)
SELECT cluster_id AS v1_cluster_id, v2_cluster_id, count(DISTINCT val) AS n_codes,
    count(*) OVER (PARTITION BY cluster_id) = 1
        AND count(*) OVER (PARTITION BY v2_cluster_id) = 1 AS is_one_to_one
FROM stated JOIN codes USING (val) GROUP BY cluster_id, v2_cluster_id
"""


def find_split_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of v2 clusters whose title similarity suggests they are the same product."""
    return find_similar_clusters(read_table(spark, data_dir, "catalog_offers"))


SIMILAR_CLUSTERS_SQL = f"""
WITH titles AS (
    SELECT cluster_id, list_distinct(regexp_extract_all({lowered("title")}, '[a-z0-9]+')) AS tokens
    FROM catalog_offers WHERE title IS NOT NULL GROUP BY cluster_id, title
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, title) = 1),
uses AS (SELECT cluster_id, len(tokens) AS n, unnest(tokens) AS token FROM titles WHERE n >= 5)
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM uses a JOIN uses b ON a.token = b.token AND a.cluster_id < b.cluster_id
GROUP BY a.cluster_id, b.cluster_id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""
