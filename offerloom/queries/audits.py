"""Queries that audit and profile the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.layouts import NATURAL_KEY, PROPERTY_COLUMNS
from offerloom.operators import audits, integrity, profiles
from offerloom.operators.skew import lookup_join
from offerloom.queries.common_sql import HOST_EXPR, IS_URL_STYLE, list_literal, stated
from offerloom.sources.tables import (
    CATALOG_TABLE_NAMES,
    V1_TABLE_NAMES,
    read_table,
    read_tables,
)


def repeated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node ids that occur in more than one offer."""
    return audits.find_duplicate_nodes(*read_tables(spark, data_dir, *V1_TABLE_NAMES))


DUPLICATE_NODES_SQL = """
SELECT node_id, count(*) AS count_cluster
FROM offers JOIN offer_keys USING (offer_key) GROUP BY node_id HAVING count(*) > 1
"""


def audit_repeated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank duplicate node ids by descending frequency."""
    return audits.audit_nodes(*read_tables(spark, data_dir, *V1_TABLE_NAMES))


RANKED_NODES_SQL = f"""
SELECT *, rank() OVER (ORDER BY count_cluster DESC) AS count_rank FROM ({DUPLICATE_NODES_SQL})
"""


def url_style_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer keys whose node id is a URL."""
    return audits.find_url_style_nodes(read_table(spark, data_dir, "offer_keys"))


URL_STYLE_KEYS_SQL = f"SELECT * FROM offer_keys WHERE {IS_URL_STYLE}"


def audit_url_style_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offer keys whose node id is a URL, with counts of the affected offers."""
    return audits.url_style_report(*read_tables(spark, data_dir, *V1_TABLE_NAMES))


URL_STYLE_REPORT_SQL = f"""
SELECT offer_key, url, node_id, node_id = '<' || url || '>' AS is_own_page,
    count(cluster_id) AS n_offers,
    (sum(count(cluster_id)) OVER (PARTITION BY node_id))::BIGINT AS n_node_offers
FROM ({URL_STYLE_KEYS_SQL}) LEFT JOIN offers USING (offer_key) GROUP BY offer_key, url, node_id
"""


def audit_nodes_across_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node ids whose offers span multiple distinct clusters."""
    return audits.find_cross_cluster_nodes(
        *read_tables(spark, data_dir, *V1_TABLE_NAMES)
    )


NODES_ACROSS_CLUSTERS_SQL = """
SELECT node_id, count(DISTINCT cluster_id) AS n_clusters, min(cluster_id) AS min_cluster_id,
    max(cluster_id) AS max_cluster_id, count(*) AS n_offers, count(DISTINCT url) AS n_pages
FROM offers JOIN offer_keys USING (offer_key) GROUP BY node_id HAVING n_clusters > 1
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded offers with a null offer key, cluster id, URL or node id."""
    offers, keys = read_tables(spark, data_dir, *V1_TABLE_NAMES)
    key_columns = ["offer_key", "cluster_id", *NATURAL_KEY]
    offers_with_keys = lookup_join(offers, keys, ["offer_key"], "left").select(
        *key_columns
    )
    return integrity.check_not_null(offers_with_keys, key_columns)


OFFERS_WITH_NULL_KEYS_SQL = """
SELECT offer_key, cluster_id, url, node_id FROM offers LEFT JOIN offer_keys USING (offer_key)
WHERE offer_key IS NULL OR cluster_id IS NULL OR url IS NULL OR node_id IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``offer_key`` values that violate primary key uniqueness in the offer table."""
    return integrity.check_unique(read_table(spark, data_dir, "offers"), ["offer_key"])


DUPLICATE_OFFER_KEYS_SQL = (
    "SELECT offer_key, count(*) AS n FROM offers GROUP BY ALL HAVING n > 1"
)


def audit_repeated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate offer keys and the columns in which their rows differ."""
    return audits.find_duplicate_keys(
        read_table(spark, data_dir, "offers"), "offer_key"
    )


_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in ("cluster_id", "prop", *PROPERTY_COLUMNS)
)
DUPLICATE_OFFERS_SQL = f"""
SELECT offer_key, count(*) AS n_rows, count(DISTINCT offers) AS n_versions,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
FROM offers GROUP BY offer_key HAVING n_rows > 1
"""


def audit_shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by v2 clusters, which suggest split products or placeholder codes."""
    return audits.find_cross_cluster_identifiers(
        *read_tables(spark, data_dir, *CATALOG_TABLE_NAMES)
    )


SHARED_IDENTIFIERS_SQL = """
WITH uses AS (
    SELECT id_type, id_val, cluster_id, count(DISTINCT id) AS n
    FROM catalog_identifiers JOIN catalog_offers ON prod_id = id GROUP BY ALL)
SELECT id_type, id_val, sum(n)::BIGINT AS n_offers, count(*) AS n_clusters,
    first(cluster_id ORDER BY n DESC, cluster_id) AS main_cluster_id, max(n) AS n_main
FROM uses GROUP BY ALL HAVING n_clusters > 1
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing offer or key, and keys that are never referenced."""
    return integrity.find_broken_references(
        *read_tables(spark, data_dir, *V1_TABLE_NAMES, *CATALOG_TABLE_NAMES)
    )


BROKEN_REFERENCES_SQL = """
SELECT 'identifier_without_offer' AS problem, prod_id AS id, count(*) AS n_rows
FROM catalog_identifiers ANTI JOIN catalog_offers o ON prod_id = o.id GROUP BY prod_id
UNION ALL
SELECT 'offer_without_key', offer_key, count(*)
FROM offers ANTI JOIN offer_keys USING (offer_key) GROUP BY offer_key
UNION ALL
SELECT 'key_without_offer', offer_key, count(*)
FROM offer_keys ANTI JOIN offers USING (offer_key) GROUP BY offer_key
"""


def profile_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness and within-cluster value conflicts for each default property."""
    return profiles.property_conflicts(
        read_table(spark, data_dir, "offers"), PROPERTY_COLUMNS
    )


PROPERTY_CONFLICTS_SQL = f"""
WITH {stated("offers", PROPERTY_COLUMNS)},
clusters AS (
    SELECT attr, count(val) AS filled, count(*) FILTER (val = '') AS empty, count(DISTINCT val) AS n
    FROM (SELECT unnest({list_literal(PROPERTY_COLUMNS)}) AS attr) LEFT JOIN stated USING (attr)
    GROUP BY attr, cluster_id)
SELECT attr, sum(filled)::BIGINT AS n_filled, sum(empty)::BIGINT AS n_empty,
    count(*) FILTER (n > 0) AS n_clusters, count(*) FILTER (n > 1) AS n_variables,
    sum(if(n > 1, n, 0))::BIGINT AS n_alternatives, max(n) AS max_values
FROM clusters GROUP BY attr
"""


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of offers per cluster for both layouts."""
    offers, catalog = read_tables(spark, data_dir, "offers", "catalog_offers")
    return profiles.profile_cluster_sizes({"v1": offers, "v2": catalog})


CLUSTER_SIZES_SQL = """
WITH sizes(layout, cluster_size) AS (
    SELECT 'v1', count(*) FROM offers GROUP BY cluster_id
    UNION ALL SELECT 'v2', count(*) FROM catalog_offers GROUP BY cluster_id)
SELECT layout, cluster_size, count(*) AS n_clusters,
    sum(sum(cluster_size)) OVER (PARTITION BY layout ORDER BY cluster_size)
        / sum(sum(cluster_size)) OVER (PARTITION BY layout) AS cumulative_offer_share
FROM sizes GROUP BY layout, cluster_size
"""


def profile_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, URL-style node ids and price conflicts per shop."""
    return profiles.shop_profile(*read_tables(spark, data_dir, *V1_TABLE_NAMES))


SHOP_PROFILE_SQL = f"""
SELECT {HOST_EXPR} AS host, count(*) AS n_offers, count(DISTINCT url) AS n_pages,
    count(DISTINCT cluster_id) AS n_clusters, count(*) FILTER (p_name IS NULL) AS n_no_name,
    count(*) FILTER (p_price IS NULL) AS n_no_price,
    count(*) FILTER ({IS_URL_STYLE}) AS n_url_nodes,
    count(p_price) FILTER (n_prices > 1) AS n_disputed_prices
FROM (SELECT *, count(DISTINCT p_price) OVER (PARTITION BY cluster_id) AS n_prices FROM offers)
JOIN offer_keys USING (offer_key) GROUP BY host
"""
