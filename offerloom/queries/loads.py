"""Queries that load a table of raw input lines and report on the output tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from offerloom.layouts import NATURAL_KEY, property_columns
from offerloom.operators.audits import (
    summarize_key_usage,
    count_offers_per_key,
    with_identifier_counts,
)
from offerloom.operators.skew import union_all
from offerloom.plans.increment import (
    LoadStoppedError,
    append_v1,
    load_v1_in_batches,
    upsert_v2,
)
from offerloom.plans.load import (
    CATALOG_TABLES,
    LoadOptions,
    OfferTables,
    load_v1,
    load_v2,
)
from offerloom.queries.common_sql import V1_LINES_CTE, V2_LINES_CTE, v1_lines
from offerloom.session import run_concurrently
from offerloom.sources.tables import read_table, read_tables
from offerloom.sources.warehouse import Warehouse

BASE_TABLE_NAME = "crawl"
CRAWL_TABLES = OfferTables.v1(BASE_TABLE_NAME)
SELECTED_LABELS = ("name", "gtin13", "mpn", "color", "itemCondition", "model", "weight")

# The standard line cap for each layout, and a smaller one for trial loads.
LINE_CAPS = {"v1": 1_000_000, "v2": 50_000}
TRIAL_LINE_CAP = 500

RESUME_TEST_BATCHES = 3


def load_identifiers_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v2 delivery and return its identifier table."""
    warehouse = Warehouse.scratch(spark)
    load_v2(warehouse, read_table(spark, data_dir, "offer_lines_v2"))
    return warehouse.read(CATALOG_TABLES.side)


LOADED_IDENTIFIERS_SQL = f"""
WITH {V2_LINES_CTE}
SELECT id AS prod_id, unnest(identifiers, recursive := true) FROM v2_loaded
"""


def load_chosen_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v1 delivery with a custom property list and return the offer table."""
    warehouse = Warehouse.scratch(spark)
    options = LoadOptions(labels=SELECTED_LABELS, keep_line_no=True)
    load_v1(
        warehouse,
        read_table(spark, data_dir, "offer_lines_v1"),
        BASE_TABLE_NAME,
        options,
    )
    offers = warehouse.read(CRAWL_TABLES.offers)
    return offers.select("line_no", "cluster_id", *property_columns(SELECTED_LABELS))


SELECTED_PROPERTIES_SQL = f"""
WITH {v1_lines(SELECTED_LABELS)}
SELECT line_no, cluster_id, {", ".join(property_columns(SELECTED_LABELS))} FROM v1_good
"""


def load_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery with its standard and trial line caps, and summarize all four loads."""

    def run_capped_load(layout_and_cap: tuple[str, int]) -> DataFrame:
        layout, cap = layout_and_cap
        warehouse = Warehouse.scratch(spark)
        options = LoadOptions(cap=cap)
        lines = read_table(spark, data_dir, f"offer_lines_{layout}")
        if layout == "v1":
            report = load_v1(warehouse, lines, BASE_TABLE_NAME, options)
        else:
            report = load_v2(warehouse, lines, CATALOG_TABLES, options)
        summary = report.to_frame(spark).drop("lines_quarantined")
        config_columns = lit(layout).alias("layout"), lit(cap).cast("long").alias("cap")
        return summary.select(*config_columns, "*")

    configs = [
        (layout, cap)
        for layout in LINE_CAPS
        for cap in (LINE_CAPS[layout], TRIAL_LINE_CAP)
    ]
    return union_all(run_concurrently(spark, run_capped_load, configs))


CAPPED_LOADS_SQL = f"""
WITH {V1_LINES_CTE}, {V2_LINES_CTE}
SELECT 'v1' AS layout, cap::BIGINT AS cap, (SELECT count(*) FROM v1_lines) AS lines_read,
    least(cap, (SELECT count(*) FROM v1_lines)) AS lines_taken,
    (SELECT max(line_no) FROM v1_lines WHERE position <= cap) AS last_line_no,
    (SELECT count(*) FROM v1_good WHERE position <= cap) AS offers_loaded,
    (SELECT count(DISTINCT (url, node_id)) FROM v1_good WHERE position <= cap) AS side_rows
FROM (VALUES ({LINE_CAPS["v1"]}), ({TRIAL_LINE_CAP})) caps(cap)
UNION ALL
SELECT 'v2', cap, (SELECT count(*) FROM v2_lines), least(cap, (SELECT count(*) FROM v2_lines)),
    (SELECT max(line_no) FROM v2_lines WHERE position <= cap),
    (SELECT count(*) FROM v2_loaded WHERE position <= cap),
    (SELECT coalesce(sum(len(identifiers)), 0)::BIGINT FROM v2_loaded WHERE position <= cap)
FROM (VALUES ({LINE_CAPS["v2"]}), ({TRIAL_LINE_CAP})) caps(cap)
"""


def resume_load_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop a v1 load in its second batch, resume it, and summarize key usage."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "offer_lines_v1")
    batch_size = lines.count() // RESUME_TEST_BATCHES + 1
    approvals = iter([True, False])
    with suppress(LoadStoppedError):
        load_v1_in_batches(
            warehouse,
            lines,
            BASE_TABLE_NAME,
            batch_lines=batch_size,
            approve=lambda _: next(approvals),
        )
    load_v1_in_batches(warehouse, lines, BASE_TABLE_NAME, batch_lines=batch_size)
    return summarize_key_usage(
        warehouse.read(CRAWL_TABLES.offers), warehouse.read(CRAWL_TABLES.side)
    )


RESUMED_KEYS_SQL = f"""
WITH {V1_LINES_CTE}
SELECT min(line_no) AS offer_key, url, node_id, count(*) AS n_offers,
    count(DISTINCT cluster_id) AS n_clusters
FROM v1_good GROUP BY url, node_id
"""


def append_crawl_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the v1 delivery to copies of the loaded tables, and count the offers added per key."""
    lines, offers, keys = read_tables(
        spark, data_dir, "offer_lines_v1", "offers", "offer_keys"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({CRAWL_TABLES.offers: offers, CRAWL_TABLES.side: keys})
    append_v1(warehouse, lines, BASE_TABLE_NAME)

    stored_keys = keys.select("offer_key", col("offer_key").alias("stored_key"))
    stored_counts = count_offers_per_key(offers).withColumnRenamed(
        "n_offers", "n_stored"
    )
    n_added = (col("n_offers") - coalesce("n_stored", lit(0))).alias("n_added")
    return (
        summarize_key_usage(
            warehouse.read(CRAWL_TABLES.offers), warehouse.read(CRAWL_TABLES.side)
        )
        .join(stored_keys, "offer_key", "left")
        .join(stored_counts, "offer_key", "left")
        .select(
            *NATURAL_KEY, "offer_key", "stored_key", n_added, "n_offers", "n_clusters"
        )
    )


APPENDED_KEYS_SQL = f"""
WITH {V1_LINES_CTE},
highest AS (
    SELECT greatest(max(offer_key), 0)
    FROM (SELECT offer_key FROM offers UNION SELECT offer_key FROM offer_keys)),
all_keys AS (
    SELECT url, node_id, offer_key, offer_key AS stored_key FROM offer_keys
    UNION ALL
    SELECT url, node_id, (FROM highest) + row_number() OVER (ORDER BY min(line_no)), NULL
    FROM v1_good ANTI JOIN offer_keys USING (url, node_id) GROUP BY url, node_id),
all_offers AS (
    SELECT offer_key, cluster_id, NULL AS line_no FROM offers
    UNION ALL SELECT offer_key, cluster_id, line_no FROM v1_good JOIN all_keys USING (url, node_id))
SELECT url, node_id, offer_key, stored_key, count(line_no) AS n_added,
    count(cluster_id) AS n_offers, count(DISTINCT cluster_id) AS n_clusters
FROM all_keys LEFT JOIN all_offers USING (offer_key) GROUP BY ALL
"""


def upsert_catalog_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the v2 delivery into copies of the loaded tables, and report each offer's outcome."""
    lines, catalog, identifiers = read_tables(
        spark, data_dir, "offer_lines_v2", "catalog_offers", "catalog_identifiers"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        {CATALOG_TABLES.offers: catalog, CATALOG_TABLES.side: identifiers}
    )
    upsert_v2(warehouse, lines)

    offers = warehouse.read(CATALOG_TABLES.offers)
    outcome = coalesce("outcome", lit("kept")).alias("outcome")
    outcomes = offers.join(
        warehouse.read(CATALOG_TABLES.outcomes), "id", "left"
    ).select("id", outcome, "cluster_id", "category", "title", "brand", "price")
    return with_identifier_counts(outcomes, warehouse.read(CATALOG_TABLES.side))


UPSERTED_OFFERS_SQL = f"""
WITH {V2_LINES_CTE},
winners AS (FROM v2_good QUALIFY line_no = max(line_no) OVER (PARTITION BY id))
SELECT id, if(id IN (SELECT id FROM catalog_offers), 'replaced', 'inserted') AS outcome,
    cluster_id, category, title, brand, price, len(identifiers) AS n_identifiers
FROM winners
UNION ALL
SELECT id, 'kept', cluster_id, category, title, brand, price,
    (SELECT count(*) FROM catalog_identifiers WHERE prod_id = id)
FROM catalog_offers ANTI JOIN winners USING (id)
"""
