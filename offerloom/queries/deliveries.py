"""Queries that inspect a delivery without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.layouts import CATALOG_COLUMNS, DEFAULT_LABELS, PROPERTY_COLUMNS, V1, V2
from offerloom.operators import audits, integrity, keys, parsing, profiles
from offerloom.operators.skew import union_all
from offerloom.queries.common_sql import V1_LINES_CTE, V2_LINES_CTE, list_literal
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import read_table, read_tables

_PROPERTY_SELECT_LIST = ", ".join(PROPERTY_COLUMNS)


def validate_lines_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the v1 lines that a load would reject, with the reason."""
    return parsing.validate_json(read_table(spark, data_dir, "offer_lines_v1"), "v1")


REJECTED_V1_LINES_SQL = f"""
WITH {V1_LINES_CTE}
SELECT line_no, file_name, fault FROM v1_lines WHERE fault IS NOT NULL
"""


def validate_lines_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the v2 lines that violate the schema or a primary key, with the reason."""
    return parsing.validate_json(read_table(spark, data_dir, "offer_lines_v2"), "v2")


REJECTED_V2_LINES_SQL = f"""
WITH {V2_LINES_CTE}
SELECT line_no, file_name, coalesce(fault, 'repeated_id') AS fault
FROM v2_lines ANTI JOIN v2_loaded USING (line_no)
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in the deliveries for each target primary key."""
    lines = read_tables(spark, data_dir, "offer_lines_v1", "offer_lines_v2")
    return integrity.find_duplicate_keys(*lines)


DUPLICATE_KEYS_SQL = f"""
WITH {V1_LINES_CTE}, {V2_LINES_CTE},
usable AS (FROM v2_lines WHERE fault IS NULL OR fault = 'repeated_identifier'),
occurrences(key_name, id, part1, part2, line_no) AS (
    SELECT 'v1_pair', NULL::BIGINT, url, node_id, line_no FROM v1_good
    UNION ALL SELECT 'v2_id', id, NULL, NULL, line_no FROM usable
    UNION ALL
    SELECT 'v2_identifier', id, unnest(identifiers, recursive := true), line_no FROM usable)
SELECT key_name, id, part1, part2, count(*) AS n,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM occurrences GROUP BY ALL HAVING n > 1
"""


def profile_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both deliveries' top-level fields by JSON type, including missing and unknown ones."""
    return union_all(
        profiles.profile_field_types(
            read_table(spark, data_dir, f"offer_lines_{layout}"), layout
        )
        for layout in ("v1", "v2")
    )


FIELD_TYPES_SQL = f"""
WITH {V1_LINES_CTE}, {V2_LINES_CTE},
docs AS (
    SELECT 'v1' AS layout, {list_literal(V1.fields)} AS own, doc FROM v1_docs
    UNION ALL SELECT 'v2', {list_literal(V2.fields)}, doc FROM v2_docs),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(doc) || own)) AS field FROM docs WHERE doc IS NOT NULL)
SELECT layout, field,
    CASE coalesce(json_type(doc, '$.*')[list_position(json_keys(doc), field)], 'absent')
        WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS json_type,
    list_contains(own, field) AS in_layout, count(*) AS n_lines
FROM fields GROUP BY ALL
"""


def rank_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all property keys by offer count, to help choose which columns to load."""
    return profiles.profile_property_usage(
        read_table(spark, data_dir, "offer_lines_v1")
    )


PROPERTY_USAGE_SQL = f"""
WITH {V1_LINES_CTE}
SELECT e.key AS property_key, count(DISTINCT line_no) AS n_lines, count(*) AS n_uses,
    rank() OVER (ORDER BY n_lines DESC) AS usage_rank,
    list_contains({list_literal(f"/{label}" for label in DEFAULT_LABELS)}, e.key) AS is_loaded
FROM (SELECT line_no, unnest(entries) AS e FROM v1_good) GROUP BY e.key
"""


def compare_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing offers whose cluster, name or price changed in the new delivery."""
    lines, *stored_tables = read_tables(
        spark, data_dir, "offer_lines_v1", "offers", "offer_keys"
    )
    return audits.find_changed_offers(
        parsing.parse_names_and_prices(lines), *stored_tables
    )


CHANGED_OFFERS_SQL = f"""
WITH {V1_LINES_CTE},
latest AS (FROM v1_good QUALIFY line_no = max(line_no) OVER (PARTITION BY url, node_id))
SELECT offer_key, l.cluster_id, l.p_name, l.p_price,
    bool_and(o.cluster_id <> l.cluster_id) AS cluster_changed,
    bool_and(o.p_name IS DISTINCT FROM l.p_name) AS name_changed,
    bool_and(o.p_price IS DISTINCT FROM l.p_price) AS price_changed
FROM latest l JOIN offer_keys USING (url, node_id) JOIN offers o USING (offer_key)
GROUP BY ALL HAVING cluster_changed OR name_changed OR price_changed
"""


def widen_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the default properties of each valid v1 line into columns."""
    return _read_v1_offers(spark, data_dir).select("line_no", *PROPERTY_COLUMNS)


WIDE_PROPERTIES_SQL = (
    f"WITH {V1_LINES_CTE} SELECT line_no, {_PROPERTY_SELECT_LIST} FROM v1_good"
)


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key table that loading the v1 delivery would produce."""
    return keys.assign_keys(_read_v1_offers(spark, data_dir))


ASSIGNED_KEYS_SQL = f"""
WITH {V1_LINES_CTE}
SELECT min(line_no) AS offer_key, url, node_id FROM v1_good GROUP BY url, node_id
"""


def attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer table that loading the v1 delivery would produce."""
    offers = materialize(_read_v1_offers(spark, data_dir))
    return keys.attach_keys(offers, keys.assign_keys(offers), DEFAULT_LABELS)


KEYED_OFFERS_SQL = f"""
WITH {V1_LINES_CTE}
SELECT min(line_no) OVER (PARTITION BY url, node_id) AS offer_key, cluster_id,
    NULL::TEXT AS prop, {_PROPERTY_SELECT_LIST}
FROM v1_good
"""


def project_offers_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog columns of each valid v2 line, before deduplication by id."""
    return parsing.project_offers_v2(_read_v2_offers(spark, data_dir))


DELIVERED_V2_OFFERS_SQL = (
    f"WITH {V2_LINES_CTE} SELECT {', '.join(CATALOG_COLUMNS)} FROM v2_good"
)


def explode_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the identifiers of each valid v2 line, before deduplication by id."""
    return parsing.explode_identifiers(_read_v2_offers(spark, data_dir))


DELIVERED_IDENTIFIERS_SQL = f"""
WITH {V2_LINES_CTE}
SELECT id AS prod_id, unnest(identifiers, recursive := true) FROM v2_good
"""


def _read_v1_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.good_lines(
        parsing.flatten_v1(read_table(spark, data_dir, "offer_lines_v1"))
    )


def _read_v2_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.good_lines(
        parsing.parse_v2(read_table(spark, data_dir, "offer_lines_v2"))
    )
