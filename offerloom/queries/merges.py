"""Queries for merging offers and for the individual steps of the merge pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.layouts import NAME_AND_PRICE, PROPERTY_COLUMNS
from offerloom.operators import alternatives, merge_variants
from offerloom.operators.alternatives import (
    CATALOG_PREFIXES,
    DEFAULT_PREFIXES,
    VALUE_KEY,
)
from offerloom.operators.parsing import parse_names_and_prices
from offerloom.operators.skew import filter_by_batch_keys, union_all
from offerloom.operators.worlds import diff_records
from offerloom.plans.merge import MergeSpec, merge, refresh
from offerloom.queries.common_sql import (
    MERGED_OFFERS_CTE,
    NAME_AND_PRICE_PREFIXES,
    VALUE_SUPPORT_CTE,
    V1_LINES_CTE,
    merged,
    numbered_values_cte,
)
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import read_table, read_tables
from offerloom.sources.warehouse import Warehouse

PREVIEW_CLUSTER_ID_BOUND = 1000
WIDE_MERGE_LIMIT = 1000
WIDE_MERGE_COUNT_COLUMNS = {
    "p_name": "n_names",
    "p_price": "n_prices",
    "p_pricecurrency": "n_currencies",
    "p_availability": "n_availabilities",
    "p_brand": "n_brands",
}


def merge_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's candidate (name, price) records with their lineage sentences."""
    return merge(Warehouse.scratch(spark), read_table(spark, data_dir, "offers"))


MERGED_OFFERS_SQL = f"WITH {MERGED_OFFERS_CTE} SELECT * FROM merged"


def merge_below_cluster_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge for cluster IDs below the bound, still building the full dictionary."""
    offers = read_table(spark, data_dir, "offers")
    return merge(
        Warehouse.scratch(spark),
        offers,
        MergeSpec("preview", below=PREVIEW_CLUSTER_ID_BOUND),
    )


MERGE_PREVIEW_SQL = f"{MERGED_OFFERS_SQL} WHERE cluster_id < {PREVIEW_CLUSTER_ID_BOUND}"


def merge_catalog_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the title, brand and price attributes of the v2 offers."""
    catalog = read_table(spark, data_dir, "catalog_offers")
    return merge(
        Warehouse.scratch(spark), catalog, MergeSpec("catalog", CATALOG_PREFIXES)
    )


MERGED_CATALOG_SQL = f"""
WITH {merged("catalog_offers", {"title": "pt", "brand": "pb", "price": "pp"})}
SELECT * FROM merged
"""


def refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the offers, apply the v1 delivery incrementally, and return the changed records."""
    offers, lines = read_tables(spark, data_dir, "offers", "offer_lines_v1")
    warehouse = Warehouse.scratch(spark)
    spec = MergeSpec("refreshed")
    old_records = materialize(merge(warehouse, offers, spec))
    new_records = refresh(warehouse, parse_names_and_prices(lines), spec)
    return diff_records(
        filter_by_batch_keys(old_records, new_records, ["cluster_id"]),
        new_records,
        NAME_AND_PRICE,
    )


_WEIGHTED_RECORDS_SQL = (
    "SELECT *, 1 / count(*) OVER (PARTITION BY cluster_id) AS prob FROM merged"
)
CHANGED_RECORDS_SQL = f"""
WITH {V1_LINES_CTE},
all_offers AS (
    SELECT cluster_id, p_name, p_price FROM offers
    UNION ALL SELECT cluster_id, p_name, p_price FROM v1_good),
earlier AS (WITH {MERGED_OFFERS_CTE} {_WEIGHTED_RECORDS_SQL}),
later AS (WITH {merged("all_offers", NAME_AND_PRICE_PREFIXES)} {_WEIGHTED_RECORDS_SQL})
SELECT coalesce(o.cluster_id, n.cluster_id) AS cluster_id,
    coalesce(o.p_name, n.p_name) AS p_name, coalesce(o.p_price, n.p_price) AS p_price,
    if(o.prob IS NULL, 'added', if(n.prob IS NULL, 'removed', 'reweighted')) AS effect,
    o.prob AS old_prob, n.prob AS new_prob
FROM earlier o FULL JOIN later n ON o.cluster_id = n.cluster_id
    AND o.p_name IS NOT DISTINCT FROM n.p_name AND o.p_price IS NOT DISTINCT FROM n.p_price
WHERE o.prob IS DISTINCT FROM n.prob
"""


def merge_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write name and price tables with value keys and lineage sentences, and return their union."""
    values = _read_tagged_values(spark, data_dir).select(
        *VALUE_KEY, "value_key", "sentence"
    )
    tables = {
        f"{attr}_values": values.filter(col("attr") == attr) for attr in NAME_AND_PRICE
    }
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(tables)
    return union_all(map(warehouse.read, tables))


TAGGED_VALUES_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT attr, cluster_id, val, value_key, coalesce(assignment, '1') AS sentence FROM numbered
"""


def merge_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random variable for each name or price conflict within a cluster."""
    return alternatives.list_variables(
        read_table(spark, data_dir, "offers"), DEFAULT_PREFIXES
    )


VARIABLES_SQL = f"WITH {MERGED_OFFERS_CTE} SELECT * FROM variables"


def merge_all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alternatives of all default properties without building their Cartesian product."""
    offers = read_table(spark, data_dir, "offers")
    warehouse = Warehouse.scratch(spark)
    factored = merge_variants.build_factored_alternatives(offers, PROPERTY_COLUMNS)
    warehouse.replace({"alternatives": factored})
    return warehouse.read("alternatives")


FACTORED_ALTERNATIVES_SQL = f"""
WITH {numbered_values_cte("offers", dict.fromkeys(PROPERTY_COLUMNS, ""))}
SELECT attr, cluster_id, val, varnum, alt, 1 / cnt AS prob FROM numbered
"""


def merge_weighted_by_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each name and price by the number of offers that contain it."""
    return merge_variants.weight_by_support(
        read_table(spark, data_dir, "offers"), NAME_AND_PRICE
    )


WEIGHTED_VALUES_SQL = f"""
WITH {VALUE_SUPPORT_CTE}
SELECT *, support / sum(support) OVER rivals AS prob, 1 / count(*) OVER rivals AS equal_prob
FROM supported WINDOW rivals AS (PARTITION BY attr, cluster_id)
"""


def merge_observed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge name, price and currency as a tuple, so only observed combinations are returned."""
    offers = read_table(spark, data_dir, "offers")
    return merge_variants.observed_records(
        offers, (*NAME_AND_PRICE, "p_pricecurrency"), "pr"
    )


OBSERVED_RECORDS_SQL = """
WITH records AS (
    SELECT cluster_id, p_name, p_price, p_pricecurrency,
        count(*) OVER (PARTITION BY cluster_id) AS cnt
    FROM offers WHERE coalesce(p_name, p_price, p_pricecurrency) IS NOT NULL
    GROUP BY cluster_id, p_name, p_price, p_pricecurrency)
SELECT * EXCLUDE (cnt),
    if(cnt > 1, 'pr' || dense_rank() OVER (PARTITION BY cnt > 1 ORDER BY cluster_id), NULL) AS var,
    if(cnt > 1, row_number() OVER (PARTITION BY cluster_id ORDER BY p_name NULLS FIRST,
        p_price NULLS FIRST, p_pricecurrency NULLS FIRST), NULL) AS alt,
    1 / cnt AS prob
FROM records
"""


def merge_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge names after normalizing case, whitespace and Unicode form to avoid false conflicts."""
    return merge_variants.normalize_names(read_table(spark, data_dir, "offers"))


def merge_spec_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the v2 offers' free-form specifications, treating each key as an uncertain attribute."""
    return merge_variants.build_specification_alternatives(
        read_table(spark, data_dir, "catalog_offers")
    )


SPECIFICATION_ALTERNATIVES_SQL = """
WITH members AS (
    SELECT cluster_id, unnest(json_keys(doc)) AS spec_key, unnest(json_extract(doc, '$.*')) AS value
    FROM (SELECT cluster_id, TRY_CAST(keyvaluepairs AS JSON) AS doc FROM catalog_offers))
SELECT cluster_id, spec_key, value ->> '$' AS spec_value, count(*) AS n_offers,
    1 / count(*) OVER (PARTITION BY cluster_id, spec_key) AS prob
FROM members WHERE json_type(value) = 'VARCHAR' GROUP BY cluster_id, spec_key, spec_value
"""


def merge_size_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters that would exceed the record limit in a five-property merge."""
    values = alternatives.distinct_values(
        read_table(spark, data_dir, "offers"), WIDE_MERGE_COUNT_COLUMNS
    )
    return alternatives.find_oversized_clusters(
        values, WIDE_MERGE_COUNT_COLUMNS, WIDE_MERGE_LIMIT
    )


OVERSIZED_CLUSTERS_SQL = f"""
WITH sizes AS (
    SELECT cluster_id,
        {", ".join(f"count(DISTINCT {attr}) AS {count_col}" for attr, count_col in WIDE_MERGE_COUNT_COLUMNS.items())},
        (sign({" + ".join(WIDE_MERGE_COUNT_COLUMNS.values())})::HUGEINT
            * {" * ".join(f"greatest({count_col}, 1)" for count_col in WIDE_MERGE_COUNT_COLUMNS.values())}
        )::DECIMAL(38, 0) AS merged_rows
    FROM offers GROUP BY cluster_id)
SELECT *, merged_rows::DOUBLE / (SELECT sum(merged_rows) FROM sizes)::DOUBLE AS output_share
FROM sizes WHERE merged_rows > {WIDE_MERGE_LIMIT}
"""


def present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the offers into one row per non-null name or price."""
    return alternatives.unpivot_attributes(
        read_table(spark, data_dir, "offers"), NAME_AND_PRICE
    )


NON_NULL_VALUES_SQL = (
    f"WITH {MERGED_OFFERS_CTE} SELECT cluster_id, attr, val FROM stated"
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names and prices of each cluster."""
    return alternatives.distinct_values(
        read_table(spark, data_dir, "offers"), NAME_AND_PRICE
    )


DISTINCT_VALUES_SQL = f"WITH {MERGED_OFFERS_CTE} SELECT * FROM vals"


def conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct names or prices in each cluster that has more than one."""
    return alternatives.conflict_counts(distinct_values(spark, data_dir))


CONFLICT_COUNTS_SQL = (
    f"WITH {MERGED_OFFERS_CTE} SELECT attr, cluster_id, cnt FROM variables"
)


def number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to distinct names and prices, sorted by cluster and value bytes."""
    return alternatives.number_values(distinct_values(spark, data_dir))


NUMBERED_VALUES_SQL = (
    f"WITH {MERGED_OFFERS_CTE} SELECT attr, cluster_id, val, value_key FROM numbered"
)


def number_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names and prices, with variable and alternative numbers for conflicting values."""
    return alternatives.number_alternatives(distinct_values(spark, data_dir))


NUMBERED_ALTERNATIVES_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT attr, cluster_id, val, value_key, cnt, varnum, alt FROM numbered
"""


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the conflicting names and prices, each with its variable assignment."""
    conflicts = alternatives.filter_conflicting_values(
        _read_tagged_values(spark, data_dir)
    )
    return conflicts.select(*VALUE_KEY, "cnt", "sentence")


DISPUTED_VALUES_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT attr, cluster_id, val, cnt, assignment AS sentence FROM numbered WHERE cnt > 1
"""


def _read_tagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return alternatives.uncertain_values(
        read_table(spark, data_dir, "offers"), DEFAULT_PREFIXES
    )
