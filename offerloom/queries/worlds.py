"""Probabilistic queries over merged offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.layouts import NAME_AND_PRICE
from offerloom.operators import worlds
from offerloom.operators.alternatives import distinct_values
from offerloom.operators.trust import estimate_trust
from offerloom.queries.common_sql import (
    HOST_EXPR,
    MERGED_OFFERS_CTE,
    VALUE_SUPPORT_CTE,
    amount,
    lowered,
)
from offerloom.sources.tables import read_table, read_tables
from offerloom.sources.warehouse import Warehouse

TOP_RECORDS = 3
PRICE_LIMITS = {"lamp": 50, "set": 100, "black": 200}
WORLD_SEED = 42
TRUST_ITERATIONS = 10


def merged_row_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged record with its probability and the number of matching offers."""
    return worlds.compute_record_probabilities(read_table(spark, data_dir, "offers"))


RECORD_PROBABILITIES_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT m.cluster_id, m.p_name, m.p_price, 1 / count(*) OVER rivals AS prob,
    count(*) OVER rivals = 1 AS is_certain, count(offer_key) AS n_offers
FROM merged m LEFT JOIN offers o ON o.cluster_id = m.cluster_id
    AND o.p_name IS NOT DISTINCT FROM m.p_name AND o.p_price IS NOT DISTINCT FROM m.p_price
GROUP BY m.cluster_id, m.p_name, m.p_price WINDOW rivals AS (PARTITION BY m.cluster_id)
"""


def most_likely_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most probable records, weighting values by offer count."""
    return worlds.get_top_records(read_table(spark, data_dir, "offers"), TOP_RECORDS)


TOP_RECORDS_SQL = f"""
WITH {VALUE_SUPPORT_CTE},
weighed AS (
    SELECT cluster_id, n.val AS p_name, p.val AS p_price,
        coalesce(n.support, 1) * coalesce(p.support, 1) AS weight
    FROM (FROM supported WHERE attr = 'p_name') n
    FULL JOIN (FROM supported WHERE attr = 'p_price') p USING (cluster_id))
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY -weight, p_name, p_price) AS record_rank,
    p_name, p_price, weight / sum(weight) OVER (PARTITION BY cluster_id) AS prob
FROM weighed QUALIFY record_rank <= {TOP_RECORDS}
"""


def expected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected price, standard deviation and range per product and currency."""
    return worlds.compute_price_expectations(read_table(spark, data_dir, "offers"))


PRICE_EXPECTATIONS_SQL = f"""
WITH prices AS (
    SELECT DISTINCT cluster_id, p_pricecurrency, p_price, ({amount("p_price")})::DOUBLE AS amount
    FROM offers WHERE p_price IS NOT NULL)
SELECT cluster_id, p_pricecurrency, count(*) AS n_prices, count(amount) AS n_plain,
    avg(amount) AS expected_price, stddev_pop(amount) AS price_stddev,
    min(amount) AS min_price, max(amount) AS max_price
FROM prices GROUP BY ALL
"""


def search_uncertain_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search products by name substring and price limit, returning each match's probability."""
    return worlds.search_products(read_table(spark, data_dir, "offers"), PRICE_LIMITS)


SEARCH_MATCHES_SQL = f"""
WITH {MERGED_OFFERS_CTE},
searches(term, price_limit) AS (VALUES {", ".join(map(str, PRICE_LIMITS.items()))})
SELECT term, cluster_id,
    avg(contains({lowered("val")}, term)::INT) FILTER (attr = 'p_name')
        * avg((({amount("val")} < price_limit) IS TRUE)::INT) FILTER (attr = 'p_price') AS prob,
    prob = 1 AS is_certain
FROM vals, searches GROUP BY term, cluster_id HAVING prob > 0
"""


def name_existence_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name's expected product count and the probability that any product has it."""
    return worlds.compute_existence_probabilities(
        read_table(spark, data_dir, "offers"), "p_name"
    )


NAME_EXISTENCE_SQL = f"""
WITH {MERGED_OFFERS_CTE}
SELECT val AS p_name, count(*) AS n_clusters, sum(1 / cnt) AS expected_clusters,
    sum((1 - 1 / cnt) / cnt) AS variance_clusters, 1 - product(1 - 1 / cnt) AS prob_exists
FROM numbered WHERE attr = 'p_name' GROUP BY val
"""


def rank_uncertain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters with conflicts by their number of possible records to prioritize reviews."""
    return worlds.rank_by_uncertainty(read_table(spark, data_dir, "offers"))


UNCERTAINTY_RANKING_SQL = f"""
WITH {VALUE_SUPPORT_CTE},
clusters AS (
    SELECT cluster_id, count(*) FILTER (attr = 'p_name') AS n_names,
        count(*) FILTER (attr = 'p_price') AS n_prices,
        greatest(n_names, 1) * greatest(n_prices, 1) AS n_worlds, -sum(p * log2(p)) AS bits
    FROM (SELECT *, support / sum(support) OVER (PARTITION BY attr, cluster_id) AS p FROM supported)
    GROUP BY cluster_id)
SELECT * EXCLUDE (bits), rank() OVER (ORDER BY n_worlds DESC) AS uncertainty_rank,
    log2(n_worlds) AS equal_bits, bits AS weighted_bits
FROM clusters WHERE n_worlds > 1
"""


def sample_possible_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one possible world, with a single name and price per product."""
    return worlds.sample_world(read_table(spark, data_dir, "offers"), WORLD_SEED)


def condition_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posterior name and price probabilities, ruling out values reviewed as incorrect."""
    offers, reviews = read_tables(spark, data_dir, "offers", "value_reviews")
    return worlds.condition_on_verdicts(
        distinct_values(offers, NAME_AND_PRICE), reviews
    )


CONDITIONED_VALUES_SQL = f"""
WITH {MERGED_OFFERS_CTE},
verdicts AS (
    SELECT attr, cluster_id, val, last(is_correct ORDER BY reviewed_at, review_id) AS verdict
    FROM value_reviews WHERE is_correct IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, (verdict IS NOT false)::INT AS survives
    FROM numbered LEFT JOIN verdicts USING (attr, cluster_id, val))
SELECT attr, cluster_id, val, 1 / cnt AS prior, verdict,
    survives / nullif(sum(survives) OVER (PARTITION BY attr, cluster_id), 0) AS posterior
FROM judged
"""


def weigh_prices_by_shop_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight conflicting prices by estimated shop trust, and write the trust scores."""
    offers, keys = read_tables(spark, data_dir, "offers", "offer_keys")
    estimate = estimate_trust(offers, keys, TRUST_ITERATIONS)
    Warehouse.scratch(spark).replace({"shop_trust": estimate.shops})
    return estimate.prices


def _trust_iteration_sql(iteration: int) -> str:
    return f"""
prices_{iteration} AS MATERIALIZED (
    SELECT cluster_id, p_price, count(*) AS n_shops,
        sum(trust) / sum(sum(trust)) OVER (PARTITION BY cluster_id) AS prob
    FROM claims JOIN trust_{iteration - 1} USING (host) GROUP BY cluster_id, p_price),
trust_{iteration} AS MATERIALIZED (
    SELECT host, avg(prob) AS trust
    FROM claims JOIN prices_{iteration} USING (cluster_id, p_price) GROUP BY host)"""


_TRUST_ITERATIONS_CTE = f"""
claims AS MATERIALIZED (
    SELECT DISTINCT {HOST_EXPR} AS host, cluster_id, p_price
    FROM offers JOIN offer_keys USING (offer_key) WHERE p_price IS NOT NULL
    QUALIFY count(DISTINCT p_price) OVER (PARTITION BY cluster_id) > 1),
trust_0 AS (SELECT DISTINCT host, 1::DOUBLE AS trust FROM claims),
{",".join(_trust_iteration_sql(iteration + 1) for iteration in range(TRUST_ITERATIONS))}"""
TRUSTED_PRICES_SQL = (
    f"WITH {_TRUST_ITERATIONS_CTE} SELECT * FROM prices_{TRUST_ITERATIONS}"
)
