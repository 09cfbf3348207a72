"""Truth discovery on prices: iteratively estimate shop trust and price probabilities."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull, lit

from offerloom.functions.addresses import host_of
from offerloom.operators.skew import lookup_join, union_all, add_group_aggregates
from offerloom.sources.scratch import materialize

# Clusters with more claims than this are aggregated across tasks instead of in a single task.
CLAIMS_PER_TASK = 20_000

_PRICE_KEY = ("cluster_id", "p_price")


class TrustEstimate(NamedTuple):
    """``prices`` has ``(cluster_id, p_price, n_shops, prob)``; ``shops`` has ``(host, trust)``."""

    prices: DataFrame
    shops: DataFrame


def get_disputed_claims(offers: DataFrame, offer_keys: DataFrame) -> DataFrame:
    """Return distinct ``(host, cluster_id, p_price)`` claims of clusters with conflicting prices."""
    hosts = offer_keys.select("offer_key", host_of(col("url")).alias("host"))
    priced_offers = lookup_join(
        offers.filter(isnotnull("p_price")), hosts, ["offer_key"]
    )
    claims = priced_offers.select("host", *_PRICE_KEY).distinct()
    disputed_clusters = (
        claims.groupBy("cluster_id")
        .agg(count("*").alias("n_claims"), count_distinct("p_price").alias("n_prices"))
        .filter(col("n_prices") > 1)
    )
    return lookup_join(claims, disputed_clusters.drop("n_prices"), ["cluster_id"])


def estimate_trust(
    offers: DataFrame,
    offer_keys: DataFrame,
    iterations: int,
    claims_per_task: int = CLAIMS_PER_TASK,
) -> TrustEstimate:
    """Alternately estimate price probabilities and shop trust, starting from uniform trust.

    A price's probability is its share of the total trust of all claims in its cluster, and a
    shop's trust is the mean probability of its claims. Claims are partitioned by cluster once and
    persisted, so as long as the trust table is small enough to broadcast, each iteration shuffles
    only per-shop sums.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed: {iterations}")
    claims = materialize(get_disputed_claims(offers, offer_keys))
    is_large_cluster = col("n_claims") > claims_per_task
    small_cluster_claims = (
        claims.filter(~is_large_cluster)
        .repartition("cluster_id")
        .sortWithinPartitions(*_PRICE_KEY)
    )
    subsets = [(small_cluster_claims.persist(), _sum_scores_with_window)]
    try:
        if not claims.filter(is_large_cluster).isEmpty():
            subsets.append((claims.filter(is_large_cluster), _sum_scores_with_join))
        shops = None
        for _ in range(iterations):
            scored = union_all(
                sum_scores(_join_trust(subset, shops)) for subset, sum_scores in subsets
            )
            scored = scored.withColumn("prob", col("score") / col("cluster_score"))
            shops = materialize(scored.groupBy("host").agg(avg("prob").alias("trust")))
        prices = scored.groupBy(*_PRICE_KEY).agg(
            count("*").alias("n_shops"), F.max("prob").alias("prob")
        )
        return TrustEstimate(materialize(prices), shops)
    finally:
        small_cluster_claims.unpersist()


def _join_trust(claims: DataFrame, shops: DataFrame | None) -> DataFrame:
    if shops is None:
        return claims.withColumn("trust", lit(1.0))
    return lookup_join(claims, shops, ["host"])


def _sum_scores_with_window(claims: DataFrame) -> DataFrame:
    return claims.withColumns(
        {
            "score": F.sum("trust").over(Window.partitionBy(*_PRICE_KEY)),
            "cluster_score": F.sum("trust").over(Window.partitionBy("cluster_id")),
        }
    )


def _sum_scores_with_join(claims: DataFrame) -> DataFrame:
    scores = claims.groupBy(*_PRICE_KEY).agg(F.sum("trust").alias("score"))
    return lookup_join(
        claims,
        add_group_aggregates(scores, ["cluster_id"], cluster_score=F.sum("score")),
        _PRICE_KEY,
    )
