"""Probabilistic queries over the possible worlds of a merge.

A cluster's name and price are independent variables, so most results are computed from the two
value lists without building the merged table, which is their Cartesian product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    equal_null,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    max_by,
    row_number,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offerloom.functions.prices import plain_amount
from offerloom.functions.sentences import uniform_probability
from offerloom.functions.text import lower_ascii
from offerloom.layouts import NAME_AND_PRICE
from offerloom.operators.alternatives import (
    VALUE_KEY,
    VARIABLE_KEY,
    count_values,
    distinct_values,
    unpivot_attributes,
    count_value_support,
)
from offerloom.operators.numbering import rank_by_count
from offerloom.operators.skew import (
    TILE_ROWS,
    combine_sides,
    lookup_join,
    split_by_group_size,
    union_all,
    add_group_aggregates,
)
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize

_COUNT_COLUMNS = {"p_name": "n_names", "p_price": "n_prices"}


def compute_record_probabilities(
    offers: DataFrame, attrs: Sequence[str] = NAME_AND_PRICE
) -> DataFrame:
    """Return every merged record with its probability and the number of offers that match it.

    Offers of clusters small enough to fit in one tile are shuffled once; their records never are.
    """
    small, large = split_by_group_size(
        offers, ["cluster_id"], int(TILE_ROWS ** (1 / len(attrs)))
    )
    return union_all(
        [
            _build_small_cluster_records(small, attrs),
            _build_large_cluster_records(large, attrs),
        ]
    )


def _build_small_cluster_records(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Collect offers per value, then count each record's matches among its first value's offers."""
    other_attrs = attrs[1:]
    # Unpivoting after the shuffle yields one row per attribute, so scale the partitions to match.
    n_partitions = get_shuffle_partitions(offers.sparkSession) * len(attrs)
    by_cluster = offers.repartition(n_partitions, "cluster_id")
    unpivoted = unpivot_attributes(
        by_cluster.withColumn("_offer", struct(*other_attrs)), attrs, ["_offer"]
    )
    values = unpivoted.groupBy(*VALUE_KEY).agg(collect_list("_offer").alias("offers"))
    combined = combine_sides(values, ["cluster_id"], "attr", attrs, tile_rows=None)

    def matches_record(offer: Column) -> Column:
        conditions = (equal_null(offer[attr], col(attr)["val"]) for attr in other_attrs)
        return reduce(and_, conditions, lit(True))

    candidates = coalesce(*(col(attr)["offers"] for attr in attrs))
    n_offers = size(F.filter(candidates, matches_record)).cast("long")
    return _project_records(
        combined.withColumn("n_offers", n_offers), attrs, "n_offers"
    )


def _build_large_cluster_records(offers: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Build records in tiles and join their offer counts, so no task processes a whole cluster."""
    record_key = ["cluster_id", *attrs]
    offer_counts = materialize(
        offers.groupBy(*record_key).agg(count("*").alias("n_offers"))
    )
    combined = combine_sides(
        distinct_values(offer_counts, attrs), ["cluster_id"], "attr", attrs
    )
    return lookup_join(
        _project_records(combined, attrs), offer_counts, record_key, "left"
    ).fillna({"n_offers": 0})


def _project_records(
    combined: DataFrame, attrs: Sequence[str], *extra_cols: str
) -> DataFrame:
    return combined.select(
        "cluster_id",
        *(col(attr)["val"].alias(attr) for attr in attrs),
        uniform_probability(col("n_combinations")).alias("prob"),
        (col("n_combinations") == 1).alias("is_certain"),
        *extra_cols,
    )


def diff_records(old: DataFrame, new: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Return the records added, removed or reweighted between two snapshots of a merged table."""
    record_key = ["cluster_id", *attrs]
    snapshots = union_all(
        df.select(*record_key, lit(is_new).alias("_new"))
        for df, is_new in ((old, False), (new, True))
    )
    records = snapshots.groupBy(*record_key).agg(
        bool_or(~col("_new")).alias("_in_old"), bool_or("_new").alias("_in_new")
    )
    with_counts = add_group_aggregates(
        records, ["cluster_id"], _n_old=count_if("_in_old"), _n_new=count_if("_in_new")
    )
    effect = (
        when(~col("_in_old"), "added")
        .when(~col("_in_new"), "removed")
        .when(col("_n_old") != col("_n_new"), "reweighted")
    )
    return with_counts.select(
        *record_key,
        effect.alias("effect"),
        when(col("_in_old"), uniform_probability(col("_n_old"))).alias("old_prob"),
        when(col("_in_new"), uniform_probability(col("_n_new"))).alias("new_prob"),
    ).filter(isnotnull("effect"))


def get_top_records(offers: DataFrame, top_k: int) -> DataFrame:
    """Return each cluster's ``top_k`` name and price records, weighting values by their support.

    A top-k record must have both a top-k name and a top-k price, so only those values are
    combined. Spark also applies that rank filter before the shuffle.
    """
    values = count_value_support(offers, NAME_AND_PRICE)
    by_support = Window.partitionBy(*VARIABLE_KEY).orderBy(desc("support"), "val")
    ranked = values.withColumn("_rank", row_number().over(by_support))
    totals = values.groupBy(*VARIABLE_KEY).agg(F.sum("support").alias("total"))
    top_values = ranked.filter(col("_rank") <= top_k).join(totals, list(VARIABLE_KEY))

    value = struct("val", "support", "total")
    candidates = top_values.groupBy("cluster_id").agg(
        *(
            collect_list(when(_is_attr(attr), value)).alias(attr)
            for attr in NAME_AND_PRICE
        )
    )
    for attr in NAME_AND_PRICE:
        candidates = candidates.withColumn(attr, explode_outer(attr))

    def product(field: str) -> Column:
        name, price = (coalesce(col(attr)[field], lit(1)) for attr in NAME_AND_PRICE)
        return name.cast("decimal(18,0)") * price

    by_weight = Window.partitionBy("cluster_id").orderBy(
        product("support").desc(), "p_name.val", "p_price.val"
    )
    return candidates.select(
        "cluster_id",
        row_number().over(by_weight).cast("long").alias("record_rank"),
        *(col(attr)["val"].alias(attr) for attr in NAME_AND_PRICE),
        (product("support").cast("double") / product("total").cast("double")).alias(
            "prob"
        ),
    ).filter(col("record_rank") <= top_k)


def compute_price_expectations(offers: DataFrame) -> DataFrame:
    """Compute the mean, stddev, min and max of distinct plain prices per cluster and currency."""
    group_cols = ["cluster_id", "p_pricecurrency"]
    prices = (
        offers.filter(isnotnull("p_price")).select(*group_cols, "p_price").distinct()
    )
    amount = col("amount")
    stddev = when(F.min(amount) == F.max(amount), 0.0).otherwise(stddev_pop(amount))
    return (
        prices.withColumn("amount", plain_amount(col("p_price")))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_prices"),
            count(amount).alias("n_plain"),
            try_divide(F.sum(amount).cast("double"), count(amount)).alias(
                "expected_price"
            ),
            stddev.alias("price_stddev"),
            F.min(amount).cast("double").alias("min_price"),
            F.max(amount).cast("double").alias("max_price"),
        )
    )


def search_products(
    offers: DataFrame, price_limits: Mapping[str, int | Decimal]
) -> DataFrame:
    """For each term, compute the probability that a product matches and costs less than its limit.

    Terms match any substring of the name, ignoring ASCII case. All searches run in a single pass.
    """
    name = when(_is_attr("p_name"), lower_ascii(col("val")))
    amount = when(_is_attr("p_price"), plain_amount(col("val")))
    values = distinct_values(offers, NAME_AND_PRICE).withColumns(
        {"name": name, "amount": amount}
    )
    hits = [
        struct(
            lit(term).alias("term"),
            count_if(col("name").contains(lower_ascii(lit(term)))).alias("names"),
            count_if(col("amount") < limit).alias("prices"),
        )
        for term, limit in price_limits.items()
    ]
    name_prob = col("names") / col("n_names")
    price_prob = col("prices") / col("n_prices")
    return (
        count_values(values, _COUNT_COLUMNS, array(*hits).alias("hits"))
        .select("cluster_id", "n_names", "n_prices", inline("hits"))
        .filter((col("names") > 0) & (col("prices") > 0))
        .select(
            "term",
            "cluster_id",
            (name_prob * price_prob).alias("prob"),
            ((name_prob == 1) & (price_prob == 1)).alias("is_certain"),
        )
    )


def compute_existence_probabilities(offers: DataFrame, attr: str) -> DataFrame:
    """Compute each value's expected cluster count and the probability that any cluster has it."""
    values = offers.filter(isnotnull(attr)).select("cluster_id", attr).distinct()
    prob = col("_chance")
    return (
        add_group_aggregates(
            values, ["cluster_id"], _chance=uniform_probability(count("*"))
        )
        .groupBy(attr)
        .agg(
            count("*").alias("n_clusters"),
            F.sum(prob).alias("expected_clusters"),
            F.sum(prob * (1 - prob)).alias("variance_clusters"),
            (1 - F.product(1 - prob)).alias("prob_exists"),
        )
    )


def rank_by_uncertainty(offers: DataFrame) -> DataFrame:
    """Rank disputed clusters by number of possible records and report their entropy in bits."""
    support = col("support")
    entropy = log2(F.sum(support)) - F.sum(support * log2(support)) / F.sum(support)
    variables = (
        count_value_support(offers, NAME_AND_PRICE)
        .groupBy(*VARIABLE_KEY)
        .agg(count("*").alias("cnt"), when(count("*") > 1, entropy).alias("bits"))
    )
    counts = [
        F.sum(when(_is_attr(attr), col("cnt")).otherwise(0)).alias(name)
        for attr, name in _COUNT_COLUMNS.items()
    ]
    disputed_clusters = (
        variables.groupBy("cluster_id")
        .agg(*counts, F.sum("bits").alias("weighted_bits"))
        .withColumn(
            "n_worlds", greatest("n_names", lit(1)) * greatest("n_prices", lit(1))
        )
        .filter(col("n_worlds") > 1)
    )
    return rank_by_count(
        materialize(disputed_clusters), "n_worlds", "uncertainty_rank"
    ).select(
        "cluster_id",
        "n_names",
        "n_prices",
        "n_worlds",
        "uncertainty_rank",
        log2("n_worlds").alias("equal_bits"),
        "weighted_bits",
    )


def sample_world(offers: DataFrame, seed: int) -> DataFrame:
    """Sample one name and one price per cluster, uniformly from its distinct values.

    Selects the value with the lowest seeded hash, so the sample depends only on seed and values.
    """
    sort_key = struct(xxhash64(lit(seed), *VALUE_KEY), "val")
    samples = [
        F.min(when(_is_attr(attr), sort_key))["val"].alias(attr)
        for attr in NAME_AND_PRICE
    ]
    return count_values(
        distinct_values(offers, NAME_AND_PRICE), _COUNT_COLUMNS, *samples
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each reviewed value, ignoring skipped reviews."""
    verdict = max_by("is_correct", struct("reviewed_at", "review_id")).alias("verdict")
    return reviews.filter(isnotnull("is_correct")).groupBy(*VALUE_KEY).agg(verdict)


def condition_on_verdicts(values: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each value's prior, and its posterior after excluding values reviewed as incorrect.

    If all values of a variable are incorrect, the evidence is impossible and the posterior is null.
    """
    is_possible = coalesce("verdict", lit(True))
    with_verdicts = values.join(get_latest_verdicts(reviews), list(VALUE_KEY), "left")
    with_priors = add_group_aggregates(
        with_verdicts,
        VARIABLE_KEY,
        prior=uniform_probability(count("*")),
        _survivors=count_if(is_possible),
    )
    posterior = try_divide(is_possible.cast("double"), col("_survivors"))
    return with_priors.select(
        *VALUE_KEY, "prior", "verdict", posterior.alias("posterior")
    )


def _is_attr(attr: str) -> Column:
    return col("attr") == attr
