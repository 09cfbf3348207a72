"""Score a cluster's conflicting names and prices with a model trained on reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    percentile_approx,
    size,
    try_divide,
    when,
    xxhash64,
)

from offerloom.functions.addresses import host_of
from offerloom.functions.prices import guessed_amount
from offerloom.functions.text import words
from offerloom.layouts import NAME_AND_PRICE
from offerloom.learning.logistic import LogisticModel, to_feature_columns
from offerloom.operators.alternatives import (
    VALUE_KEY,
    VARIABLE_KEY,
    conflict_counts,
    unpivot_attributes,
)
from offerloom.operators.skew import lookup_join, add_group_aggregates
from offerloom.operators.worlds import get_latest_verdicts
from offerloom.sources.scratch import materialize


def score_values(
    offers: DataFrame, keys: DataFrame, reviews: DataFrame, held_out: Column
) -> DataFrame:
    """Predict the probability that each conflicting value is correct, as ``score``.

    ``prob`` is the score normalized within each cluster and attribute. The model is trained on
    the reviewed values that are not held out.
    """
    features = _feature_expressions()
    features_df = materialize(
        _aggregate_votes(offers, keys)
        .select(*VALUE_KEY, *to_feature_columns(features))
        .join(get_latest_verdicts(reviews), list(VALUE_KEY), "left")
    )
    train_df = features_df.filter(isnotnull("verdict") & ~held_out)
    model = LogisticModel.fit(train_df, list(features), "verdict")
    scored = features_df.select(
        *VALUE_KEY, "verdict", model.probability().alias("score")
    )
    with_totals = add_group_aggregates(scored, VARIABLE_KEY, all_scores=F.sum("score"))
    return with_totals.select(
        *scored.columns, (col("score") / col("all_scores")).alias("prob")
    )


def _aggregate_votes(offers: DataFrame, keys: DataFrame) -> DataFrame:
    """Count the votes for each conflicting value and for the terms it contains.

    A shop gets one vote for each distinct value it lists. A name's terms are its words and a
    price's term is its amount, so that different spellings of the same value support each other.
    """
    hosts = keys.select("offer_key", host_of(col("url")).alias("host"))
    voter = coalesce("host", col("offer_key").cast("string"))
    with_voters = lookup_join(offers, hosts, ["offer_key"], "left").withColumn(
        "voter", voter
    )
    is_price = col("attr") == "p_price"
    amount = col("amount")
    price_terms = array(coalesce(amount.cast("string"), "val"))
    values = materialize(
        unpivot_attributes(with_voters, NAME_AND_PRICE, keep=["voter"])
        .groupBy(*VALUE_KEY)
        .agg(count_distinct("voter").alias("votes"))
        .withColumn("amount", when(is_price, guessed_amount(col("val"))))
        .withColumn("terms", when(is_price, price_terms).otherwise(words(col("val"))))
    )
    conflict_stats = conflict_counts(
        values,
        F.sum("votes").alias("all_votes"),
        F.max("votes").alias("most_votes"),
        F.max(size("terms")).alias("most_terms"),
        percentile_approx(amount, 0.5).alias("median_amount"),
    )
    return lookup_join(_with_term_votes(values), conflict_stats, VARIABLE_KEY)


def _with_term_votes(values: DataFrame) -> DataFrame:
    # Terms far outnumber values, so shuffle both as hashes instead of strings.
    join_keys = ["cluster_id", "value_hash"]
    hashed = values.withColumn("value_hash", xxhash64("attr", "val"))
    terms = hashed.withColumn("term", explode("terms")).select(
        *join_keys, "votes", xxhash64(*VARIABLE_KEY, "term").alias("term_hash")
    )
    term_votes = (
        add_group_aggregates(terms, ["term_hash"], term_votes=F.sum("votes"))
        .groupBy(*join_keys)
        .agg(
            avg("term_votes").alias("mean_term_votes"),
            F.max("term_votes").alias("best_term_votes"),
        )
    )
    return hashed.withColumn("n_terms", size("terms")).join(
        term_votes, join_keys, "left"
    )


def _feature_expressions() -> dict[str, Column]:
    """Build each feature per attribute, so one model learns separate name and price weights."""
    votes = col("votes")
    all_votes = col("all_votes")
    distance = F.abs(log("amount") - log("median_amount"))
    common_features = {
        "base": lit(1),
        "votes": log(votes),
        "vote_share": votes / all_votes,
        "against_leader": votes / col("most_votes"),
        "rivals": log("cnt"),
        "term_votes": log("mean_term_votes"),
        "term_share": col("mean_term_votes") / all_votes,
        "best_term_share": col("best_term_votes") / all_votes,
    }
    attr_features = {
        "p_name": {"completeness": try_divide("n_terms", "most_terms")},
        "p_price": {
            "has_amount": distance.isNotNull(),
            "near_median": exp(-2 * distance),
        },
    }
    return {
        f"{attr}_{name}": when(col("attr") == attr, feature)
        for attr in NAME_AND_PRICE
        for name, feature in (common_features | attr_features[attr]).items()
    }
