"""Merge offers whose cluster membership is uncertain.

Each cluster's anchor is an offer with its most frequent title. Every other offer gets a membership
variable: alternative 1, "belongs", has the predicted probability that the offer matches the anchor,
and alternative 2 has the complement.

A value's *support* (the ``backing`` column) is the probability that at least one offer with that
value belongs to the cluster. An attribute's conflicting values are weighted by support, so
probability mass shifts from weakly supported values to the others. An extra "unknown" alternative
is added only if every offer with the attribute is uncertain; it has the probability that none of
them belongs. If all memberships are certain, this reduces to the standard merge.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    product,
    struct,
)

from offerloom.functions.sentences import assignment
from offerloom.learning.matching import score_pairs
from offerloom.operators.alternatives import (
    VALUE_KEY,
    VARIABLE_KEY,
    validate_prefixes,
    filter_conflicting_values,
    number_alternatives,
    unpivot_attributes,
    tag_sentences,
)
from offerloom.operators.dictionaries import ALTERNATIVE_KEY
from offerloom.operators.numbering import number_rows
from offerloom.operators.skew import lookup_join, union_all
from offerloom.operators.tagged import TAGGED_VALUE_KEY
from offerloom.sources.scratch import materialize

MEMBERSHIP_PREFIX = "pm"
BELONGS, STRAYS = 1, 2


class MembershipMerge(NamedTuple):
    """Tagged ``values``, tagged uncertain ``members``, and their shared ``dictionary``."""

    values: DataFrame
    members: DataFrame
    dictionary: DataFrame


def membership_probabilities(
    catalog: DataFrame, identifiers: DataFrame, labeled_pairs: DataFrame
) -> DataFrame:
    """Return ``(id, member_prob)`` for each non-anchor offer, comparing it only to its anchor."""
    title_counts = catalog.groupBy("cluster_id", "title").agg(
        count("title").alias("n"), F.min("id").alias("id")
    )
    sort_key = struct("n", length("title"), bitwise_not("id"))
    anchors = title_counts.groupBy("cluster_id").agg(
        max_by("id", sort_key).alias("right_id")
    )
    members = catalog.select("cluster_id", col("id").alias("left_id"))
    anchor_pairs = materialize(
        lookup_join(members, anchors, ["cluster_id"]).filter(
            col("left_id") != col("right_id")
        )
    )
    scored = score_pairs(anchor_pairs, catalog, identifiers, labeled_pairs)
    return scored.select(
        col("left_id").alias("id"), col("match_prob").alias("member_prob")
    )


def merge_with_membership(
    catalog: DataFrame,
    memberships: DataFrame,
    prefixes: Mapping[str, str],
    dict_name: str,
) -> MembershipMerge:
    """Merge offers using ``(id, member_prob)`` memberships; unlisted offers default to 1.0."""
    validate_prefixes({**prefixes, "cluster_id": MEMBERSHIP_PREFIX})
    dict_col = lit(dict_name).alias("dict_name")
    member_prob = col("member_prob")
    unpivoted = unpivot_attributes(catalog, prefixes, keep=["id"]).join(
        memberships, "id", "left"
    )
    offer_values = unpivoted.fillna({"member_prob": 1.0}).filter(member_prob > 0)
    weighted = materialize(_weight_by_support(offer_values))
    tagged = tag_sentences(number_alternatives(weighted.select(*VALUE_KEY)), prefixes)
    alternatives = materialize(
        lookup_join(tagged, weighted, VALUE_KEY).select(dict_col, "*")
    )

    members = number_rows(memberships, "varnum", ["id"]).select(
        dict_col,
        "id",
        member_prob,
        concat(lit(MEMBERSHIP_PREFIX), "varnum").alias("var"),
    )
    outcomes = create_map(lit(BELONGS), member_prob, lit(STRAYS), 1 - member_prob)
    member_definitions = members.select("*", explode(outcomes).alias("alt", "prob"))
    dictionary = union_all(
        [filter_conflicting_values(alternatives), member_definitions]
    )
    return MembershipMerge(
        alternatives.filter(isnotnull("val")).select(
            *TAGGED_VALUE_KEY, "sentence", "n_offers", "backing", "prob"
        ),
        members.withColumn("sentence", assignment(col("var"), lit(BELONGS))).drop(
            "var"
        ),
        dictionary.select(*ALTERNATIVE_KEY, "prob"),
    )


def _weight_by_support(offer_values: DataFrame) -> DataFrame:
    """Compute each value's ``prob``, adding a null value where the attribute may be unknown."""
    # Use the maximum as a lower bound so that tiny probabilities do not round to 0.
    support = greatest(1 - product(1 - col("member_prob")), F.max("member_prob"))
    value_support = materialize(
        offer_values.groupBy(*VALUE_KEY).agg(
            count("*").alias("n_offers"), support.alias("backing")
        )
    )
    variables = value_support.groupBy(*VARIABLE_KEY).agg(
        F.sum("backing").alias("all_backing"),
        product(1 - col("backing")).alias("unknown"),
    )
    value_prob = col("backing") / col("all_backing") * (1 - col("unknown"))
    known = lookup_join(value_support, variables, VARIABLE_KEY).withColumn(
        "prob", value_prob
    )
    unknown = variables.filter(col("unknown") > 0).withColumn("prob", col("unknown"))
    return union_all([known, unknown]).drop("all_backing", "unknown")
