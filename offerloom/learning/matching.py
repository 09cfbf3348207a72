"""Predict whether two v2 offers are the same product, using a model trained on labeled pairs.

All features are symmetric in the two offers, and none uses an offer id or a cluster id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
)

from offerloom.functions.prices import guessed_amount
from offerloom.functions.text import strip, words
from offerloom.learning.logistic import LogisticModel, to_feature_columns
from offerloom.operators.linking import is_product_code
from offerloom.operators.skew import lookup_join, union_all
from offerloom.sources.scratch import materialize

PAIR_KEY = ("left_id", "right_id")

# Matches model numbers, such as the digits of 'XT-58051', in both titles and identifiers.
_MODEL_NUMBER_PATTERN = "(?<![0-9A-Za-z])[0-9]{3,6}(?![0-9A-Za-z])"


def match_pairs(
    pairs: DataFrame, catalog: DataFrame, identifiers: DataFrame, held_out: Column
) -> DataFrame:
    """Return the unlabeled and held-out pairs with ``match_prob`` and ``predicted`` added."""
    features = materialize(
        lookup_join(pairs, pair_features(pairs, catalog, identifiers), PAIR_KEY)
    )
    is_train = isnotnull("is_match") & ~held_out
    model = fit_matcher(features.filter(is_train))
    return (
        features.filter(~is_train)
        .select(*pairs.columns, model.probability().alias("match_prob"))
        .withColumn("predicted", col("match_prob") >= 0.5)
    )


def score_pairs(
    pairs: DataFrame,
    catalog: DataFrame,
    identifiers: DataFrame,
    labeled_pairs: DataFrame,
) -> DataFrame:
    """Train on all labeled pairs and return ``(left_id, right_id, match_prob)`` for staged ones."""
    labeled = labeled_pairs.filter(isnotnull("is_match"))
    features = materialize(
        pair_features(union_all([pairs, labeled]), catalog, identifiers)
    )
    model = fit_matcher(lookup_join(labeled, features, PAIR_KEY))
    return pairs.join(features, list(PAIR_KEY)).select(
        *PAIR_KEY, model.probability().alias("match_prob")
    )


def fit_matcher(labeled_pairs: DataFrame) -> LogisticModel:
    """Fit an ``is_match`` model on labeled pairs that include the :func:`pair_features` columns."""
    return LogisticModel.fit(labeled_pairs, list(_feature_expressions()), "is_match")


def pair_features(
    pairs: DataFrame, catalog: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Compute features for each distinct ``(left_id, right_id)`` whose offers both exist."""
    tokens = materialize(extract_match_tokens(catalog, identifiers))
    token_counts = tokens.groupBy("id").agg(
        count("*").alias("n_marks"), count_if("is_model").alias("n_models")
    )
    with_counts = catalog.join(token_counts, "id", "left")
    profiles = materialize(
        with_counts.select("id", struct(*profile_fields()).alias("profile"))
    )
    enriched = pairs.select(*PAIR_KEY).distinct()
    for side in ("left", "right"):
        enriched = lookup_join(
            enriched, profiles.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    flagged = enriched.join(
        _flag_shared_tokens(enriched, tokens), list(PAIR_KEY), "left"
    )
    return flagged.select(*PAIR_KEY, *to_feature_columns(_feature_expressions()))


def profile_fields() -> list[Column]:
    """Return the offer fields used by the features; requires ``n_marks`` and ``n_models``."""
    return [
        words(col("title")).alias("title"),
        words(col("description")).alias("description"),
        words(col("spectablecontent")).alias("specs"),
        nullif(lower(strip(col("brand"))), lit("")).alias("brand"),
        log(guessed_amount(col("price"))).alias("log_price"),
        coalesce("n_marks", lit(0)).alias("n_marks"),
        coalesce("n_models", lit(0)).alias("n_models"),
    ]


def with_features(pairs: DataFrame) -> DataFrame:
    """Add features from ``left`` and ``right`` profiles with ``codes`` and ``models`` arrays."""
    overlaps = {
        "shares_code": arrays_overlap("left.codes", "right.codes"),
        "shares_model": arrays_overlap("left.models", "right.models"),
    }
    return pairs.withColumns(overlaps).select(
        *pairs.columns, *to_feature_columns(_feature_expressions())
    )


def extract_match_tokens(catalog: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Extract each offer's product codes and model numbers as ``(id, is_model, mark)`` rows."""
    code = ltrim(lower(strip(col("id_val"))), lit("0"))
    codes = identifiers.select(col("prod_id").alias("id"), code.alias("mark"))
    texts = union_all([codes, catalog.select("id", col("title").alias("mark"))])
    model_numbers = regexp_extract_all("mark", lit(_MODEL_NUMBER_PATTERN), 0)
    models = texts.withColumn("mark", explode(model_numbers))
    return union_all(
        [
            codes.filter(is_product_code(col("mark"))).withColumn(
                "is_model", lit(False)
            ),
            models.withColumn("is_model", lit(True)),
        ]
    ).distinct()


def _flag_shared_tokens(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    # Probe from the offer with fewer tokens to limit join fan-out when the other has many.
    left_is_smaller = col("left.n_marks") <= col("right.n_marks")
    oriented = pairs.select(
        *PAIR_KEY,
        when(left_is_smaller, col("left_id")).otherwise(col("right_id")).alias("id"),
        when(left_is_smaller, col("right_id")).otherwise(col("left_id")).alias("other"),
    )
    probes = lookup_join(oriented, tokens, ["id"]).withColumn("id", col("other"))
    return (
        lookup_join(probes, tokens, tokens.columns, "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(
            bool_or("is_model").alias("shares_model"),
            bool_or(~col("is_model")).alias("shares_code"),
        )
    )


def _feature_expressions() -> dict[str, Column]:
    left, right = col("left"), col("right")

    def overlap_size(field: str) -> Column:
        return size(array_intersect(left[field], right[field]))

    def min_size(field: str) -> Column:
        return least(size(left[field]), size(right[field]))

    def jaccard(field: str) -> Column:
        return try_divide(
            overlap_size(field), size(array_union(left[field], right[field]))
        )

    shares_model = coalesce("shares_model", lit(False))
    log_price_diff = F.abs(left["log_price"] - right["log_price"])
    return {
        "same_code": col("shares_code"),
        "same_model": shares_model,
        "other_model": (least(left["n_models"], right["n_models"]) > 0) & ~shares_model,
        "both_titled": min_size("title") > 0,
        "title_jaccard": jaccard("title"),
        "title_containment": try_divide(overlap_size("title"), min_size("title")),
        "title_mismatches": log1p(min_size("title") - overlap_size("title")),
        "same_brand": left["brand"] == right["brand"],
        "other_brand": left["brand"] != right["brand"],
        "both_priced": log_price_diff.isNotNull(),
        "price_closeness": exp(-5 * log_price_diff),
        "both_specified": min_size("specs") > 0,
        "spec_jaccard": jaccard("specs"),
        "both_described": min_size("description") > 0,
        "description_jaccard": jaccard("description"),
    }
