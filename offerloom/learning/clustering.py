"""Content-based entity resolution of v2 offers, for inputs without reliable cluster ids.

Offers that share a product code, model number or title word form a *block*. The resulting clusters
are identical to those from an all-pairs comparison within each block, so other offers in a block
never cause a pair to be missed.

Small blocks are compared exhaustively, which finds a good match for most offers. Large blocks are
then partitioned into tiles and searched only for pairs that could still change a cluster: a match
at least as good as the current best, or a high-confidence match. A tile's output scales with its
number of offers, not its number of pairs. Finally, the predicted matches are clustered using
connected components.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerloom.functions.text import words
from offerloom.learning.logistic import LogisticModel
from offerloom.learning.matching import (
    fit_matcher,
    extract_match_tokens,
    profile_fields,
    with_features,
)
from offerloom.learning.tile_search import TileSearch
from offerloom.operators.components import connected_components
from offerloom.operators.skew import lookup_join, union_all, add_group_aggregates
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize, staged_result

# An offer is linked to its best match if the probability is at least PROBABLE. Any additional edge
# could merge two distinct products, so it must reach NEARLY_CERTAIN.
PROBABLE, NEARLY_CERTAIN = 0.5, 0.9

# Blocks with more than SMALL_BLOCK offers use the tile search. They are hash-partitioned into parts
# of up to roughly PART_OFFERS offers, and each pair of parts forms a tile.
SMALL_BLOCK, PART_OFFERS = 32, 16_384

_SIDES = ("left", "right")
_TEXT_FIELDS = ("title", "description", "specs")


def cluster_offers(
    catalog: DataFrame, identifiers: DataFrame, labeled_pairs: DataFrame
) -> DataFrame:
    """Add ``group_id`` (the lowest offer id in the cluster) and ``group_size`` to each offer.

    The labeled pairs are only used to train the matcher. An offer with no matches, such as one
    without text or identifiers, forms a singleton cluster.
    """
    profiles = _build_profiles(catalog, identifiers)
    matches = _find_likely_matches(profiles, _train_matcher(profiles, labeled_pairs))
    groups = connected_components(_links(matches)).toDF("id", "group_id")
    groups_with_size = add_group_aggregates(groups, ["group_id"], group_size=count("*"))
    clustered_df = catalog.join(groups_with_size, "id", "left").fillna(
        {"group_size": 1}
    )
    return clustered_df.withColumn("group_id", coalesce("group_id", "id"))


@staged_result
def _build_profiles(catalog: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Build each offer's profile, with the blocks, ``codes`` and ``models`` it shares with others.

    Words and match tokens are 64-bit hashes. ``large_blocks`` is sorted by ascending block size.
    """
    title_words = catalog.select("id", explode(words(col("title"))).alias("mark"))
    tokens = materialize(
        union_all([title_words, extract_match_tokens(catalog, identifiers)])
    )
    size, is_model = col("size"), col("is_model")
    block_key = when(size > 1, xxhash64("mark"))
    large_block = when(size > SMALL_BLOCK, struct(size, block_key.alias("block")))
    offer_tokens = (
        add_group_aggregates(tokens, ["mark"], size=count_distinct("id"))
        .groupBy("id")
        .agg(
            count(is_model).alias("n_marks"),
            count_if(is_model).alias("n_models"),
            collect_set(when(size <= SMALL_BLOCK, block_key)).alias("small_blocks"),
            sort_array(collect_set(large_block)).alias("large_blocks"),
            collect_set(when(~is_model, block_key)).alias("codes"),
            collect_set(when(is_model, block_key)).alias("models"),
            struct(count("*"), bit_xor(xxhash64("mark", is_model))).alias("standing"),
        )
    )
    enriched_df = catalog.join(offer_tokens, "id", "left")
    hashed_columns = {
        field: transform(field, lambda word: xxhash64(word)) for field in _TEXT_FIELDS
    }
    return enriched_df.select(
        "id",
        *profile_fields(),
        "small_blocks",
        "large_blocks",
        "codes",
        "models",
        "standing",
    ).withColumns(hashed_columns)


def _train_matcher(profiles: DataFrame, labeled_pairs: DataFrame) -> LogisticModel:
    train_df = labeled_pairs.filter(isnotnull("is_match"))
    for side in _SIDES:
        offers = profiles.select("id", struct("*")).toDF(f"{side}_id", side)
        train_df = lookup_join(train_df, offers, [f"{side}_id"])
    return fit_matcher(with_features(train_df))


def _find_likely_matches(profiles: DataFrame, matcher: LogisticModel) -> DataFrame:
    """Return ``(left, right, match_prob)`` for the pairs that determine the clusters.

    Each side is a struct of the offer's ``standing`` (its tie-breaker) and ``id``.
    """
    small_block_pairs = _compare_small_blocks(profiles, matcher)
    large_block_pairs = _search_large_blocks(profiles, matcher, small_block_pairs)
    return small_block_pairs.union(large_block_pairs).filter(
        col("match_prob") >= PROBABLE
    )


@staged_result
def _compare_small_blocks(profiles: DataFrame, matcher: LogisticModel) -> DataFrame:
    """Score each pair of offers that share a small block exactly once."""
    profile = struct(*profiles.drop("large_blocks").columns)
    min_shared_block = array_min(
        array_intersect("left.small_blocks", "right.small_blocks")
    )
    candidates = (
        profiles.withColumn("block", explode("small_blocks"))
        .repartition(get_shuffle_partitions(profiles.sparkSession), "block")
        .groupBy("block")
        .agg(collect_list(profile).alias("members"))
        .select("*", posexplode("members").alias("n_earlier", "left"))
        .withColumn("right", explode(F.slice("members", 1, "n_earlier")))
        .filter(
            (col("left.id") != col("right.id")) & (col("block") == min_shared_block)
        )
        .select(*_SIDES)
    )
    pair_columns = [
        struct(f"{side}.standing", f"{side}.id").alias(side) for side in _SIDES
    ]
    return with_features(candidates).select(
        *pair_columns, matcher.probability().alias("match_prob")
    )


@staged_result
def _search_large_blocks(
    profiles: DataFrame, matcher: LogisticModel, known: DataFrame
) -> DataFrame:
    """Find the pairs in large blocks that could change the clusters implied by ``known`` pairs."""
    weights = dict(matcher.weights)
    intercept = matcher.intercept
    high_threshold = NEARLY_CERTAIN

    def search_tile(key: tuple[pa.Scalar, ...], offers: pa.Table) -> pa.Table:
        _, first_part, second_part = (value.as_py() for value in key)
        return TileSearch(offers, weights, intercept, high_threshold).between(
            first_part, second_part
        )

    best_scores = (
        _symmetrize_pairs(known)
        .groupBy("left.id")
        .agg(F.max("match_prob").alias("best"))
    )
    block_members = profiles.join(best_scores, "id", "left").select(
        "*", posexplode("large_blocks").alias("n_rarer", "large")
    )
    n_parts = ceil(col("large.size") / PART_OFFERS)
    partitioned_df = block_members.select(
        "large.block",
        n_parts.alias("n_parts"),
        pmod(xxhash64("id"), n_parts).alias("part"),
        struct("standing", "id").alias("offer"),
        least(greatest("best", lit(PROBABLE)), lit(high_threshold)).alias("need"),
        _score_bound_fields().alias("outline"),
        *_TEXT_FIELDS,
        "brand",
        "log_price",
        "codes",
        "models",
    )
    tile_keys = {"first": least("part", "other"), "second": greatest("part", "other")}
    return (
        partitioned_df.withColumn(
            "other", explode(sequence(lit(0), col("n_parts") - 1))
        )
        .withColumns(tile_keys)
        .drop("n_parts", "other")
        .repartition(get_shuffle_partitions(profiles.sparkSession), "block", *tile_keys)
        .groupBy("block", *tile_keys)
        .applyInArrow(search_tile, known.schema)
    )


def _score_bound_fields() -> Column:
    """Build the fields that bound an offer's match score within a block, most predictive first.

    Pairs that share a rarer block are found in that block. The bound therefore only has to cover
    the remaining words and match tokens (the ``*_ahead`` fields): the current block's key and the
    more frequent ones.
    """
    blocks = col("large_blocks.block")
    remaining_blocks = F.slice(blocks, col("n_rarer") + 1, F.size(blocks))
    fields = {
        "has_model": col("n_models") > 0,
        "model_ahead": arrays_overlap("models", remaining_blocks),
        "code_ahead": arrays_overlap("codes", remaining_blocks),
        "has_price": isnotnull("log_price"),
        "has_specs": F.size("specs") > 0,
        "has_brand": isnotnull("brand"),
        "words_ahead": F.size(array_intersect("title", remaining_blocks)),
        "has_description": F.size("description") > 0,
        "n_words": F.size("title"),
    }
    return struct(*(value.cast("int").alias(name) for name, value in fields.items()))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("right", "left", "match_prob"))


def _links(matches: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` for each offer's best match and all high-confidence matches.

    Ties for the best match are broken in favor of the offer with the most tokens.
    """
    # Round so that floating-point differences between Spark and NumPy cannot break ties.
    sort_key = struct(F.round("match_prob", 12), "right")
    best_matches = (
        _symmetrize_pairs(matches).groupBy("left.id").agg(max_by("right.id", sort_key))
    )
    confident_matches = matches.filter(col("match_prob") >= NEARLY_CERTAIN)
    return best_matches.union(confident_matches.select("left.id", "right.id")).toDF(
        "a", "b"
    )
