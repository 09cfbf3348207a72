"""An exact Jaccard similarity join, used to find products that are split over several clusters.

With tokens sorted by ascending frequency, two sufficiently similar sets must share several prefix
tokens (the extended prefix filter of Wang, Li and Feng, "Can we beat the prefix filtering?",
SIGMOD 2012). Only sets that share such a token combination are compared, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from offerloom.functions.text import ascii_tokens
from offerloom.operators.skew import combine_sides, union_all, add_group_aggregates
from offerloom.sources.scratch import materialize

# (min set size, max set size, tokens per signature). Token combinations stay selective even when
# every token is common, but larger sets have more combinations, so they use narrower signatures.
SIGNATURE_WIDTHS = ((1, 20, 4), (21, 80, 2), (81, math.inf, 1))


def select_cluster_titles(catalog: DataFrame) -> DataFrame:
    """Return each cluster's most frequent ``title``, breaking ties by ascending byte order."""
    title_counts = (
        catalog.filter(isnotnull("title")).groupBy("cluster_id", "title").count()
    )
    most_frequent = min_by("title", struct(-col("count"), "title"))
    return title_counts.groupBy("cluster_id").agg(most_frequent.alias("title"))


def find_similar_clusters(
    catalog: DataFrame, threshold: Fraction = Fraction(4, 5), min_tokens: int = 5
) -> DataFrame:
    """Return ``(cluster_a, cluster_b, similarity)`` where title similarity meets the threshold.

    Identical token sets are deduplicated for comparison and expanded back to clusters at the end.
    """
    if not 0 < threshold <= 1 or min_tokens < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and titles need at least one token"
        )
    tokens = sort_array(ascii_tokens(col("title"))).alias("tokens")
    tokenized = select_cluster_titles(catalog).select("cluster_id", tokens)
    members = materialize(
        add_group_aggregates(
            tokenized.filter(F.size("tokens") >= min_tokens),
            ["tokens"],
            set_id=F.min("cluster_id"),
        )
    )
    is_representative = col("cluster_id") == col("set_id")
    token_sets = members.filter(is_representative).select("set_id", "tokens")
    similar_pairs = _find_similar_sets(token_sets, threshold, min_tokens)
    identical_pairs = members.filter(~is_representative).select(
        col("set_id").alias("left_set"),
        col("set_id").alias("right_set"),
        lit(1.0).alias("similarity"),
    )
    set_pairs = materialize(union_all([similar_pairs, identical_pairs]).distinct())

    def expand_to_clusters(set_col: str) -> DataFrame:
        joined = members.join(set_pairs, col("set_id") == col(set_col))
        return joined.select(*set_pairs.columns, "cluster_id")

    left = col("left.cluster_id")
    right = col("right.cluster_id")
    return (
        _tiled_join(
            expand_to_clusters("left_set"),
            expand_to_clusters("right_set"),
            set_pairs.columns,
        )
        .filter((col("left_set") != col("right_set")) | (left < right))
        .select(
            least(left, right).alias("cluster_a"),
            greatest(left, right).alias("cluster_b"),
            "similarity",
        )
    )


def _find_similar_sets(
    token_sets: DataFrame, threshold: Fraction, min_tokens: int
) -> DataFrame:
    """Return ``(left_set, right_set, similarity)`` for distinct sets that meet the threshold.

    Each pair appears once per shared signature.
    """
    set_tokens = token_sets.select("set_id", explode("tokens").alias("token"))
    tokens_by_frequency = sort_array(collect_list(struct("frequency", "token")))[
        "token"
    ]
    ordered_sets = materialize(
        add_group_aggregates(set_tokens, ["token"], frequency=count("*"))
        .groupBy("set_id")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    # Minimum overlap required when a set is the smaller or the larger of a pair (ties included).
    size = F.size("tokens")
    overlap_as_smaller = _min_overlap(2 * threshold / (1 + threshold), size)
    overlap_as_larger = _min_overlap(threshold, size)
    smaller_signatures, larger_signatures = [], []
    for min_size, max_size, max_width in SIGNATURE_WIDTHS:
        # Each pair is joined using the signature width of its smaller set.
        width = min(max_width, math.ceil(threshold * max(min_size, min_tokens)))
        smaller_sets = ordered_sets.filter(size.between(min_size, max_size))
        larger_sets = ordered_sets.filter(
            (size >= min_size) & (overlap_as_larger <= max_size)
        )
        smaller_signatures.append(
            _generate_signatures(smaller_sets, overlap_as_smaller, width)
        )
        larger_signatures.append(
            _generate_signatures(larger_sets, overlap_as_larger, width)
        )

    def build_sort_key(side: str) -> Column:
        return struct(F.size(f"{side}.tokens").alias("size"), f"{side}.set_id")

    intersection_size = F.size(array_intersect("left.tokens", "right.tokens"))
    union_size = F.size("left.tokens") + F.size("right.tokens") - intersection_size
    meets_threshold = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return (
        _tiled_join(
            union_all(smaller_signatures), union_all(larger_signatures), ["signature"]
        )
        .filter((build_sort_key("left") < build_sort_key("right")) & meets_threshold)
        .select(
            col("left.set_id").alias("left_set"),
            col("right.set_id").alias("right_set"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _generate_signatures(
    token_sets: DataFrame, min_overlap: Column, width: int
) -> DataFrame:
    """Generate one signature row per combination of ``width`` tokens in each set's prefix."""
    max_skipped = (F.size("tokens") - min_overlap).cast("int")
    signature_tokens, start_index = [], lit(0)
    for i in range(width):
        index_col = f"_index_{i}"
        token_sets = token_sets.withColumn(
            index_col, explode(sequence(start_index, max_skipped + i))
        )
        signature_tokens.append(get("tokens", index_col))
        start_index = col(index_col) + 1
    return token_sets.select(
        xxhash64(*signature_tokens).alias("signature"), "set_id", "tokens"
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, returning each side as a ``left`` or ``right`` struct."""
    tagged_rows = union_all(
        [left.withColumn("_side", lit("left")), right.withColumn("_side", lit("right"))]
    )
    return combine_sides(tagged_rows, join_keys, "_side", ["left", "right"]).dropna(
        subset=["left", "right"]
    )


def _min_overlap(ratio: Fraction, size: Column) -> Column:
    return ceil(size * ratio.numerator / ratio.denominator)
