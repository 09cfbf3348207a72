"""Near-duplicate document clustering by exact Jaccard similarity of word shingles.

Matches are found with the pivot-based similarity join in :mod:`offerloom.llm.metric_join`. That
join cannot start from a single corpus-wide region: unrelated documents are all at distance 1 from
every pivot, so pivots cannot partition them. The initial regions therefore use *anchors* as
blocking keys. Each rare shingle maps to one anchor document that contains it, and a document is
assigned to the anchor region of each of its rare shingles. Matching documents share a rare
shingle, and therefore a region.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offerloom.llm.metric_join import MAX_TILE_LOAD, join_regions, find_pending_regions
from offerloom.llm.shingle_sets import build_shingle_sets
from offerloom.operators.components import connected_components
from offerloom.operators.skew import lookup_join, union_all, add_group_aggregates
from offerloom.sources.scratch import materialize, staged_result

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = Fraction(4, 5)


@staged_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction | float = JACCARD_THRESHOLD,
    block_bytes: int | None = None,
    tile_load: int = MAX_TILE_LOAD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row of ``docs (doc_id, text)``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is a single shingle. Two documents match if their Jaccard
    similarity is at least ``threshold``. ``n_links`` is the number of other rows a document
    matches, and ``component_id`` is the minimum ``doc_id`` in its connected component. Identical
    sets are deduplicated before the join, and the full list of pairs is never materialized.

    Documents with no words or a null ID match nothing. Duplicate rows are preserved and match each
    other. Other columns are ignored. Shingles are compared by a 64-bit hash.
    """
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"no such similarity: {threshold} on shingles of {shingle_words} words"
        )
    shingle_sets = materialize(
        build_shingle_sets(docs, shingle_words, threshold, block_bytes)
    )
    is_matchable = length("digest") > 0
    nodes = materialize(
        shingle_sets.filter(is_matchable)
        .groupBy("digest", "n_shingles", "n_unique", "n_rare")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        join_regions(_build_initial_regions(nodes, threshold), threshold, tile_load)
    )

    edges = matches.select(col("doc_id").alias("a"), col("linked_id").alias("b"))
    components = connected_components(edges).toDF("doc_id", "component")
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = lookup_join(
        lookup_join(nodes, degrees, ["node"], "left"), components, ["doc_id"], "left"
    )
    node_results = node_results.select(
        "digest",
        coalesce("component", "doc_id").alias("component_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    singleton_columns = {"component_id": col("doc_id"), "n_links": lit(0)}
    result_dfs = [
        lookup_join(shingle_sets.filter(is_matchable), node_results, ["digest"]),
        shingle_sets.filter(~is_matchable).withColumns(singleton_columns),
    ]
    return union_all(result_dfs).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction | float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` are deduplicated. Rows with a null ``doc_id`` are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = (
        groups.filter(col("doc_id") != col("component_id")).select("doc_id").distinct()
    )
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.filter(has_id).select("doc_id", struct("*").alias("doc"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("doc.text"))
    )
    deduped_docs = keyed_docs.withColumn("repeat", row_number).filter(
        col("repeat") == 1
    )
    return (
        deduped_docs.join(duplicate_ids, "doc_id", "left_anti")
        .select("doc.*")
        .union(docs.filter(~has_id))
    )


def _build_initial_regions(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign nodes to anchor regions; each pair is compared in the largest region they share.

    Two sets cannot match if each has more unique shingles than half the allowed difference. All
    such sets get a shared tag, so documents generated from the same template are never compared.
    """
    n_shingles = col("n_shingles")
    n_unique = col("n_unique")
    max_unique_ratio = (1 - threshold) / (1 + threshold)
    exceeds_unique_limit = (
        n_unique.cast("long") * max_unique_ratio.denominator
        > n_shingles * max_unique_ratio.numerator
    )
    shared_shingle = explode(
        F.slice("shingles", n_unique + 1, col("n_rare") - n_unique)
    )
    rare_shingles = nodes.select(
        "node",
        n_shingles,
        exceeds_unique_limit.alias("is_apart"),
        shared_shingle.alias("shingle"),
    )
    anchors = rare_shingles.groupBy("shingle").agg(
        F.min("node").alias("anchor"), count("*").alias("n")
    )
    anchored_shingles = lookup_join(
        rare_shingles, anchors.filter(col("n") > 1), ["shingle"]
    )
    memberships = anchored_shingles.select(
        "node", n_shingles, "is_apart", F.hex("anchor").alias("region")
    ).distinct()
    memberships = add_group_aggregates(
        materialize(memberships), ["region"], region_size=count("*")
    )

    regions_by_size = sort_array(
        collect_list(struct("region_size", "region")), asc=False
    )
    prior_regions = F.slice("regions.region", 1, "n_earlier")
    exclusion_tags = when(
        col("is_apart"), array_append(prior_regions, "apart")
    ).otherwise(prior_regions)
    assignments = materialize(
        memberships.groupBy("node", n_shingles, "is_apart")
        .agg(regions_by_size.alias("regions"))
        .select("*", posexplode("regions").alias("n_earlier", "own"))
        .select("node", n_shingles, "own.*", exclusion_tags.alias("met"))
    )
    pending = lookup_join(
        assignments,
        find_pending_regions(assignments).select("region"),
        ["region"],
        "left_semi",
    )
    return lookup_join(
        pending, nodes.select("node", "doc_id", "copies", "shingles"), ["node"]
    )
