"""All products, brands and codes in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, concat, struct

from offerloom.learning import clustering
from offerloom.learning.logistic import LogisticModel
from offerloom.learning.matching import with_features
from offerloom.operators.components import connected_components
from offerloom.sources.scratch import materialize
from tests.support import rows_of, table

WEIGHTS = {
    "same_code": 1.19,
    "same_model": 2.19,
    "other_model": -2.34,
    "both_titled": 0.11,
    "title_jaccard": 0.47,
    "title_containment": 1.04,
    "title_mismatches": -0.29,
    "same_brand": 0.85,
    "other_brand": -0.88,
    "both_priced": -0.43,
    "price_closeness": 1.81,
    "both_specified": -0.53,
    "spec_jaccard": 1.57,
    "both_described": -0.06,
    "description_jaccard": 0.36,
}
MATCHERS = {
    "usual": LogisticModel(WEIGHTS, -0.8),
    "strict": LogisticModel(WEIGHTS, -2.3),
    "contrary": LogisticModel(
        {name: -weight for name, weight in WEIGHTS.items()}, -1.9
    ),
    "untrained": LogisticModel({}, 0.0),
}


def generate_offers(spark, count=500):
    """Generate offers with skewed word frequencies, missing fields and a few duplicate IDs."""
    rng = random.Random(7)

    def random_text(prefix, max_words):
        word_ids = (int(150 ** rng.random()) for _ in range(rng.randint(0, max_words)))
        return " ".join(f"{prefix}{word_id}" for word_id in word_ids)

    def maybe_null(value):
        return rng.choice([value, None])

    catalog, identifiers = [], []
    for offer_id in [*range(count), *range(10)]:
        title = f"{random_text('word', 6)} {maybe_null(1000 + int(90 ** rng.random())) or ''}"
        brand = maybe_null(rng.choice("abcdef"))
        price = maybe_null(str(rng.uniform(5, 99)))
        catalog.append(
            (
                offer_id,
                None,
                None,
                title,
                random_text("about", 4),
                brand,
                price,
                random_text("spec", 3),
            )
        )
        identifiers += [
            (offer_id, "/sku", code) for code in random_text("product-", 1).split()
        ]
    return table(spark, "catalog_offers", catalog), table(
        spark, "catalog_identifiers", identifiers
    )


def find_connected_components(edges_df):
    components = {}
    for a, b in edges_df.collect():
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {offer_id: min(component) for offer_id, component in components.items()}


@pytest.mark.parametrize("matcher", MATCHERS.values(), ids=MATCHERS)
def test_large_block_search_matches_brute_force_clusters(spark, monkeypatch, matcher):
    monkeypatch.setattr(clustering, "SMALL_BLOCK", 4)
    monkeypatch.setattr(clustering, "PART_OFFERS", 60)
    for name, step in {"STEP_PARTNERS": 4, "STEP_PAIRS": 64, "STEP_WORDS": 3}.items():
        monkeypatch.setattr(f"offerloom.learning.tile_search.{name}", step)
    profiles = clustering._build_profiles(*generate_offers(spark))
    actual = clustering._find_likely_matches(profiles, matcher)

    blocked = profiles.withColumn(
        "blocks", concat("small_blocks", "large_blocks.block")
    )
    left, right = (
        blocked.select(struct("*").alias(side)) for side in ("left", "right")
    )
    pairs = left.join(right, arrays_overlap("left.blocks", "right.blocks"))
    side_cols = [
        struct(f"{side}.standing", f"{side}.id").alias(side) for side in pairs.columns
    ]
    features = with_features(pairs.filter("left.id <> right.id").repartition(8))
    scored = materialize(
        features.select(*side_cols, matcher.probability().alias("match_prob"))
    )
    all_matches = scored.filter(col("match_prob") >= clustering.PROBABLE)
    score_cols = ["left.id", "right.id", F.round("match_prob", 8)]
    assert set(rows_of(actual, *score_cols)) < set(rows_of(all_matches, *score_cols))
    assert find_connected_components(
        clustering._links(actual)
    ) == find_connected_components(clustering._links(all_matches))


def test_edge_count_is_linear_in_cluster_size(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(clustering, "connected_components", connected_components_spy)
    titles = ["Amber desk lamp", "Amber travel mug"]
    ids = range(600)
    catalog = table(
        spark, "catalog_offers", [(n, None, None, titles[n % 2], f"w{n}") for n in ids]
    )
    labels = table(spark, "pair_labels", [(n, 0, n, n % 2 == 0) for n in range(1, 41)])
    clustered = clustering.cluster_offers(
        catalog, table(spark, "catalog_identifiers", []), labels
    )
    assert rows_of(clustered, "id", "group_id", "group_size") == [
        (n, n % 2, 300) for n in ids
    ]
    assert edge_counts[0] <= 4 * len(ids)
