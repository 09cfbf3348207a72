import random
from fractions import Fraction
from itertools import combinations

import pytest

from offerloom.llm import metric_join
from offerloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from offerloom.llm.metric_join import MEMBER_OVERHEAD, MAX_TILE_LOAD, join_regions
from offerloom.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    lower_ascii,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import CLUSTER_LIKE_CONF, sort_rows, rows_of

MEMBERS_SCHEMA = (
    "region string, region_size long, node long, doc_id long, copies long, n_shingles long, "
    "shingles array<long>, met array<string>"
)


def get_shingles(text, width):
    words = words_of(lower_ascii(text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(ids, shingle_sets, threshold):
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, n_links)`` for each set."""
    component_ids, degrees = list(ids), [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(zip(ids, map(len, shingle_sets), component_ids, degrees))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_single_region_df(spark, shingle_sets):
    rows = [
        ("r", len(shingle_sets), n, n, 1, len(shingles), sorted(shingles), [])
        for n, shingles in enumerate(shingle_sets)
    ]
    return spark.createDataFrame(rows, MEMBERS_SCHEMA)


@pytest.mark.parametrize(
    "width, threshold, tile_load",
    [(4, Fraction(85, 100), MAX_TILE_LOAD), (2, Fraction(3, 5), 12 * MEMBER_OVERHEAD)],
)
def test_near_duplicate_groups_match_brute_force(spark, width, threshold, tile_load):
    rng = random.Random(1)
    passage = prose(rng, 60)
    long_text = prose(rng, 30_000)
    edit_chain = [prose(rng, 80)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", *edit_chain]
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    texts += [f"{passage} {prose(rng, rng.randrange(25))}" for _ in range(50)]
    for length in (5, 23, 40, 100, 200):
        base_text = prose(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(30)
        ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    ids, texts = [*ids, ids[-1]], [*texts, texts[-1]]
    docs_df = add_colliding_columns(
        documents(spark, [*texts, passage], [*ids, None]), "n_links"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        groups_df = near_duplicate_groups(docs_df, width, threshold, 50_000, tile_load)
    expected = brute_force_components(
        ids, [get_shingles(text, width) for text in texts], threshold
    )
    null_id_row = (None, len(get_shingles(passage, width)), None, 0)
    assert rows_of(groups_df) == sort_rows([*expected, null_id_row])


def test_oversized_regions_split_recursively_without_losing_links(spark, monkeypatch):
    rng, shingle_sets = random.Random(2), []
    for group_id in range(40):
        base = range(100 * group_id, 100 * group_id + 40)
        shingle_sets += [set(rng.sample(base, rng.randint(33, 40))) for _ in range(6)]
    shingle_sets += [
        set(range(9_000 + shift, 9_040 + shift)) for shift in range(0, 150, 2)
    ]
    original_split = metric_join._split
    split_calls = []
    monkeypatch.setattr(
        metric_join,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    links_df = join_regions(
        make_single_region_df(spark, shingle_sets),
        Fraction(85, 100),
        30 * MEMBER_OVERHEAD,
    )
    degrees = dict(rows_of(links_df.groupBy("node").sum("n_links")))
    expected = brute_force_components(
        range(len(shingle_sets)), shingle_sets, Fraction(85, 100)
    )
    assert [degrees.get(node, 0) for node in range(len(shingle_sets))] == [
        row[3] for row in expected
    ]
    assert len(split_calls) > 1


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    original_in_tiles = metric_join._in_tiles
    member_counts = []

    def spy_in_tiles(members, tile_load):
        member_counts.append(members.count())
        return original_in_tiles(members, tile_load)

    monkeypatch.setattr(metric_join, "_in_tiles", spy_in_tiles)
    base = set(range(100))
    shingle_sets = [
        base - {n % 97, n % 89, n % 83} | {-n - 1, 1_000 + n} for n in range(3_000)
    ]
    links_df = join_regions(
        make_single_region_df(spark, shingle_sets), Fraction(85, 100)
    )
    assert rows_of(links_df, "n_links", "linked_id") == [(2_999, 0)] * 3_000
    assert member_counts == [0]


def test_template_variants_are_compared_only_with_template(spark, monkeypatch):
    original_in_tiles = metric_join._in_tiles
    tile_row_counts = []

    def spy_in_tiles(members, tile_load):
        tiles = original_in_tiles(members, tile_load)
        tile_row_counts.extend(row["count"] for row in tiles.count().collect())
        return tiles

    monkeypatch.setattr(metric_join, "_in_tiles", spy_in_tiles)
    template = " ".join(f"w{i}" for i in range(104))
    variants = [
        " ".join([template, *(f"own{n}x{m}" for m in range(18))]) for n in range(1_000)
    ]
    docs_df = documents(spark, [template, *variants])
    groups_df = near_duplicate_groups(docs_df, tile_load=20 * MEMBER_OVERHEAD)
    assert rows_of(groups_df, "component_id", "n_links") == [
        *[(0, 1)] * 1_000,
        (0, 1_000),
    ]
    assert sum(tile_row_counts) < 1_200


def test_dedup_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[5:]),
        "twin",
        "twin",
        "",
        None,
    ]
    docs_df = documents(
        spark, [*texts, "twin", "twin"], [3, 2, 4, 5, 5, 6, 7, None, None]
    )
    deduplicated_df = drop_near_duplicates(add_colliding_columns(docs_df))
    assert rows_of(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert_colliding_columns_preserved(deduplicated_df)
