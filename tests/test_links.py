import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from offerloom.operators.components import connected_components
from offerloom.operators.similarity import find_similar_clusters
from tests.support import assert_same_rows, rows_of, table


@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", hex)])
def test_connected_components_on_chain_star_and_ring_graphs(spark, kind, name):
    rng = random.Random(7)
    nodes = [name(number) for number in rng.sample(range(-(2**61), 2**61), 400)]
    chain = nodes[:250]
    star = nodes[250:380]
    ring = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring + ring[:1]),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (name(5), name(5)), (name(6), None)]
    actual = connected_components(table(spark, f"a {kind}, b {kind}", edges))
    expected = [
        (node, min(group)) for group in (chain, star, ring, pair) for node in group
    ]
    assert rows_of(actual) == sorted(expected)


@pytest.mark.parametrize(
    "threshold, min_tokens", [(Fraction(4, 5), 5), (Fraction(1, 2), 3)]
)
def test_title_similarity_join_matches_brute_force(spark, threshold, min_tokens):
    rng = random.Random(9)
    vocabulary = [f"t{i}" for i in range(150)]
    token_sets = []
    for size in [3, 5, 5, 6, 8, 9, 10, 14, 18, 20, 21, 22, 26, 40, 78, 84, 110]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(14):
            subset = rng.sample(base_tokens, size - rng.randint(0, 1 + size // 8))
            token_sets.append(
                {*subset, *rng.sample(vocabulary, rng.randint(0, 1 + size // 8))}
            )
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(token_sets), 2)
        if min(len(left), len(right)) >= min_tokens
        and Fraction(len(left & right), len(left | right)) >= threshold
    ]
    titles = [(cluster, " ".join(tokens)) for cluster, tokens in enumerate(token_sets)]
    catalog = table(
        spark, "cluster_id bigint, title string", [*titles, (900, None), (901, "")]
    )
    assert any(similarity == 1 for *_, similarity in expected)
    assert_same_rows(
        find_similar_clusters(catalog, threshold, min_tokens).collect(), expected
    )
