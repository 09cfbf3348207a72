import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from offerloom.operators import confidence as solver
from offerloom.operators.confidence import value_confidence
from offerloom.operators.skew import combine_sides
from offerloom.queries.dictionaries import (
    STORED_DEFINITIONS_SQL,
    tagged_value_confidence,
)
from offerloom.session import settings
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    recorded_plans,
    fetch_sql_rows,
    table,
)

DEFINITIONS_SCHEMA = "dict_name string, var string, alt bigint, prob double"
ASSIGNMENT_PATTERN = "([a-z]+[0-9]+)=([1-9][0-9]{0,8})"


def brute_force_probabilities(tagged, definitions):
    """Yield each value's probability by summing over the possible worlds in which it holds."""
    weights = defaultdict(dict)
    for name, var, alt, prob, *_ in definitions:
        weights[name, var][str(alt)] = prob
    clauses_by_value = defaultdict(list)
    for *value_key, sentence in tagged:
        is_valid = re.fullmatch(
            f"1|{ASSIGNMENT_PATTERN}( *& *{ASSIGNMENT_PATTERN})*", sentence
        )
        clauses_by_value[tuple(value_key)] += (
            [set(re.findall(ASSIGNMENT_PATTERN, sentence))] if is_valid else []
        )

    def get_outcomes(name, var):
        total = sum(weights[name, var].values())
        if total == 0:
            return [(None, 1.0)]
        return [((var, alt), prob / total) for alt, prob in weights[name, var].items()]

    for value_key, clauses in clauses_by_value.items():
        variables = {var for clause in clauses for var, _ in clause}
        worlds = map(
            dict, product(*(get_outcomes(value_key[0], var) for var in variables))
        )
        satisfying_worlds = (
            world
            for world in worlds
            if any(clause <= world.keys() for clause in clauses)
        )
        yield (
            *value_key,
            math.fsum(math.prod(world.values()) for world in satisfying_worlds),
        )


def confidence(spark, tagged, definitions):
    tables = table(spark, "tagged_values", tagged), table(
        spark, DEFINITIONS_SCHEMA, definitions
    )
    return value_confidence(*tables).collect()


def generate_random_lineage(n_values, n_variables, n_sentences):
    rng = random.Random(11)
    variables = [f"v{i}" for i in range(n_variables)]
    definitions = [
        ("d", var, alt, rng.random()) for var in variables for alt in (1, 2, 3)
    ]

    def random_sentence():
        return "&".join(
            f"{var}={rng.randint(1, 3)}" for var in rng.choices(variables, k=3)
        )

    value_keys = [("d", cluster, "p_name", "x") for cluster in range(n_values)]
    return [
        (*key, random_sentence()) for key in value_keys for _ in range(n_sentences)
    ], definitions


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_stored_value_confidence_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    inputs = fetch_sql_rows(data_dir, "FROM tagged_values"), fetch_sql_rows(
        data_dir, STORED_DEFINITIONS_SQL
    )
    assert_same_rows(
        tagged_value_confidence(spark, data_dir).collect(),
        brute_force_probabilities(*inputs),
    )


def test_handles_edge_cases_in_small_and_large_lineages(spark):
    definitions = [(name, var, 1, 1.0) for name in ("d", None) for var in ("a1", "b1")]
    definitions += [(name, var, 2, 3.0) for name, var, *_ in definitions]
    cases = {
        None: (["a1=1", "a1=1", "a1=1&a1=1", None], 0.25),
        "": ([None, "", "a1=1&a1=2", "a1=3", "c1=1", "a1=1&c1=1"], 0.0),
        "always": (["1", "a1=1", "c1=1", "broken"], 1.0),
        "exclusive": (["a1=1&b1=2", "b1=2 & a1=1", "a1=2&b1=2"], 0.75),
        "independent": (["a1=1", "b1=1", "c1=1"], 1 - 0.75**2),
    }
    tagged, expected = [], []
    for name, cluster, copies in [("d", 1, 1), (None, None, 2), (None, 2, 1000)]:
        for val, (sentences, prob) in cases.items():
            tagged += [(name, cluster, None, val, text) for text in sentences * copies]
            expected.append((name, cluster, None, val, prob))
    assert_same_rows(confidence(spark, tagged, definitions), expected)


def test_small_lineages_are_shuffled_by_value_only_once(spark):
    definitions = [("d", "a1", alt, 1.0) for alt in (1, 2, 3, 4)]
    tagged = [("d", 1, "p_name", "x", text) for text in ("a1=1", "a1=2")]
    with settings(spark, CLUSTER_LIKE_CONF), recorded_plans() as plans:
        assert [row.prob for row in confidence(spark, tagged, definitions)] == [0.5]
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*\bval#", "\n".join(plans))) == 1
    )


def test_sparse_and_dense_lineages_match_brute_force(spark):
    tagged, definitions = generate_random_lineage(
        n_values=40, n_variables=7, n_sentences=12
    )
    dense = [("d", -1, "p_name", "x", sentence) for *_, sentence in tagged[:80]]
    inputs = [*tagged, *dense], definitions
    assert_same_rows(confidence(spark, *inputs), brute_force_probabilities(*inputs))


def test_impossible_cases_are_not_expanded(spark, monkeypatch):
    expanded_cases = []

    def combine_sides_spy(sides, *args):
        expanded_cases.extend(
            row.case for row in sides.filter("side = 'cases'").collect()
        )
        return combine_sides(sides, *args)

    monkeypatch.setattr(solver, "combine_sides", combine_sides_spy)
    definitions = [("d", f"v{n}", alt, 0.1 * alt) for n in range(4) for alt in (1, 2)]
    tagged = [
        ("d", 1, "p_name", "x", text) for text in ("v0=1&v1=1", "v0=2&v2=1", "v3=1")
    ]
    assert_same_rows(
        confidence(spark, tagged, definitions),
        brute_force_probabilities(tagged, definitions),
    )
    assert sorted(expanded_cases) == [1, 2]


def test_values_with_thousands_of_sentences(spark):
    n, rare_prob = 3000, 0.0005
    definitions = [("d", "hub1", alt, 1.0) for alt in range(1, n + 1)]
    for i in range(n):
        definitions += [("d", f"v{i}", 1, rare_prob), ("d", f"v{i}", 2, 1 - rare_prob)]
    sentences = {
        "exclusive": [f"hub1={alt}" for alt in range(1, n // 2 + 1)],
        "independent": [f"v{i}=1" for i in range(n)],
        "star": [f"hub1={i + 1}&v{i}=1" for i in range(n)],
    }
    tagged = [
        ("d", 1, "p_name", val, text)
        for val, texts in sentences.items()
        for text in texts
    ]
    actual = {row.val: row.prob for row in confidence(spark, tagged, definitions)}
    expected = {
        "exclusive": 0.5,
        "independent": 1 - (1 - rare_prob) ** n,
        "star": rare_prob,
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_long_sentence_chain_matches_recurrence(spark):
    n, rare_prob = 300, 0.02
    definitions = [
        ("d", f"v{i}", alt, prob)
        for i in range(n + 1)
        for alt, prob in ((1, rare_prob), (2, 1 - rare_prob))
    ]
    tagged = [("d", 1, "p_name", "x", f"v{i}=1&v{i + 1}=1") for i in range(n)]
    # Probabilities that no sentence is satisfied yet and the last variable is 1 or 2, respectively.
    ends_in_1, ends_in_2 = rare_prob, 1 - rare_prob
    for _ in range(n):
        ends_in_1, ends_in_2 = ends_in_2 * rare_prob, (ends_in_1 + ends_in_2) * (
            1 - rare_prob
        )
    [actual] = confidence(spark, tagged, definitions)
    assert actual.prob == pytest.approx(1 - ends_in_1 - ends_in_2, rel=1e-9)
