import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from offerloom.operators.trust import estimate_trust
from offerloom.operators.worlds import compute_record_probabilities, sample_world
from offerloom.queries.audits import audit_repeated_nodes
from offerloom.queries.worlds import sample_possible_world
from tests.support import assert_same_rows, offers, rows_of, fetch_sql_rows, table


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_sampled_world_selects_one_value_per_cluster_attribute(spark, request, data):
    data_dir = request.getfixturevalue(data)
    select_sql = (
        "SELECT cluster_id, list_distinct(list(p_name)), list_distinct(list(p_price))"
    )
    expected = {
        cluster_id: (names, prices)
        for cluster_id, names, prices in fetch_sql_rows(
            data_dir, f"{select_sql} FROM offers GROUP BY ALL"
        )
        if names or prices
    }
    world = sample_possible_world(spark, data_dir).collect()
    assert sorted(row.cluster_id for row in world) == sorted(expected)
    for row in world:
        names, prices = expected[row.cluster_id]
        assert (row.n_names, row.n_prices) == (len(names), len(prices))
        assert row.p_name in (names or [None]) and row.p_price in (prices or [None])


@pytest.mark.parametrize("attrs", [["a"], ["a", "b"], ["a", "b", "c"]])
def test_record_probabilities_match_python_reference_for_small_and_large_clusters(
    spark, attrs
):
    edge_cases = [
        ("x", "1", None),
        ("x", "1", None),
        ("x", None, "u"),
        (None, "2", "u"),
        ("", "", ""),
    ]
    rows = [
        (cluster_id, *row)
        for cluster_id, n in ((None, 1), (1, 1), (2, 100))
        for row in edge_cases * n
    ]
    rows += [
        (3, None, None, None),
        (4, None, "1", None),
        (4, None, None, None),
        (5, "x", None, ""),
    ]
    rows += [(n, f"name {i}", str(i % 3), None) for n in (256, 257) for i in range(n)]
    counts_by_cluster = defaultdict(Counter)
    for cluster_id, *values in rows:
        counts_by_cluster[cluster_id][tuple(values[: len(attrs)])] += 1
    expected = []
    for cluster_id, counts in counts_by_cluster.items():
        domains = [set(column) - {None} for column in zip(*counts)]
        records = (
            list(product(*(domain or [None] for domain in domains)))
            if any(domains)
            else []
        )
        expected += [
            (cluster_id, *r, 1 / len(records), len(records) == 1, counts[r])
            for r in records
        ]
    df = table(spark, "cluster_id bigint, a string, b string, c string", rows)
    assert_same_rows(compute_record_probabilities(df, attrs).collect(), expected)


def test_sampling_is_uniform_independent_and_reproducible(spark):
    n = 3000
    value_pairs = [("a", "a"), ("a", "a"), ("a", "a"), ("b", "b"), ("a", "c")]
    df = offers(
        spark, [(cluster_id, *pair) for cluster_id in range(n) for pair in value_pairs]
    )
    world = rows_of(sample_world(df, seed=42))
    counts = Counter(row[3:] for row in world)
    assert len(counts) == 6
    assert all(
        abs(count - n / 6) < 5 * math.sqrt(n * 5 / 36) for count in counts.values()
    )
    assert rows_of(sample_world(df.union(df).repartition(5), seed=42)) == world
    assert rows_of(sample_world(df, seed=43)) != world


@pytest.mark.parametrize("claims_per_task", [0, 2, 100])
def test_trust_matches_manual_calculation_after_two_iterations(spark, claims_per_task):
    claims = list(zip("abcAcd", [1, 1, 1, 2, 2, 3], "559127"))
    key_rows = [
        (key, f"http://{host}/", "_:n") for key, (host, _, _) in enumerate(claims, 1)
    ]
    offer_rows = [(cluster_id, None, price) for _, cluster_id, price in claims] + [
        (3, None, "keyless")
    ]
    estimate = estimate_trust(
        offers(spark, offer_rows),
        table(spark, "offer_keys", key_rows),
        2,
        claims_per_task,
    )
    # After the first iteration, shops a, b and c have trust scores of 7/12, 8/12 and 5/12.
    assert_same_rows(
        estimate.prices.collect(),
        [
            (1, "5", 2, 15 / 20),
            (1, "9", 1, 5 / 20),
            (2, "1", 1, 7 / 12),
            (2, "2", 1, 5 / 12),
        ],
    )
    assert_same_rows(
        estimate.shops.collect(), [("a", 2 / 3), ("b", 3 / 4), ("c", 1 / 3)]
    )


def test_duplicate_node_report_is_sorted_by_count_descending(spark, sample_dir):
    counts = [
        row.count_cluster for row in audit_repeated_nodes(spark, sample_dir).collect()
    ]
    assert len(set(counts)) > 1
    assert counts == sorted(counts, reverse=True)
