"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from offerloom.operators import alternatives, keys, parsing
from offerloom.operators.worlds import compute_record_probabilities
from offerloom.plans import load
from offerloom.queries import audits, deliveries, dictionaries, links, merges, worlds
from offerloom.session import settings
from offerloom.sources.tables import read_table
from tests.support import CLUSTER_LIKE_CONF, lines, offers, recorded_plans, table

FORBIDDEN_OPERATORS = (
    "Cartesian",
    "NestedLoopJoin",
    "Python",
    "Arrow",
    "SinglePartition",
    "Coalesce",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, sample_dir, plan_of):
    """Return a helper that captures a query's staging, write and final result plans."""

    def explain(query):
        with settings(spark, CLUSTER_LIKE_CONF), recorded_plans() as plans:
            result_plan = plan_of(query(spark, sample_dir))
        return "\n".join([*plans, result_plan])

    return explain


@pytest.mark.parametrize(
    "query",
    [
        audits.audit_nodes_across_clusters,
        audits.audit_repeated_offers,
        audits.audit_url_style_nodes,
        audits.check_references,
        audits.profile_shops,
        deliveries.check_primary_keys,
        dictionaries.check_sentences,
        dictionaries.join_tagged_values,
        links.link_layouts,
        merges.merge_weighted_by_offers,
        worlds.condition_on_reviews,
        worlds.merged_row_probabilities,
        worlds.name_existence_probability,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_forbidden_operators_windows_and_forced_broadcasts(
    all_plans_of, query
):
    plans = all_plans_of(query)
    assert not [
        node
        for node in (*FORBIDDEN_OPERATORS, "Window", "BroadcastExchange")
        if node in plans
    ]


@pytest.mark.parametrize(
    "query",
    [
        dictionaries.tagged_value_confidence,
        links.link_clusters_by_identifier,
        links.remerge_clusters_linked_by_node,
        merges.merge_offers,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_forbidden_operators_and_windows_over_cluster_id(
    all_plans_of, query
):
    plans = all_plans_of(query)
    assert not [node for node in FORBIDDEN_OPERATORS if node in plans]
    assert not re.search(r"windowspecdefinition\([^)]*cluster_id", plans)


def get_operators_above_scans(plan, scan_path):
    """Yield the ancestor operators of each scan of `scan_path`, innermost first."""
    ancestors = {}
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = {level: text for level, text in ancestors.items() if level < depth}
        if scan_path in line:
            yield list(ancestors.values())[::-1]
        ancestors[depth] = line[depth:]


def test_record_probabilities_use_single_shuffle_for_small_clusters(spark, plan_of):
    with settings(spark, CLUSTER_LIKE_CONF):
        records_df = compute_record_probabilities(
            offers(spark, [(1, "a", "5"), (1, "b", "6"), (2, "c", "7")])
        )
        assert len(records_df.collect()) == 5
    final_plan = plan_of(records_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange") == 1 and "Join" not in final_plan


def test_merge_uses_single_scan_with_column_pruning(spark, sample_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(merges.distinct_values(spark, sample_dir))
    )
    assert schemas == ["struct<cluster_id:bigint,p_name:string,p_price:string>"]


@pytest.mark.parametrize(
    "query", [merges.merge_weighted_by_offers, worlds.most_likely_records]
)
def test_values_and_totals_reuse_shuffle_exchange(spark, sample_dir, plan_of, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


@pytest.mark.parametrize("layout", ["v1", "v2"])
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of, layout):
    parsed_df = parsing.PARSERS[layout](
        read_table(spark, sample_dir, f"offer_lines_{layout}")
    )
    assert (
        plan_of(parsing.good_lines(parsed_df).filter("cluster_id > 5")).count(
            "from_json("
        )
        == 1
    )


def test_predicates_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    bounded_df = alternatives.filter_clusters_below(
        read_table(spark, sample_dir, "offers"), 1000
    )
    limited_df = keys.take_first_lines(
        read_table(spark, sample_dir, "offer_lines_v1"), 500
    )
    assert "LessThan(cluster_id,1000)" in plan_of(bounded_df)
    assert re.search(
        r"PushedFilters: .*LessThan(OrEqual)?\(line_no", plan_of(limited_df)
    )
    assert "StringStartsWith(node_id" in plan_of(
        audits.url_style_nodes(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [worlds.most_likely_records, deliveries.compare_crawls]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d, Partial", plan_of(query(spark, sample_dir)))
