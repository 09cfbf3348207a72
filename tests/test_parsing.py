"""The malformed lines in this module are synthetic test data."""

import pytest

from offerloom.layouts import property_columns
from offerloom.operators import parsing
from tests.support import lines, rows_of, v1_line, v2_line


def get_parse_faults(spark, layout, cases):
    lines_df = lines(spark, [text for text, _ in cases], first=0)
    faults_by_line = dict(
        rows_of(parsing.validate_json(lines_df, layout), "line_no", "fault")
    )
    return [(text, faults_by_line.get(index)) for index, (text, _) in enumerate(cases)]


def v1_line_with_lists(identifiers, properties):
    return v1_line(
        fields={"identifiers": identifiers, "schema.org_properties": properties}
    )


def test_v1_validation_reports_first_matching_fault(spark):
    cases = [
        (v1_line(), None),
        (f" {v1_line(cluster='0012')}\r", None),
        (v1_line(fields={"extra": None, "value": 1, "unreadable": "x"}), None),
        (v1_line_with_lists([{"/name": "a", "/color": None}], [{"/name": None}]), None),
        ("", "blank"),
        ("\t\x1f\xa0", "blank"),
        (v1_line()[:-1], "malformed"),
        (v1_line().replace('"', "'"), "malformed"),
        (v1_line() + " x", "malformed"),
        (v1_line() + "}", "malformed"),
        (v1_line() + "," + v1_line(), "malformed"),
        (v1_line() + ",{}] x", "malformed"),
        (v1_line(fields={"extra": float("nan")}), "malformed"),
        (f"[{v1_line()}]", "malformed"),
        (v1_line(cluster=None, without="url"), "missing_field"),
        (v1_line().replace("nodeID", "nodeId"), "missing_field"),
        (v1_line(cluster="x", fields={"identifiers": None}), "null_field"),
        (v1_line(cluster=12.0, fields={"identifiers": 0}), "bad_id"),
        (v1_line().replace(": 1,", ": 1e3,"), "bad_id"),
        (v1_line_with_lists([{"/name": None}], [None]), "bad_list"),
        (v1_line_with_lists("[]", []), "bad_list"),
        (v1_line_with_lists([{"/name": None}], [{"/name": "a"}]), "null_value"),
    ]
    assert get_parse_faults(spark, "v1", cases) == cases


def test_v2_validation_reports_first_matching_fault(spark):
    cases = [
        (v2_line(1, ["a, a"]), "repeated_identifier"),
        (v2_line(1, ["a", "a"]), "repeated_identifier"),
        (v2_line(1, identifiers=[{"/sku": "[a]", "/mpn": "[a]"}]), None),
        (v2_line("+01"), "repeated_id"),
        (v2_line(1, identifiers=[{"/sku": "[a, a]"}, {"/mpn": None}]), "null_value"),
        (v2_line(2, without="brand"), "missing_field"),
        (v2_line(2, cluster_id=None), "null_field"),
        (v2_line(2, cluster_id=2**63), "bad_id"),
        (v2_line(2, identifiers={}), "bad_list"),
        (v2_line(2), None),
    ]
    assert get_parse_faults(spark, "v2", cases) == cases


def test_properties_use_first_object_with_matching_key(spark):
    json_lines = [
        v1_line_with_lists(
            [{"/sku": "[ A-1\t]"}],
            [{"/name": "[Lamp]"}, {"/name": "[x]", "/sku": "[x]"}],
        ),
        v1_line_with_lists(
            [{"/sku": "[]"}], [{"/sku": "[x]"}, {"/Name": "[x]"}, {"name": "[x]"}]
        ),
        v1_line_with_lists([{}, {"/sku": "[x, y]"}], [{"/name": " Pen "}]),
        v1_line_with_lists([], [{"/sku": "[", "/name": "[Acme"}]),
    ]
    assert rows_of(
        parsing.flatten_v1(lines(spark, json_lines)), "line_no", "p_name", "p_sku"
    ) == [
        (1, "Lamp", "A-1"),
        (2, None, ""),
        (3, " Pen ", "x, y"),
        (4, "Acm", ""),
    ]


def test_null_value_check_applies_only_to_selected_labels(spark):
    lines_df = lines(
        spark,
        [
            v1_line_with_lists([], [{"/price": None}]),
            v1_line_with_lists([], [{"/mpn": None}]),
        ],
    )
    assert rows_of(parsing.parse_v1(lines_df, ["mpn"]), "line_no", "fault") == [
        (1, None),
        (2, "null_value"),
    ]


def test_identifiers_are_exploded_without_trimming(spark):
    identifiers = [
        {"/a": "[m1, m2]", "/b": "[a,b]"},
        {"/c": "[]"},
        {"/d": "abc"},
        {"/e": "[ x, ]"},
    ]
    parsed_df = parsing.parse_v2(
        lines(spark, [v2_line(7, identifiers=identifiers), v2_line(8)])
    )
    assert rows_of(parsing.explode_identifiers(parsed_df)) == [
        (7, "/a", "m1"),
        (7, "/a", "m2"),
        (7, "/b", "a,b"),
        (7, "/c", ""),
        (7, "/d", "b"),
        (7, "/e", ""),
        (7, "/e", " x"),
    ]


@pytest.mark.parametrize("labels", [["name", "Name"], ["a.b"], [""]])
def test_labels_must_map_to_unique_valid_column_names(labels):
    with pytest.raises(ValueError, match="labels"):
        property_columns(labels)
