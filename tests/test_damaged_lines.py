"""Fuzz the parser against a pure-Python reference implementation of the validation rules.

All corrupt lines are synthetic.
"""

import json
import random
import re

import pytest

from offerloom.layouts import DEFAULT_LABELS, LAYOUTS
from offerloom.operators.parsing import PARSERS
from tests.support import lines, rows_of, v1_line, v2_line

VALID_LINES = {
    "v1": v1_line(
        cluster="12", fields={"identifiers": [{"/sku": "[a]", "/x": "b"}]}, name="n"
    ),
    "v2": v2_line(7, ["a, b", "c"], title="t", keyValuePairs={"k": "v"}),
}
JSON_FRAGMENTS = [
    *"{}[]\",:\\'-+.e0 \t",
    "null",
    "[]",
    "{}",
    '""',
    "1.0",
    "true",
    '"[a]"',
    "NaN",
    "/**/",
]
TOKEN_PATTERN = r'"(?:[^"\\]|\\.)*"|\w+|\S'


class DuplicateKeyError(Exception):
    """Raised for duplicate keys in a JSON object, which the validation rules leave undefined."""


def unique_members(pairs):
    if len(dict(pairs)) < len(pairs):
        raise DuplicateKeyError
    return dict(pairs)


def is_valid_id(value):
    is_integer = type(value) in (int, str) and re.fullmatch("[+-]?[0-9]+", str(value))
    return is_integer and -(2**63) <= int(value) < 2**63


def is_list_of_objects(value):
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def get_expected_fault(text, layout_name):
    layout = LAYOUTS[layout_name]
    try:
        record = json.loads(text, object_pairs_hook=unique_members, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed" if text.strip() else "blank"
    checks = {
        "missing_field": all(field in record for field in layout.fields),
        "null_field": all(record.get(field) is not None for field in layout.never_null),
        "bad_id": all(is_valid_id(record.get(field)) for field in layout.ids),
        "bad_list": all(
            is_list_of_objects(record.get(field)) for field in layout.lists
        ),
    }
    if not all(checks.values()):
        return next(fault for fault, passed in checks.items() if not passed)
    entries = [
        entry
        for field in layout.lists
        for item in record[field]
        for entry in item.items()
    ]
    if layout_name == "v1":
        first_values = dict(reversed(entries))
        has_null = any(
            first_values.get(f"/{label}", "") is None for label in DEFAULT_LABELS
        )
        return "null_value" if has_null else None
    if any(value is None for _, value in entries):
        return "null_value"
    identifiers = [
        (key, code) for key, value in entries for code in str(value)[1:-1].split(", ")
    ]
    return "repeated_identifier" if len(set(identifiers)) < len(identifiers) else None


def corrupt_line(rng, text):
    tokens = re.findall(TOKEN_PATTERN, text)
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(tokens) + 1)
        length = rng.choice([0, 1, 1, 1, 1, rng.randrange(14)])
        tokens[start : start + length] = rng.choices(
            JSON_FRAGMENTS, k=rng.choice([0, 1, 1, 1, 2])
        )
    return "".join(tokens)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_corrupt_line_faults_match_reference_implementation(spark, layout):
    rng, expected = random.Random(4), {}
    for _ in range(40_000):
        text = corrupt_line(rng, VALID_LINES[layout])
        try:
            expected[text] = get_expected_fault(text, layout)
        except DuplicateKeyError:
            continue
    actual = rows_of(
        PARSERS[layout](lines(spark, expected).repartition(8)), "json_line", "fault"
    )
    assert len(set(expected.values())) >= 7
    assert [
        (text, fault, expected[text])
        for text, fault in actual
        if fault != expected[text]
    ] == []
