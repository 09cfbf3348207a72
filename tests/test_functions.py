from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from offerloom.functions import addresses, json_values, prices, sentences, text
from tests.support import table


def evaluate_column_function(spark, function, values, data_type="string"):
    df = table(spark, f"n bigint, value {data_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("n", function(col("value"))).collect())]


def assert_function_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_whitespace_matches_python_isspace():
    assert sorted(text.WHITE_SPACE) == [
        chr(c) for c in range(0x110000) if chr(c).isspace()
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("[[]],,  a\N{ELECTRIC LIGHT BULB}\t\x1f\xa0", max_size=8), min_size=60
    )
)
def test_bracket_stripping_matches_python_slicing(spark, values):
    unbracketed = [
        value[1:-1].strip() if value[:1] == "[" else value for value in values
    ]
    assert evaluate_column_function(spark, text.unbracket, values) == unbracketed
    assert evaluate_column_function(spark, text.unpack_list, values) == [
        v[1:-1].split(", ") for v in values
    ]


def test_tokenizer_lowercases_only_ascii_letters(spark):
    assert_function_outputs(
        spark,
        text.ascii_tokens,
        {"XT-58 xt \N{KELVIN SIGN}it": ["xt", "58", "it"], "": []},
    )


def test_to_id_accepts_only_64_bit_integers(spark):
    valid = {"12": 12, "+12": 12, "0" * 30 + "12": 12, "-0": 0, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys(
        ["", "-", "12.0", "1e3", " 12", "12\n", "1_0", str(2**63), None]
    )
    assert_function_outputs(spark, json_values.to_id, valid | invalid)


def test_key_value_pairs_preserve_json_text_unless_empty(spark):
    cases = {
        '{"a":null}': '{"a":null}',
        "{}": None,
        "{ }": None,
        '["a"]': None,
        None: None,
    }
    assert_function_outputs(spark, json_values.pairs_to_text, cases)
    assert_function_outputs(
        spark, json_values.pair_count, {'{"a":null,"b.c":""}': 2, None: 0}
    )


def test_strict_amount_parsing(spark):
    valid = {"12.5": Decimal("12.5"), "007": Decimal(7), "9" * 12: Decimal("9" * 12)}
    invalid = dict.fromkeys(
        ["", ".5", "5.", "1.23456", "9" * 13, "5\n", "-1", "1E1", "$5"]
    )
    assert_function_outputs(spark, prices.plain_amount, valid | invalid)


def test_lenient_amount_parsing(spark):
    cases = {
        "$1,299.00": 1299.0,
        "1.299,5 EUR": 1299.5,
        "USD 12.99": 12.99,
        "1.299E1": 12.99,
    }
    assert_function_outputs(
        spark, prices.guessed_amount, cases | {"on request": None, "1.2.3": None}
    )
    assert_function_outputs(
        spark, prices.guessed_amount, {"0" * 40 + "7.5": 7.5, "9" * 400: None}
    )


def test_json_type_is_number_on_double_overflow(spark):
    def get_member_type(value):
        return json_values.json_type(json_values.parse_json_map(value)["w"])

    types = {
        "1e999": "number",
        "-1e999": "number",
        '"Infinity"': "string",
        "[1e999]": "array",
    }
    assert_function_outputs(
        spark,
        get_member_type,
        {f'{{"w":{member}}}': name for member, name in types.items()},
    )


def test_extracts_host_from_url(spark):
    cases = {
        "https://WWW.A.test:80/x": "www.a.test",
        "x://b?u=http://c": "b",
        "a.test/": "",
    }
    assert_function_outputs(spark, addresses.host_of, cases)


def test_parses_sentences_into_distinct_assignments(spark):
    valid = {"1": [], "pn1=2": ["pn1=2"], "b1=1  & a1=1&b1=1": ["b1=1", "a1=1"]}
    invalid = [
        "",
        " pn1=1",
        "pn1=1 ",
        "pn1=0",
        "pn=1",
        "pn1=1&",
        "1&pn1=1",
        "pn1=1234567890",
    ]
    assert_function_outputs(
        spark, sentences.read_sentence, valid | dict.fromkeys(invalid)
    )


def test_parses_very_long_sentence(spark):
    assignments = [f"v{i}=1" for i in range(20_000)]
    assert evaluate_column_function(
        spark, sentences.read_sentence, [" & ".join(assignments)]
    ) == [assignments]


def test_conjunction_sorts_by_variable_and_ignores_null_operand(spark):
    def conjoin_with_literal(value):
        conjunction = sentences.conjoin(sentences.read_sentence(value), lit(["pn10=1"]))
        return sentences.format_sentence(conjunction)

    cases = {"pn2=1&pn1=3&pn10=1": "pn1=3&pn10=1&pn2=1", "1": "pn10=1", None: "pn10=1"}
    assert_function_outputs(spark, conjoin_with_literal, cases)


@pytest.mark.parametrize("counts", [range(2, 10_000), [2**21, 3 * 10**10, 2**62]])
def test_uniform_entry_rounds_exact_probability_half_up(spark, counts):
    with localcontext(prec=80):
        rounded = [
            (1 / Decimal(n)).quantize(Decimal("1e-20"), ROUND_HALF_UP) for n in counts
        ]

    def format_entry(count):
        return sentences.uniform_entry(lit("pp1"), lit(2), count)

    assert evaluate_column_function(spark, format_entry, counts, "bigint") == [
        f"pp1=2:{value:f}" for value in rounded
    ]
