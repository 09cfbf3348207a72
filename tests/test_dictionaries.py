import pytest

from offerloom.operators import dictionaries
from offerloom.operators.alternatives import DEFAULT_PREFIXES, list_variables
from offerloom.operators.integrity import IntegrityError
from offerloom.plans.dictionaries import (
    add_texts,
    build_dictionary,
    format_stored_dictionaries,
)
from tests.support import offers, rows_of, table

HALF = "0.50000000000000000000"


def test_rejects_duplicate_alternative(spark, warehouse):
    dictionary = build_dictionary(
        warehouse, offers(spark, [(1, "a", None), (1, "b", None)])
    )
    assert rows_of(dictionaries.list_dictionary(dictionary, "offer_dict")) == [
        (f"pn1=1:{HALF}",),
        (f"pn1=2:{HALF}",),
    ]
    assert dictionaries.list_dictionary(dictionary, "other").isEmpty()
    with pytest.raises(IntegrityError, match="defined twice"):
        dictionaries.add_alternatives(dictionary, dictionary.filter("alt = 2"))


def test_text_blocks_concatenate_in_numeric_order(spark):
    offers_df = offers(
        spark, [(cluster, name, None) for cluster in range(11) for name in "ab"]
    )
    variables = list_variables(offers_df, DEFAULT_PREFIXES)
    blocks = dictionaries.dictionary_text(variables, DEFAULT_PREFIXES, block_size=4)
    *name_blocks, price_block = rows_of(blocks)
    assert price_block == ("p_price", 0, 0, None)
    assert [block[1:3] for block in name_blocks] == [(0, 8), (1, 8), (2, 6)]
    entries = [f"pn{varnum}={alt}:{HALF}" for varnum in range(1, 12) for alt in (1, 2)]
    assert ";".join(block[3] for block in name_blocks) == ";".join(entries)


def test_add_texts_does_not_overwrite_existing_definitions(spark, warehouse):
    first_batch = [(1, "a", "p_name", "pn1=1:0.5"), (2, "b", "p_name", "pn1=1:1")]
    second_batch = [
        (3, "a", "p_name", "pn1=1:0.9;\n pn1=2:0.5;pn1=3"),
        (4, "a", "p_price", None),
    ]
    add_texts(warehouse, table(spark, "dictionary_texts", first_batch))
    add_texts(warehouse, table(spark, "dictionary_texts", second_batch))
    assert rows_of(
        warehouse.read("definitions"), "dict_name", "var", "alt", "prob", "text_id"
    ) == [
        ("a", "pn1", 1, 0.5, 1),
        ("a", "pn1", 2, 0.5, 3),
        ("b", "pn1", 1, 1.0, 2),
    ]
    assert rows_of(warehouse.read("definitions_quarantine"), "piece", "fault") == [
        ("pn1=1:0.9", "redefined"),
        ("pn1=3", "broken"),
    ]


def test_formatted_dictionary_round_trips(spark, warehouse):
    texts = [
        (1, "a", "p_name", "pn2=10:0.250;pn2=9:7;pn10=1:1"),
        (2, "empty", "p_name", None),
    ]
    add_texts(warehouse, table(spark, "dictionary_texts", texts))
    entries = [(1, "pn10=1:1"), (2, "pn2=9:7"), (3, "pn2=10:0.250")]
    assert (
        rows_of(format_stored_dictionaries(warehouse, "a"), "entry_no", "entry")
        == entries
    )

    joined = ";".join(entry for _, entry in entries)
    add_texts(
        warehouse,
        table(spark, "dictionary_texts", [(3, "b", "p_name", joined), texts[1]]),
    )
    expected = [(name, *entry) for name in "ab" for entry in entries]
    assert rows_of(format_stored_dictionaries(warehouse)) == [
        *expected,
        ("empty", 1, ""),
    ]
