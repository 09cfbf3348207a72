"""The malformed lines in this module are synthetic test data."""

import os

import pytest

from offerloom.layouts import PROPERTY_COLUMNS
from offerloom.operators.integrity import IntegrityError
from offerloom.plans.integrate import integrate
from offerloom.plans.load import (
    LoadOptions,
    LoadReport,
    OfferTables,
    OnBadLine,
    load_v1,
    load_v2,
)
from tests.support import Stop, lines, rows_of, stopping, v1_line, v2_line, write_gzip

V2_TABLES = OfferTables("products", "codes")


@pytest.fixture
def v1_files(tmp_path):
    input_dir = tmp_path / "delivery"
    write_gzip(
        input_dir / "1.json.gz",
        [v1_line("a", name="Lamp"), "", v1_line("b", "2", price="5")],
    )
    write_gzip(input_dir / "2.json.gz", [v1_line("a", name="Light"), v1_line("c", 3)])
    return str(input_dir)


@pytest.mark.parametrize("small_file_bytes", [0, 10**6])
def test_v1_offer_key_is_line_number_of_first_occurrence(
    warehouse, v1_files, monkeypatch, small_file_bytes
):
    monkeypatch.setattr("offerloom.sources.lines.SMALL_FILE_BYTES", small_file_bytes)
    report = load_v1(warehouse, v1_files, "shop")
    assert report == LoadReport(
        5, 5, 5, offers_loaded=4, side_rows=3, lines_quarantined=1
    )
    keys_df = warehouse.read("shop_key")
    offers_df = warehouse.read("shop_offer")
    assert rows_of(keys_df, "offer_key", "node_id") == [
        (1, "_:a"),
        (3, "_:b"),
        (5, "_:c"),
    ]
    assert offers_df.columns == ["offer_key", "cluster_id", "prop", *PROPERTY_COLUMNS]
    assert rows_of(offers_df, *offers_df.columns[:5]) == [
        (1, 1, None, "Lamp", None),
        (1, 1, None, "Light", None),
        (3, 2, None, None, "5"),
        (5, 3, None, None, None),
    ]
    quarantine_df = warehouse.read("shop_offer_quarantine")
    assert rows_of(quarantine_df, "line_no", "fault", "json_line") == [(2, "blank", "")]


def test_rerun_overwrites_v1_tables_even_on_empty_input(warehouse, v1_files, tmp_path):
    load_v1(warehouse, v1_files, "shop")
    empty_file = write_gzip(tmp_path / "empty.json.gz", [])
    report = load_v1(
        warehouse, empty_file, "shop", LoadOptions(labels=["itemCondition"])
    )
    assert report == LoadReport(0, 0, None, 0, 0, 0)
    assert all(warehouse.read(name).isEmpty() for name in warehouse.table_names())
    assert warehouse.read("shop_offer").columns[3:] == ["p_itemcondition"]


def test_invalid_lines_count_toward_line_limit(warehouse, v1_files):
    report = load_v1(warehouse, v1_files, "shop", LoadOptions(cap=2))
    assert report == LoadReport(
        5, 2, 2, offers_loaded=1, side_rows=1, lines_quarantined=1
    )


def test_refuse_file_policy_rejects_entire_file_with_invalid_line(warehouse, v1_files):
    load_v1(warehouse, v1_files, "shop", LoadOptions(on_bad_line=OnBadLine.REFUSE_FILE))
    assert rows_of(warehouse.read("shop_key"), "offer_key", "node_id") == [
        (4, "_:a"),
        (5, "_:c"),
    ]
    assert rows_of(warehouse.read("shop_offer"), "p_name") == [(None,), ("Light",)]
    file_reports = rows_of(warehouse.read("shop_offer_files"))
    assert [(os.path.basename(path), *summary) for path, *summary in file_reports] == [
        ("1.json.gz", 3, 1, 2, "blank", False),
        ("2.json.gz", 2, 0, None, None, True),
    ]


def test_failed_load_preserves_existing_tables(spark, warehouse, v1_files):
    load_v1(warehouse, lines(spark, [v1_line(name="Kept")]), "shop")
    with pytest.raises(IntegrityError, match="blank"):
        load_v1(warehouse, v1_files, "shop", LoadOptions(on_bad_line=OnBadLine.FAIL))
    assert rows_of(warehouse.read("shop_offer"), "p_name") == [("Kept",)]


def test_v2_load_keeps_first_valid_line_per_id(warehouse, tmp_path):
    valid_line = v2_line(
        "01", ["m1, m2"], title="[Lamp] ", keyValuePairs={"colour": "red"}
    )
    json_lines = [
        v2_line(1, ["a, a"]),
        valid_line,
        valid_line,
        v2_line(2, keyValuePairs={}),
    ]
    report = load_v2(
        warehouse, write_gzip(tmp_path / "v2.json.gz", json_lines), V2_TABLES
    )
    assert report == LoadReport(
        4, 4, 4, offers_loaded=2, side_rows=2, lines_quarantined=2
    )
    assert rows_of(warehouse.read("products"), "id", "title", "keyvaluepairs") == [
        (1, "[Lamp] ", '{"colour":"red"}'),
        (2, None, None),
    ]
    assert rows_of(warehouse.read("codes")) == [(1, "/sku", "m1"), (1, "/sku", "m2")]
    assert rows_of(
        warehouse.read("products_quarantine"), "line_no", "fault", "json_line"
    ) == [
        (1, "repeated_identifier", json_lines[0]),
        (3, "repeated_id", valid_line),
    ]


def test_rerun_overwrites_v2_tables_even_on_empty_input(spark, warehouse, tmp_path):
    load_v2(warehouse, lines(spark, [v2_line(1, ["a"]), ""]), V2_TABLES)
    load_v2(warehouse, write_gzip(tmp_path / "empty.json.gz", []), V2_TABLES)
    assert all(warehouse.read(name).isEmpty() for name in warehouse.table_names())


def test_fail_policy_raises_on_duplicate_v2_id(spark, warehouse):
    options = LoadOptions(on_bad_line=OnBadLine.FAIL)
    with pytest.raises(IntegrityError, match="repeated_id"):
        load_v2(warehouse, lines(spark, [v2_line(1), v2_line(1)]), V2_TABLES, options)
    assert warehouse.table_names() == []


def test_integrate_skips_completed_stages_on_restart(warehouse, v1_files):
    with pytest.raises(Stop), stopping(warehouse, after_commits=1):
        integrate(warehouse, v1_files, "shop")
    loaded_files = warehouse.read("shop_offer").inputFiles()
    assert "offer_merged" not in warehouse

    assert integrate(warehouse, v1_files, "shop") == ["merge", "audit"]
    assert integrate(warehouse, v1_files, "shop") == []
    assert warehouse.read("shop_offer").inputFiles() == loaded_files
    assert rows_of(warehouse.read("offer_merged")) == [
        (1, "Lamp", None, "pn1=1"),
        (1, "Light", None, "pn1=2"),
        (2, None, "5", "1"),
    ]
    assert rows_of(warehouse.read("shop_repeated_nodes")) == [("_:a", 2, 1)]
