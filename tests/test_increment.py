from unittest.mock import patch

import pytest

from offerloom.plans.increment import (
    LoadStoppedError,
    append_v1,
    load_v1_in_batches,
    upsert_v2,
)
from offerloom.plans.load import load_v1, load_v2
from offerloom.sources.warehouse import Append
from tests.support import (
    Stop,
    lines,
    rows_of,
    stopping,
    table,
    v1_line,
    v2_line,
    write_gzip,
)

V1_SUFFIXES = ("key", "offer", "offer_quarantine")


def read_v1_tables(warehouse, base):
    return [rows_of(warehouse.read(f"{base}_{suffix}")) for suffix in V1_SUFFIXES]


@pytest.mark.parametrize("batch_lines, commits", [(3, 0), (3, 2), (5, 1)])
def test_resumed_load_matches_uninterrupted_load(
    spark, warehouse, batch_lines, commits
):
    json_lines = [
        v1_line(node, i) if node != "-" else "" for i, node in enumerate("ab-cab-d")
    ]
    source_df = lines(spark, json_lines, first=-5, step=7)
    load_v1(warehouse, source_df, "whole")
    load_v1(warehouse, lines(spark, [v1_line("stale")]), "parts")

    with pytest.raises(Stop), stopping(warehouse, after_commits=1 + commits):
        load_v1_in_batches(warehouse, source_df, "parts", batch_lines=batch_lines)
    reports = load_v1_in_batches(warehouse, source_df, "parts", batch_lines=4)
    assert (
        sum(report.lines_read for report in reports)
        == len(json_lines) - commits * batch_lines
    )
    assert load_v1_in_batches(warehouse, source_df, "parts") == []
    assert read_v1_tables(warehouse, "parts") == read_v1_tables(warehouse, "whole")


def test_resumed_load_does_not_decompress_files_again(warehouse, tmp_path):
    path = write_gzip(tmp_path / "delivery.json.gz", map(v1_line, "abca"))
    load_v1(warehouse, path, "whole")
    with pytest.raises(Stop), stopping(warehouse, after_commits=2):
        load_v1_in_batches(warehouse, path, "parts", batch_lines=2)
    with patch("offerloom.sources.lines.located_lines", side_effect=AssertionError):
        assert len(load_v1_in_batches(warehouse, path, "parts", batch_lines=2)) == 1
        assert load_v1_in_batches(warehouse, path, "parts") == []
    assert read_v1_tables(warehouse, "parts") == read_v1_tables(warehouse, "whole")
    assert warehouse.read("parts_offer_pending_lines").isEmpty()


def test_batched_load_of_empty_input_creates_empty_tables(spark, warehouse):
    load_v1_in_batches(warehouse, lines(spark, []), "parts")
    assert read_v1_tables(warehouse, "parts") == [[], [], []]


def test_rejected_batch_stops_load_and_blocks_appends(spark, warehouse):
    def has_no_quarantined_lines(report):
        return report.lines_quarantined == 0

    source_df = lines(spark, [*map(v1_line, "abc"), ""])
    with pytest.raises(LoadStoppedError):
        load_v1_in_batches(
            warehouse,
            source_df,
            "shop",
            batch_lines=2,
            approve=has_no_quarantined_lines,
        )
    assert rows_of(warehouse.read("shop_key"), "node_id") == [("_:a",), ("_:b",)]
    with pytest.raises(RuntimeError, match="unfinished"):
        append_v1(warehouse, lines(spark, [v1_line("d")]), "shop")


def test_append_reuses_surrogate_keys_and_increments_from_max(spark, warehouse):
    load_v1(warehouse, lines(spark, [v1_line("a"), v1_line("b")]), "shop")
    with warehouse.step() as update:
        update.write("shop_offer", Append(table(spark, "offers", [(50, 9)])))
    source_df = lines(
        spark, [v1_line("d"), v1_line("b", 2), "", v1_line("c"), v1_line("d")]
    )

    assert append_v1(warehouse, source_df, "shop").offers_loaded == 4
    assert rows_of(warehouse.read("shop_key"), "offer_key", "node_id") == [
        (1, "_:a"),
        (2, "_:b"),
        (51, "_:d"),
        (52, "_:c"),
    ]
    keys = [key for (key,) in rows_of(warehouse.read("shop_offer"), "offer_key")]
    assert keys == [1, 2, 2, 50, 51, 51, 52]

    before = read_v1_tables(warehouse, "shop")
    assert append_v1(warehouse, source_df.repartition(3), "shop") is None
    assert read_v1_tables(warehouse, "shop") == before


def test_full_load_resets_append_history(spark, warehouse):
    source_df = lines(spark, [v1_line("a")])
    append_v1(warehouse, source_df, "shop")
    load_v1(warehouse, lines(spark, []), "shop")
    assert append_v1(warehouse, source_df, "shop").offers_loaded == 1


def test_upsert_replaces_entire_offers_and_their_identifiers(spark, warehouse):
    initial_lines = [
        v2_line(1, ["a"], title="Old", brand="Acme"),
        v2_line(2, ["b"], title="Kept"),
    ]
    load_v2(warehouse, lines(spark, initial_lines))
    orphans_df = table(
        spark, "catalog_identifiers", [(3, "/sku", "stale"), (9, "/sku", "lost")]
    )
    with warehouse.step() as update:
        update.write("catalog_identifiers", Append(orphans_df))
    json_lines = [
        v2_line(1, ["x"]),
        v2_line(1, title="New"),
        v2_line(1, ["y, y"]),
        v2_line(3, ["c"]),
    ]

    assert upsert_v2(warehouse, lines(spark, json_lines)).offers_loaded == 2
    assert rows_of(warehouse.read("catalog_offers_outcomes")) == [
        (1, "replaced"),
        (3, "inserted"),
    ]
    assert upsert_v2(warehouse, lines(spark, json_lines)).lines_quarantined == 0
    assert rows_of(warehouse.read("catalog_offers"), "id", "title", "brand") == [
        (1, "New", None),
        (2, "Kept", None),
        (3, None, None),
    ]
    assert rows_of(warehouse.read("catalog_identifiers")) == [
        (2, "/sku", "b"),
        (3, "/sku", "c"),
    ]
    assert rows_of(warehouse.read("catalog_identifiers_quarantine")) == [
        (9, "/sku", "lost")
    ]
    assert rows_of(warehouse.read("catalog_offers_quarantine"), "line_no") == [(3,)]


def test_upsert_can_revert_previous_upsert(spark, warehouse, tmp_path):
    load_v2(warehouse, lines(spark, []))
    for price in ("10", "8", "10"):
        upsert_v2(
            warehouse, write_gzip(tmp_path / "daily.json.gz", [v2_line(1, price=price)])
        )
        assert rows_of(warehouse.read("catalog_offers"), "price") == [(price,)]


def test_append_treats_same_content_in_different_file_as_new_input(warehouse, tmp_path):
    monday, tuesday = (
        write_gzip(tmp_path / f"{day}.gz", [v1_line()]) for day in ("mon", "tue")
    )
    was_appended = [
        bool(append_v1(warehouse, path, "shop")) for path in (monday, tuesday, monday)
    ]
    assert was_appended == [True, True, False]
    assert rows_of(warehouse.read("shop_offer"), "offer_key") == [(1,), (1,)]
