import os
from datetime import date, datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offerloom.plans.load import load_v1, load_v2
from offerloom.sources.tables import SCHEMAS
from offerloom.streaming import monitors, updates
from offerloom.streaming.runner import read_line_stream, read_stream
from tests.support import (
    build_arrow_table,
    lines,
    offers,
    rows_of,
    stopping,
    stopping_after_commit,
    v1_line,
    v2_line,
    write_gzip,
)

MONDAY = datetime(2024, 3, 4, 23, 59)
TUESDAY = datetime(2024, 3, 5)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that streams two micro-batches with injected failures.

    The first batch fails before its commit and the second after, so both are replayed.
    """

    def run(start_query, first_batch, second_batch, schema="offer_lines_v1"):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = read_stream(spark, str(input_dir), schema, files_per_batch=1)
        failures = stopping(warehouse, after_commits=0), stopping_after_commit(
            warehouse
        )
        for index, (rows, failure) in enumerate(
            zip([first_batch, second_batch], failures)
        ):
            pq.write_table(
                build_arrow_table(SCHEMAS[schema], rows), input_dir / f"{index}.parquet"
            )
            with failure, pytest.raises(StreamingQueryException, match="Stop"):
                start_query(warehouse, stream_df).awaitTermination()
            start_query(warehouse, stream_df).awaitTermination()

    return run


@pytest.fixture
def numbered():
    line_numbers = count(1)
    return lambda *texts: [(next(line_numbers), "a.gz", None, text) for text in texts]


def test_offer_keys_are_stable_across_batches(warehouse, feed, numbered):
    earlier_lines = numbered(v1_line("a", name="Lamp"), "", v1_line("a"))
    later_lines = numbered(v1_line("b"), v1_line("a", 2), "[]")
    feed(partial(updates.start_v1_load, base="shop"), later_lines, earlier_lines)
    assert rows_of(warehouse.read("shop_key"), "offer_key", "node_id") == [
        (1, "_:b"),
        (2, "_:a"),
    ]
    assert rows_of(warehouse.read("shop_offer"), "line_no", "offer_key", "p_name") == [
        (1, 2, "Lamp"),
        (3, 2, None),
        (4, 1, None),
        (5, 2, None),
    ]
    quarantine_df = warehouse.read("shop_offer_quarantine")
    assert rows_of(quarantine_df, "line_no", "fault") == [
        (2, "blank"),
        (6, "malformed"),
    ]


def test_gzip_line_numbering_continues_across_restarts(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    file_batches = [{"2.gz": "b-", "1.gz": "a"}, {"0.gz": "ca"}]
    for files in file_batches:
        for name, nodes in files.items():
            write_gzip(
                input_dir / name,
                [v1_line(node) if node != "-" else "" for node in nodes],
            )
        stream_df = read_line_stream(spark, str(input_dir))
        updates.start_v1_load(warehouse, stream_df, "shop").awaitTermination()
    loaded_df = warehouse.read("shop_offer").join(
        warehouse.read("shop_key"), "offer_key"
    )
    assert rows_of(loaded_df, "line_no", "node_id") == [
        (1, "_:a"),
        (2, "_:b"),
        (4, "_:c"),
        (5, "_:a"),
    ]
    assert rows_of(warehouse.read("shop_offer_quarantine"), "line_no") == [(3,)]


def test_query_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_line_stream(spark, str(input_dir))
    query = monitors.start_node_audit(
        warehouse, stream_df, "report", interval="1 second"
    )
    try:
        for name in ("1.gz", "2.gz"):
            os.link(write_gzip(tmp_path / name, [v1_line("a")]), input_dir / name)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows_of(warehouse.read("report")) == [("_:a", 2, 1)]


def test_stream_continues_key_sequence_from_full_v1_load(
    spark, warehouse, feed, numbered
):
    load_v1(warehouse, lines(spark, [v1_line("a")], first=40), "shop")
    feed(
        partial(updates.start_v1_load, base="shop"),
        numbered(""),
        numbered(*map(v1_line, "ab")),
    )
    assert rows_of(warehouse.read("shop_offer"), "offer_key") == [(40,), (40,), (41,)]


def test_upsert_does_not_overwrite_newer_record_with_late_data(spark, warehouse, feed):
    load_v2(warehouse, lines(spark, [v2_line(4, ["loaded"]), v2_line(5, ["loaded"])]))
    first_batch = [
        (1, "a.gz", TUESDAY, v2_line(1, ["new"])),
        (2, "a.gz", MONDAY, v2_line(2, ["old"])),
        (9, "a.gz", None, v2_line(3, ["undated"])),
        (-1, "a.gz", None, v2_line(4, ["streamed"])),
    ]
    second_batch = [
        (3, "a.gz", MONDAY, v2_line(1, ["late"])),
        (4, "a.gz", MONDAY, v2_line(2)),
        (5, "a.gz", MONDAY, v2_line(3, ["dated"])),
        (6, "a.gz", TUESDAY, v2_line(3, ["x, x"])),
    ]
    feed(updates.start_catalog_upsert, first_batch, second_batch, "offer_lines_v2")
    versions = rows_of(warehouse.read("catalog_offers_versions"), "id", "line_no")
    assert versions == [(1, 1), (2, 4), (3, 5), (4, -1)]
    assert rows_of(warehouse.read("catalog_offers"), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert rows_of(warehouse.read("catalog_identifiers"), "prod_id", "id_val") == [
        (1, "new"),
        (3, "dated"),
        (4, "streamed"),
        (5, "loaded"),
    ]
    assert rows_of(warehouse.read("catalog_offers_quarantine"), "line_no") == [(6,)]


def test_streaming_merge_fills_nulls_and_recomputes_probabilities(warehouse, feed):
    first_batch = [(1, 1, None, "b"), (2, 1, None, "c"), (3, 2, None, "kept")]
    second_batch = [(4, 1, None, "a", "5"), (5, 3)]
    feed(updates.start_merge, first_batch, second_batch, "offers")
    assert rows_of(warehouse.read("offer_merged")) == [
        (1, "a", "5", "pn1=3"),
        (1, "b", "5", "pn1=1"),
        (1, "c", "5", "pn1=2"),
        (2, "kept", None, "1"),
    ]
    assert rows_of(warehouse.read("offer_dict"), "prob") == [(1 / 3,)] * 3


def test_duplicate_nodes_are_counted_across_batches(warehouse, feed, numbered):
    first_batch = numbered(
        v1_line("a"), v1_line("b"), v1_line("b"), v1_line("c"), v1_line("c"), ""
    )
    second_batch = numbered(
        v1_line("a", 2), v1_line("b", "01"), v1_line("d"), v1_line("d", "bad")
    )
    feed(partial(monitors.start_node_audit, table="report"), first_batch, second_batch)
    assert rows_of(warehouse.read("report")) == [
        ("_:a", 2, 2),
        ("_:b", 3, 1),
        ("_:c", 2, 1),
    ]


def test_late_data_is_counted_by_event_date(warehouse, feed):
    first_batch = [
        (1, "a.gz", TUESDAY, v1_line()),
        (2, "a.gz", MONDAY, ""),
        (3, "a.gz", None, ""),
    ]
    second_batch = [(4, "a.gz", MONDAY, v1_line()), (5, "a.gz", None, v1_line())]
    feed(
        lambda sink, df: monitors.start_progress_monitor(sink, {"v1": df}, "progress"),
        first_batch,
        second_batch,
    )
    assert rows_of(warehouse.read("progress")) == [
        ("v1", None, 2, 1, 1),
        ("v1", date(2024, 3, 4), 2, 1, 1),
        ("v1", date(2024, 3, 5), 1, 1, 0),
    ]


def test_each_new_value_is_emitted_once(spark, warehouse, feed, numbered):
    existing_df = offers(spark, [(1, "Lamp", None), (1, "Lamp", None), (2, None, None)])
    first_batch = numbered(
        v1_line(name="Lamp", price="5"), v1_line(cluster=3, name="Unknown cluster")
    )
    second_batch = numbered(v1_line(name="", price="5"), v1_line(cluster=2, name="Pen"))
    feed(
        partial(monitors.start_announcements, offers=existing_df, table="news"),
        first_batch,
        second_batch,
    )
    assert rows_of(warehouse.read("news")) == [
        (1, "p_name", "", 1),
        (1, "p_price", "5", 0),
        (2, "p_name", "Pen", 0),
    ]
