import json
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from offerloom.cli import main
from offerloom.plans.dictionaries import add_texts
from offerloom.plans.load import load_v1
from offerloom.sources.database import Database
from offerloom.sources.tables import SCHEMAS
from tests.support import (
    build_arrow_table,
    lines,
    rows_of,
    v1_line,
    v2_line,
    write_gzip,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def v1_file(tmp_path):
    return write_gzip(
        tmp_path / "v1.json.gz", [v1_line(name="Lamp"), v1_line(name="Light"), ""]
    )


def test_loads_merges_and_queries_v1_files(spark, run, warehouse, v1_file, tmp_path):
    assert "blank" in run("validate", "v1", v1_file, status=1)
    run("load-v1", v1_file, warehouse.root, "--on-bad-line", "fail", status=1)
    assert warehouse.table_names() == []
    assert json.loads(run("load-v1", v1_file, warehouse.root))["offers_loaded"] == 2
    assert "_:n1" in run("audit", warehouse.root)
    merge_args = (
        "merge",
        warehouse.root,
        *"crawl_offer --name m --attribute p_name nm".split(),
    )
    run(*merge_args)

    append_file = write_gzip(tmp_path / "more.json.gz", [v1_line(name="Bulb")])
    assert "0 rows" in run("validate", "v1", append_file)
    run("append-v1", append_file, warehouse.root)
    run(*merge_args, "--add")
    statement = "SELECT p_name, sentence FROM m_merged"
    run("sql", warehouse.root, statement, "--output", tmp_path / "out")
    merged = rows_of(spark.read.parquet(str(tmp_path / "out")))
    assert merged == [("Bulb", "nm1=3"), ("Lamp", "nm1=1"), ("Light", "nm1=2")]


def test_merge_supports_custom_properties_and_external_tables(
    spark, run, warehouse, tmp_path
):
    path = write_gzip(
        tmp_path / "v1.gz", [v1_line(color=f"shade {n}") for n in range(25)]
    )
    attribute_args = "--attribute p_color pc".split()
    run("integrate", path, warehouse.root, "--labels", "color", *attribute_args)
    warehouse.read("crawl_offer").createOrReplaceTempView("listed_offers")
    for source in (f"{warehouse.root}/crawl_offer", "listed_offers"):
        assert "25 rows; use --output" in run(
            "merge", tmp_path / "other", source, *attribute_args
        )


def test_prints_stored_dictionary(spark, run, warehouse):
    texts = build_arrow_table(
        SCHEMAS["dictionary_texts"], [(1, "d", "p_name", "pn1=1:0.50")]
    )
    add_texts(warehouse, spark.createDataFrame(texts))
    assert "pn1=1:0.50" in run("print-dictionary", warehouse.root, "d")


def test_resumable_commands_skip_completed_work(run, warehouse, v1_file):
    assert (
        len(run("resume-v1", v1_file, warehouse.root, "--batch-lines", 2).splitlines())
        == 2
    )
    assert run("resume-v1", v1_file, warehouse.root) == ""
    assert json.loads(run("integrate", v1_file, warehouse.root))["stages"] == [
        "merge",
        "audit",
    ]
    assert json.loads(run("integrate", v1_file, warehouse.root))["stages"] == []


def test_loads_upserts_and_exports_v2_files_to_database(
    spark, run, warehouse, tmp_path
):
    database = Database.embedded(spark, uuid4().hex)
    config = tmp_path / "database.ini"
    config.write_text(
        f"[database]\nurl={database.url}\nconnections=2\n[tables]\ncatalog=goods\n"
    )
    initial_file = write_gzip(tmp_path / "a.gz", [v2_line(1), v2_line(2)])
    run("load-v2", initial_file, warehouse.root, "--cap", 1)
    run("upsert-v2", write_gzip(tmp_path / "b.gz", [v2_line(3)]), warehouse.root)
    run("export", "v2", warehouse.root, "--config", config)
    assert rows_of(database.read(spark, "goods", "id"), "id") == [(1,), (3,)]


@pytest.mark.parametrize(
    "command, line, table, n_rows",
    [
        ("stream-v1", v1_line(), "crawl_offer", 3),
        ("stream-v2", v2_line(), "catalog_offers", 1),
        ("watch-progress v2", v2_line(), "v2_progress", 1),
        ("watch-nodes", v1_line(), "crawl_arriving_nodes", 1),
        ("watch-values", v1_line(name="Lamp"), "crawl_new_values", 1),
    ],
)
def test_streaming_commands_process_delivery_files(
    spark, run, warehouse, tmp_path, command, line, table, n_rows
):
    load_v1(warehouse, lines(spark, [v1_line()]), "crawl")
    write_gzip(tmp_path / "inbox" / "1.json.gz", [line, line])
    run(*command.split(), tmp_path / "inbox", warehouse.root)
    assert warehouse.read(table).count() == n_rows


@pytest.mark.parametrize(
    "command, schema, row, table",
    [
        ("stream-merge", "offers", (1, 1, None, "Lamp"), "offer_merged"),
        ("add-texts", "dictionary_texts", (1, "d", "p_name", "pn1=1:1"), "definitions"),
    ],
)
def test_commands_ingest_parquet_files(
    run, warehouse, tmp_path, command, schema, row, table
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table(SCHEMAS[schema], [row]), tmp_path / "inbox" / "1.parquet"
    )
    run(command, tmp_path / "inbox", warehouse.root)
    assert warehouse.read(table).count() == 1


def test_runs_builtin_query_by_name(run, sample_dir):
    assert "cumulative_offer_share" in run(
        "query", "cluster_size_distribution", sample_dir
    )
