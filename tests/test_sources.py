import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from offerloom.operators.integrity import IntegrityError
from offerloom.session import settings
from offerloom.sources.database import Database
from offerloom.sources.lines import read_lines
from offerloom.sources.scratch import (
    new_scratch_path,
    get_shared_folder,
    short_lived_scratch,
    materialize,
    staged_result,
)
from tests.support import rows_of, write_gzip


def test_lines_are_numbered_across_files_in_name_order(spark, tmp_path):
    write_gzip(tmp_path / "b.json.gz", ["b" * 5000, "", "b3\rstill b3"])
    write_gzip(tmp_path / "a.json.gz", ["a1", ""])
    write_gzip(tmp_path / "empty.json.gz", [])
    write_gzip(tmp_path / "later" / "c.json.gz", ["\N{ELECTRIC LIGHT BULB}"])
    rows = rows_of(read_lines(spark, str(tmp_path)))
    assert [
        (line_no, os.path.basename(path)[0], text) for line_no, path, text in rows
    ] == [
        (1, "a", "a1"),
        (2, "a", ""),
        (3, "b", "b" * 5000),
        (4, "b", ""),
        (5, "b", "b3\rstill b3"),
        (6, "c", "\N{ELECTRIC LIGHT BULB}"),
    ]


def test_uncompressed_file_preserves_line_order_across_splits(spark, tmp_path):
    texts = [f"line {line_no}" for line_no in range(1, 501)]
    (tmp_path / "plain.json").write_text("\n".join(texts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert rows_of(lines_df, "line_no", "json_line") == list(enumerate(texts, 1))


@pytest.mark.parametrize(
    "hidden, pattern", [("_b.gz", ""), ("x/_y/b.gz", ""), ("_b.gz", "/*.gz")]
)
def test_read_lines_raises_on_hidden_files_spark_would_skip(
    spark, tmp_path, hidden, pattern
):
    write_gzip(tmp_path / "a.gz", ["a"])
    (tmp_path / "_SUCCESS").touch()
    assert read_lines(spark, f"{tmp_path}{pattern}").count() == 1
    write_gzip(tmp_path / hidden, ["b"])
    with pytest.raises(IntegrityError, match="_[by]"):
        read_lines(spark, f"{tmp_path}{pattern}")


def test_staged_tables_are_written_to_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_folder(spark))
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def exists(df):
    return all(os.path.exists(urlparse(uri).path) for uri in df.inputFiles())


def test_staged_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @staged_result
    def operator(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].filter("id > 0")

    assert rows_of(operator(spark.range(3))) == [(1,), (2,)] and not exists(
        intermediate_dfs[0]
    )


def test_scratch_context_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        inner_df = materialize(spark.range(3))
        assert exists(inner_df)
    assert (
        exists(outer_df)
        and exists(materialize(spark.range(3)))
        and not exists(inner_df)
    )


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_required_on_spark_cluster():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/c"})
        )
        == "hdfs:/c"
    )
    assert os.path.isdir(get_shared_folder(make_fake_session("local[2]", {})))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_embedded_database_is_rejected_on_spark_cluster():
    with pytest.raises(RuntimeError, match="embedded"):
        Database.configured(make_fake_session("yarn", {}))


def test_database_config_is_loaded_from_ini_file(tmp_path):
    # The host and credentials are dummy values.
    path = tmp_path / "database.ini"
    path.write_text(
        "[postgresql]\nhost=db.example\ndatabase=shop\nuser=u\npassword=100%\n"
        "[tables]\ncatalog=public.products\n"
    )
    database = Database.from_file(str(path))
    assert database.url == "jdbc:postgresql://db.example:5432/shop"
    assert database.properties == {"user": "u", "password": "100%"}
    assert database.tables["catalog"] == "public.products"
    assert database.tables["identifiers"] == "catalog_identifiers"
    assert "100%" not in repr(database)


@pytest.mark.parametrize(
    "text", ["[other]\n", "[database]\nurl=x\n[tables]\ncatalog=a;b\n"]
)
def test_invalid_database_config_is_rejected(tmp_path, text):
    (tmp_path / "database.ini").write_text(text)
    with pytest.raises(ValueError):
        Database.from_file(str(tmp_path / "database.ini"))
