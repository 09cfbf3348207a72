"""Test helpers for building small inputs and comparing results."""

import gzip
import json
import math
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrameWriter

from offerloom.sources.tables import LINES_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Disable partition coalescing and automatic broadcast joins so small inputs run like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def build_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, ARROW_TYPES[t]) for n, t in fields])
    )


def table(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a DDL string or the name of a standard table."""
    return spark.createDataFrame(build_arrow_table(SCHEMAS.get(schema, schema), rows))


def offers(spark, rows):
    """Create v1 offers with unique keys from ``(cluster_id, p_name, p_price)`` tuples."""
    keyed_rows = [(key, *row) for key, row in enumerate(rows, 1)]
    return table(
        spark,
        "offer_key bigint, cluster_id bigint, p_name string, p_price string",
        keyed_rows,
    )


def lines(spark, texts, first=1, step=1):
    rows = [
        (first + index * step, "a.gz", None, text) for index, text in enumerate(texts)
    ]
    return table(spark, LINES_SCHEMA, rows)


def v1_line(node="n1", cluster=1, without=None, fields=(), **properties):
    record = {
        "url": "https://shop.example/",
        "nodeID": f"_:{node}",
        "cluster_id": cluster,
        "identifiers": [],
        "schema.org_properties": [
            {f"/{label}": f"[{text}]"} for label, text in properties.items()
        ],
        **dict(fields),
    }
    record.pop(without, None)
    return json.dumps(record)


def v2_line(offer_id=1, codes=(), without=None, **fields):
    text_fields = (
        "category",
        "title",
        "description",
        "brand",
        "price",
        "specTableContent",
    )
    record = {
        "id": offer_id,
        "cluster_id": 10,
        **dict.fromkeys((*text_fields, "keyValuePairs")),
        "identifiers": [{"/sku": f"[{code}]"} for code in codes],
        **fields,
    }
    record.pop(without, None)
    return json.dumps(record)


def write_gzip(path, texts):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{text}\n" for text in texts).encode()))
    return str(path)


def sort_rows(rows):
    def sort_key(value):
        if value is None:
            return (False, 0)
        return (True, round(value, 6) if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def rows_of(frame, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding error."""

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query on the standard tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(frame, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert frame.columns == columns, f"{frame.columns} are not {columns}"
    assert_same_rows(frame.collect(), expected)


@contextmanager
def recorded_plans():
    """Yield a list that captures the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(warehouse, after_commits):
    """Allow ``after_commits`` commits, then crash the next step between its writes and its commit."""
    original_step = warehouse.step
    remaining_commits = iter(range(after_commits))

    @contextmanager
    def failing_step():
        with original_step() as update:
            yield update
            if next(remaining_commits, None) is None:
                raise Stop

    with patch.object(warehouse, "step", failing_step):
        yield


@contextmanager
def stopping_after_commit(warehouse):
    """Simulate a crash after the next step commits but before it returns to the caller."""
    original_step = warehouse.step

    @contextmanager
    def failing_step():
        with original_step() as update:
            yield update
        raise Stop

    with patch.object(warehouse, "step", failing_step):
        yield
