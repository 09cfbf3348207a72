"""Parquet tables under one root directory, with a metadata file that tracks job progress.

Any Spark session can read a table with ``spark.read.parquet(f"{root}/{name}")``. Append-only
tables are partitioned by batch, and upserted tables by a hash bucket of their key.

Each job step writes to a staging directory and commits by renaming once all output is complete,
so a failed step leaves the tables unchanged. Replaced data is kept under ``_replaced`` for a
retention job to expire. Only one application may use a warehouse at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from offerloom.operators.skew import get_batch_keys, lookup_join
from offerloom.session import run_concurrently, get_shuffle_partitions
from offerloom.sources.files import Folder
from offerloom.sources.scratch import new_scratch_path

BATCH, BUCKET = "load_batch", "key_bucket"

_PROGRESS_FILE = "_progress.json"
_progress_lock = threading.RLock()


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows, regardless of its existing schema."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append these rows to the table as a new partition."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert these rows, replacing all existing rows with the same ``key``.

    To delete keys that have no new rows, pass every replaced or deleted key in ``keys``. Only the
    affected buckets are rewritten. The first upsert creates one bucket per shuffle partition.

    ``row_keys`` avoids a scan when :func:`get_batch_keys` has already been computed for the rows.
    It may include extra keys only if they are absent from the table.
    """

    rows: DataFrame
    key: Sequence[str]
    keys: DataFrame | None = None
    row_keys: DataFrame | None = None


Change = Replace | Append | Upsert


class Warehouse:
    """Manages the tables under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self.table_names()

    def table_names(self) -> list[str]:
        with _progress_lock:
            self._marks()
            return self.folder.find("[A-Za-z]*")

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker. Writing to a table clears the marker of the same name."""
        return self._marks().get(name, default)

    def version(self, name: str) -> str | None:
        """Return the table's version ID, which changes with every write."""
        return self.mark(f"{name}.version")

    def read(self, name: str) -> DataFrame:
        """Read a table without its partition column; the result is valid until the next write."""
        return self._partitioned(name).drop(BATCH, BUCKET)

    def read_matching(
        self, name: str, batch_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Read the rows whose key occurs in ``batch_df``, pruning buckets that cannot match."""
        keys = get_batch_keys(batch_df, key)
        df = self._partitioned(name)
        bucket_spec = self.mark(f"{name}.buckets")
        if bucket_spec and bucket_spec["key"] == list(key):
            df = df.filter(col(BUCKET).isin(_collect_bucket_ids(keys, **bucket_spec)))
        return lookup_join(df.drop(BATCH, BUCKET), keys, key, "left_semi")

    @contextmanager
    def step(self) -> Iterator[Step]:
        """Stage writes and progress markers, and commit them only if the block succeeds."""
        step = Step(self)
        yield step
        with _progress_lock:
            markers = self._marks() | dict.fromkeys(step.rows_written) | step.marks
            markers = {
                name: value for name, value in markers.items() if value is not None
            }
            self._save(markers, step.renames)
            self._marks()

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the named tables, all in one step."""
        with self.step() as step:
            step.write_all({name: Replace(df) for name, df in tables.items()})

    def publish_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(f"`{name}`")

    def _partitioned(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def _marks(self) -> dict[str, Any]:
        """Complete any pending renames from the last commit and return all progress markers."""
        with _progress_lock:
            if not self.folder.has(_PROGRESS_FILE):
                return {}
            progress = json.loads(self.folder.read_text(_PROGRESS_FILE))
            for staging_path, target_path, backup_path in progress["renames"]:
                if self.folder.has(staging_path):
                    if self.folder.has(target_path):
                        self.folder.rename(target_path, backup_path)
                    self.folder.rename(staging_path, target_path)
            if progress["renames"]:
                self._save(progress["marks"], [])
            return progress["marks"]

    def _save(
        self, markers: Mapping[str, Any], renames: Sequence[Sequence[str]]
    ) -> None:
        self.folder.write_text(
            _PROGRESS_FILE, json.dumps({"marks": markers, "renames": renames})
        )


class Step:
    """Staged writes awaiting commit. ``rows_written`` holds the row count for each table.

    ``keys_replaced`` holds the :func:`get_batch_keys` result of each upsert into an existing table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.marks: dict[str, Any] = {}
        self.rows_written: dict[str, int] = {}
        self.keys_replaced: dict[str, DataFrame] = {}
        self.renames: list[tuple[str, str, str]] = []
        self._id = uuid4().hex

    def write(self, name: str, change: Change) -> DataFrame:
        """Stage a table change immediately and return the staged rows for use within this step."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"a table name is a letter and then letters, digits or '_': {name!r}"
            )
        if name in self.rows_written:
            raise ValueError(f"table {name} is already changed by this step")
        self.marks[f"{name}.version"] = self._id
        write = {Replace: self._replace, Append: self._append, Upsert: self._upsert}[
            type(change)
        ]
        return write(name, change)

    def write_all(self, changes: Mapping[str, Change]) -> dict[str, DataFrame]:
        """Stage independent changes concurrently with :meth:`write`."""
        spark = self.warehouse.spark
        staged_dfs = run_concurrently(
            spark, lambda name: self.write(name, changes[name]), changes
        )
        return dict(zip(changes, staged_dfs))

    def _replace(self, name: str, change: Replace) -> DataFrame:
        self.marks |= {f"{name}.batches": None, f"{name}.buckets": None}
        self._put_in_place(name)
        return self._write_aside(name, name, change.rows)

    def _append(self, name: str, change: Append) -> DataFrame:
        if bucket_spec := self.warehouse.mark(f"{name}.buckets"):
            return self._upsert(
                name, Upsert(change.rows, bucket_spec["key"], change.rows.limit(0))
            )
        self._stored(name, change.rows)
        last_batch = self.warehouse.mark(f"{name}.batches", 0)
        self.marks[f"{name}.batches"] = last_batch + 1
        partition = f"{name}/{BATCH}={last_batch + 1}"
        if last_batch:
            self._put_in_place(partition)
        else:
            # Any existing data from a full load becomes batch 0.
            self.renames.append(
                (self._aside(name), name, self._aside(f"{name}/{BATCH}=0"))
            )
        return self._write_aside(name, partition, change.rows)

    def _upsert(self, name: str, change: Upsert) -> DataFrame:
        folder = self.warehouse.folder
        key = list(change.key)
        existing_spec = self.warehouse.mark(f"{name}.buckets")
        bucket_spec = existing_spec or {
            "key": key,
            "count": get_shuffle_partitions(self.warehouse.spark),
        }
        if bucket_spec["key"] != key:
            raise ValueError(
                f"table {name} is upserted by {bucket_spec['key']}, not {key}"
            )
        self.marks |= {f"{name}.batches": None, f"{name}.buckets": bucket_spec}

        existing_df = self._stored(name, change.rows)
        bucket_col = _bucket_id(**bucket_spec)
        # Spark lists the staged files now, so staged_df excludes the unchanged rows appended below.
        staged_df = self._write_buckets(name, change.rows, bucket_col)
        affected_buckets = self._written_buckets(name) if existing_spec else {0}
        if existing_df is not None:
            keys = self.keys_replaced[name] = _get_replaced_keys(change, staged_df)
            if existing_spec:
                if change.keys is not None:
                    affected_buckets.update(_collect_bucket_ids(keys, **bucket_spec))
                existing_df = existing_df.filter(col(BUCKET).isin(affected_buckets))
            unchanged_df = lookup_join(existing_df.drop(BATCH), keys, key, "left_anti")
            writer = unchanged_df.withColumn(BUCKET, bucket_col).write.mode("append")
            writer.partitionBy(BUCKET).parquet(f"{folder.path}/{self._aside(name)}")

        partitions = [
            f"{name}/{BUCKET}={bucket_id}" for bucket_id in sorted(affected_buckets)
        ]
        if partitions and not self._written_buckets(name):
            # An empty table still needs one file to preserve its schema.
            staged_df.limit(0).write.parquet(
                f"{folder.path}/{self._aside(partitions[0])}"
            )
        for target_path in partitions if existing_spec else [name]:
            folder.make(self._aside(target_path))
            self._put_in_place(target_path)
        return staged_df

    def _stored(self, name: str, df: DataFrame) -> DataFrame | None:
        """Return the existing table, if any; raise if its schema differs from that of ``df``."""
        if name not in self.warehouse:
            return None
        existing_df = self.warehouse._partitioned(name)
        expected_schema = existing_df.drop(BATCH, BUCKET).schema.simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"table {name} holds {expected_schema}, not {df.schema.simpleString()}"
            )
        return existing_df

    def _write_aside(self, name: str, target_path: str, df: DataFrame) -> DataFrame:
        path = f"{self.warehouse.root}/{self._aside(target_path)}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        self.rows_written[name] = observation.get["rows"]
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def _write_buckets(self, name: str, df: DataFrame, bucket_col: Column) -> DataFrame:
        path = f"{self.warehouse.root}/{self._aside(name)}"
        observation = Observation()
        df = df.withColumn(BUCKET, bucket_col).hint("rebalance", BUCKET)
        df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
            BUCKET
        ).parquet(path)
        self.rows_written[name] = observation.get["rows"]
        return self.warehouse.spark.read.schema(df.schema).parquet(path).drop(BUCKET)

    def _written_buckets(self, name: str) -> set[int]:
        partitions = self.warehouse.folder.find(self._aside(f"{name}/{BUCKET}=*"))
        return {int(partition.rpartition("=")[2]) for partition in partitions}

    def _put_in_place(self, target_path: str) -> None:
        self.renames.append(
            (
                self._aside(target_path),
                target_path,
                f"_replaced/{self._id}/{target_path}",
            )
        )

    def _aside(self, target_path: str) -> str:
        return f"_incoming/{self._id}/{target_path}"


def _get_replaced_keys(change: Upsert, staged_df: DataFrame) -> DataFrame:
    if change.keys is not None:
        return get_batch_keys(change.keys, change.key)
    return (
        get_batch_keys(staged_df, change.key)
        if change.row_keys is None
        else change.row_keys
    )


def _bucket_id(key: Sequence[str], count: int) -> Column:
    return pmod(xxhash64(*key), lit(count)).cast("int")


def _collect_bucket_ids(keys: DataFrame, key: Sequence[str], count: int) -> list[int]:
    return [
        bucket_id
        for (bucket_id,) in keys.select(_bucket_id(key, count)).distinct().collect()
    ]
