"""Read deliveries of JSON Lines files into DataFrames with line numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from offerloom.operators.integrity import IntegrityError
from offerloom.operators.numbering import ROW_ID, ROW_OFFSET, compute_run_offsets
from offerloom.operators.skew import lookup_join
from offerloom.sources.files import Folder
from offerloom.sources.scratch import materialize

# A path to JSON Lines files, or a DataFrame with ``line_no``, ``file_name`` and ``json_line``.
Delivery = str | DataFrame

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# A compressed file is read by a single task. Up to this size, the same task can also parse it.
SMALL_FILE_BYTES = 128 * 1024 * 1024

# Marker files and temporary or metadata folders that Spark and Hadoop write with their output.
_MARKER_PATH_PATTERN = re.compile(
    r"(^|/)_(SUCCESS$|temporary(/|$)|spark_metadata(/|$))"
)

# Identifies an input split: the part of a file that a single task reads sequentially.
_SPLIT_KEY = ["file_name", "split_start"]


def read_delivery_lines(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Return the numbered lines of a delivery given as a path or a DataFrame."""
    return read_lines(spark, delivery) if isinstance(delivery, str) else delivery


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each input file's path, length and modification time without reading its contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime")


def has_only_small_files(spark: SparkSession, path: str) -> bool:
    """Return whether all input files are small enough to parse without repartitioning."""
    return list_files(spark, path).filter(col("length") > SMALL_FILE_BYTES).isEmpty()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line_no, file_name, json_line)`` for every line of a file, folder or glob.

    Files may be plain or compressed and are ordered by path. ``line_no`` counts from 1 across
    all files, including blank lines, and ``file_name`` is the file's full path.
    """
    return number_lines(read_lines_with_position(spark, path))


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob with input split metadata (see :func:`located_lines`)."""
    require_no_hidden_files(spark, path)
    return located_lines(spark.read.text(path, **TEXT_OPTIONS))


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise :class:`IntegrityError` for non-marker names starting with '_', which Spark skips."""
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden_paths = (
        Folder(spark, parent or ".").find(f"_{name}") if name.startswith("*") else []
    )
    folder, glob_prefix = Folder(spark, path), ""
    while folder.has_any(f"{glob_prefix}*"):
        hidden_paths += folder.find(f"{glob_prefix}_*")
        glob_prefix += "*/"
    if hidden_paths := [
        name for name in hidden_paths if not _MARKER_PATH_PATTERN.search(name)
    ]:
        raise IntegrityError(
            f"{path} has files that cannot be read under their names: {hidden_paths}"
        )


def located_lines(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the lines of a batch or streaming text source with their file path and split offset."""
    return df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("json_line"),
        *extra_columns,
    )


def needs_line_numbers(df: DataFrame) -> bool:
    """Return whether the DataFrame still has the split columns added by :func:`located_lines`."""
    return set(_SPLIT_KEY) <= set(df.columns)


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Add a ``line_no`` starting at ``after + 1`` to the output of :func:`located_lines`.

    The input must not have been shuffled. Gzip files are not splittable, so a single task only
    decompresses each file into a staging table, which the cluster can then parse in parallel.
    """
    staged_lines = materialize(lines.withColumn(ROW_ID, monotonically_increasing_id()))
    offsets = materialize(compute_run_offsets(staged_lines, _SPLIT_KEY))
    line_no = (col(ROW_ID) + col(ROW_OFFSET) + after).alias("line_no")
    return lookup_join(staged_lines, offsets, _SPLIT_KEY).select(
        line_no, *lines.drop("split_start").columns
    )
