"""Materialize intermediate results in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage and protects it against executor loss. Parquet is
preferred to ``DataFrame.checkpoint`` because it supports column pruning and gives the planner
accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from offerloom.session import is_local, settings
from offerloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, Spark keeps a query's shuffle files until its plan is garbage collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small row groups allow parallel reads of one task's output, such as a decompressed gzip file.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder of the current scope or application."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit to bound disk usage in long-running streams."""
    with Folder(spark, _get_application_folder(spark)).temporary_subfolder(
        "block"
    ) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back to avoid recomputation."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "stage"))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def staged_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete intermediate files."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "result")
        with short_lived_scratch(spark), settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read_back(operator(df, *args, **kwargs), path)

    return wrapper


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            shared_folder = Folder(spark, get_shared_folder(spark))
            _application_folders[app_id] = shared_folder.application_subfolder(
                "offerloom"
            )
        return _application_folders[app_id]
