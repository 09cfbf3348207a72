"""Exactly-once streaming into a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from offerloom.sources.lines import (
    TEXT_OPTIONS,
    located_lines,
    needs_line_numbers,
    number_lines,
    require_no_hidden_files,
)
from offerloom.sources.scratch import short_lived_scratch
from offerloom.sources.tables import SCHEMAS
from offerloom.sources.warehouse import Step, Warehouse


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of a standard table."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the plain or compressed JSON Lines files in a directory.

    ``crawled_at`` is the source file's modification time. :func:`start_stream` assigns line
    numbers in the order in which the files are processed.
    """
    require_no_hidden_files(spark, input_dir)
    text_df = _build_stream_reader(spark, files_per_batch).text(
        input_dir, **TEXT_OPTIONS
    )
    modified_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    return located_lines(text_df, modified_at.alias("crawled_at"))


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Step, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on every micro-batch, committing each as one warehouse step.

    The batch ID is committed with the batch's writes, so a batch that Spark replays after a
    restart is detected and skipped. The checkpoint is stored in the warehouse under ``name``;
    reusing that name resumes the stream. With an ``interval`` such as ``"1 minute"`` the stream
    keeps running; without one it stops after processing all available data.
    """
    last_batch_marker = f"{name}.last_batch"
    line_count_marker = f"{name}.lines_seen"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.mark(last_batch_marker, -1):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(warehouse.spark), warehouse.step() as step:
            if needs_line_numbers(batch_df):
                line_offset = warehouse.mark(line_count_marker, 0)
                batch_df = number_lines(batch_df, after=line_offset)
                step.marks[line_count_marker] = line_offset + batch_df.count()
            write_batch(step, batch_df)
            step.marks[last_batch_marker] = batch_id

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader
