"""Streaming queries that incrementally update the loaded and merged tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from offerloom.layouts import CATALOG_COLUMNS, DEFAULT_LABELS
from offerloom.operators.keys import get_latest_per_key
from offerloom.operators.parsing import (
    bad_lines,
    explode_identifiers,
    good_lines,
    parse_v2,
)
from offerloom.operators.skew import union_all
from offerloom.plans.increment import write_append_v1
from offerloom.plans.load import CATALOG_TABLES, OfferTables
from offerloom.plans.merge import MergeSpec, write_refresh
from offerloom.sources.scratch import materialize
from offerloom.sources.warehouse import Append, Step, Upsert, Warehouse
from offerloom.streaming.runner import start_stream

# Ordering columns for records with the same ID; higher values are newer.
VERSION_COLUMNS = ("crawled_at", "line_no")


def start_v1_load(
    warehouse: Warehouse,
    lines: DataFrame,
    base: str,
    labels: Sequence[str] = DEFAULT_LABELS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load v1 lines as they arrive; each ``(url, node_id)`` pair keeps its key across batches."""
    tables = OfferTables.v1(base)
    write_batch = partial(write_append_v1, tables=tables, labels=labels)
    return start_stream(lines, warehouse, tables.offers, write_batch, interval)


def start_catalog_upsert(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: OfferTables = CATALOG_TABLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert v2 lines as they arrive; late data never overwrites a more recently crawled record.

    A versions table stores the ``crawled_at`` and ``line_no`` of each streamed offer. It is used
    instead of a watermark, so no record is dropped just for arriving late. Batch-loaded offers
    have no version and are overwritten by any streamed record with the same ID.
    """

    def write_batch(step: Step, batch_df: DataFrame) -> None:
        parsed_df = materialize(parse_v2(batch_df))
        candidate_dfs = [good_lines(parsed_df).withColumn("_delivered", lit(True))]
        if tables.versions in warehouse:
            candidate_dfs.append(
                warehouse.read_matching(tables.versions, parsed_df, ["id"])
            )
        latest_df = materialize(
            get_latest_per_key(
                union_all(candidate_dfs), ["id"], VERSION_COLUMNS
            ).filter("_delivered")
        )
        updated_ids_df = latest_df.select(col("id").alias("prod_id"))
        step.write_all(
            {
                tables.offers: Upsert(latest_df.select(*CATALOG_COLUMNS), ["id"]),
                tables.versions: Upsert(
                    latest_df.select("id", *VERSION_COLUMNS), ["id"]
                ),
                tables.side: Upsert(
                    explode_identifiers(latest_df), ["prod_id"], updated_ids_df
                ),
                tables.quarantine: Append(bad_lines(parsed_df)),
            }
        )

    return start_stream(lines, warehouse, tables.offers, write_batch, interval)


def start_merge(
    warehouse: Warehouse,
    offers: DataFrame,
    spec: MergeSpec = MergeSpec(),
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the merged table and its dictionary with each micro-batch of offers."""
    return start_stream(
        offers, warehouse, spec.merged, partial(write_refresh, spec=spec), interval
    )
