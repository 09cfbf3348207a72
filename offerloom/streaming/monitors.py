"""Streaming queries that monitor incoming data.

None of them uses a watermark, because late records must always be counted. Unbounded state is
therefore persisted in warehouse tables; only the daily counts live in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from offerloom.layouts import NAME_AND_PRICE
from offerloom.operators.alternatives import VALUE_KEY, VARIABLE_KEY, distinct_values
from offerloom.operators.parsing import (
    PARSERS,
    good_lines,
    parse_names_and_prices,
    parse_v1,
)
from offerloom.operators.skew import lookup_join, filter_by_batch_keys, union_all
from offerloom.sources.scratch import materialize
from offerloom.sources.warehouse import Append, Replace, Step, Upsert, Warehouse
from offerloom.streaming.runner import start_stream


def start_progress_monitor(
    warehouse: Warehouse,
    lines_by_layout: Mapping[str, DataFrame],
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of total, valid and invalid line counts per layout and crawl day."""
    crawl_day = to_date("crawled_at").alias("crawl_day")
    parsed_df = union_all(
        PARSERS[layout](lines).select(lit(layout).alias("layout"), crawl_day, "fault")
        for layout, lines in lines_by_layout.items()
    )
    progress_df = parsed_df.groupBy("layout", "crawl_day").agg(
        count("*").alias("lines_read"),
        count_if(isnull("fault")).alias("good_lines"),
        count("fault").alias("bad_lines"),
    )

    def write_batch(step: Step, batch_df: DataFrame) -> None:
        step.write(table, Replace(batch_df))

    return start_stream(
        progress_df, warehouse, table, write_batch, interval, "complete"
    )


def start_node_audit(
    warehouse: Warehouse, lines: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a report of duplicate node IDs in valid v1 lines, with line and cluster counts."""
    occurrences_table = f"{table}_sightings"

    def write_batch(step: Step, batch_df: DataFrame) -> None:
        counts_df = (
            good_lines(parse_v1(batch_df)).groupBy("node_id", "cluster_id").count()
        )
        occurrence_dfs = [step.write(occurrences_table, Append(counts_df))]
        if occurrences_table in warehouse:
            occurrence_dfs.append(
                warehouse.read_matching(
                    occurrences_table, occurrence_dfs[0], ["node_id"]
                )
            )
        report_df = (
            union_all(occurrence_dfs)
            .groupBy("node_id")
            .agg(
                F.sum("count").alias("count_cluster"),
                count_distinct("cluster_id").alias("n_clusters"),
            )
        )
        step.write(
            table, Upsert(report_df.filter(col("count_cluster") > 1), ["node_id"])
        )

    return start_stream(lines, warehouse, table, write_batch, interval)


def start_announcements(
    warehouse: Warehouse,
    lines: DataFrame,
    offers: DataFrame,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated v1 names and prices that are new to their cluster in ``offers``.

    ``n_stored`` is the number of values the cluster already had for the attribute: 0 means a
    missing value is filled, and 1 means the new value conflicts with the only existing one.
    """

    def write_batch(step: Step, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            distinct_values(parse_names_and_prices(batch_df), NAME_AND_PRICE)
        )
        existing_df = (
            filter_by_batch_keys(offers, incoming_df, ["cluster_id"])
            .unpivot("cluster_id", list(NAME_AND_PRICE), "attr", "val")
            .distinct()
        )
        known_dfs = [existing_df]
        if table in warehouse:
            known_dfs.append(
                warehouse.read_matching(table, incoming_df, ["cluster_id"])
            )
        new_df = incoming_df.join(union_all(known_dfs), list(VALUE_KEY), "left_anti")
        counts_df = existing_df.groupBy(*VARIABLE_KEY).agg(
            count("val").alias("n_stored")
        )
        output_df = lookup_join(new_df, counts_df, VARIABLE_KEY).select(
            "cluster_id", "attr", "val", "n_stored"
        )
        step.write(table, Append(output_df))

    return start_stream(lines, warehouse, table, write_batch, interval)
