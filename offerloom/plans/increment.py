"""Incremental loads: appends, resumable batched loads and upserts.

Each delivery is identified by a fingerprint. Its progress is committed together with
its rows, so any of these jobs can be safely rerun after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from offerloom.layouts import DEFAULT_LABELS, NATURAL_KEY
from offerloom.operators.integrity import find_orphans
from offerloom.operators.keys import (
    assign_keys,
    attach_keys,
    compute_batch_boundaries,
    renumber_keys_after,
    get_latest_per_key,
    split_known_and_new_keys,
    add_offer_keys,
)
from offerloom.operators.parsing import (
    bad_lines,
    explode_identifiers,
    good_lines,
    project_offers_v2,
)
from offerloom.operators.skew import union_all
from offerloom.plans.load import (
    CATALOG_TABLES,
    COMPLETE,
    LoadOptions,
    LoadReport,
    OfferTables,
    ParsedLines,
    compute_delivery_id,
    write_keyed_v1,
)
from offerloom.sources.lines import Delivery, read_delivery_lines
from offerloom.sources.scratch import short_lived_scratch, materialize
from offerloom.sources.warehouse import Append, Replace, Step, Upsert, Warehouse

log = logging.getLogger(__name__)

LINES_PER_BATCH = 10_000_000

_NO_ORPHANS_MARKER = "every identifier has an offer"


class LoadStoppedError(RuntimeError):
    """Raised when a batched load stops early. Committed batches are kept, so it can be resumed."""


def append_v1(
    warehouse: Warehouse,
    delivery: Delivery,
    base: str,
    *,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> LoadReport | None:
    """Append a v1 delivery to the loaded tables, or return None if it was already appended.

    Existing natural keys keep their offer key, and new ones get keys above the stored maximum.
    The same lines under different file names count as a different delivery.
    """
    spark = warehouse.spark
    tables = OfferTables.v1(base)
    with short_lived_scratch(spark), warehouse.step() as update:
        lines = read_delivery_lines(spark, delivery)
        history = warehouse.mark(tables.history, {})
        delivery_id = compute_delivery_id(spark, lines)
        if delivery_id in history:
            log.info("%s already has the delivery with %s", tables.offers, delivery_id)
            return None
        update.marks[tables.history] = {**history, delivery_id: COMPLETE}
        return write_append_v1(update, lines, tables, labels)


def write_append_v1(
    update: Step, lines: DataFrame, tables: OfferTables, labels: Sequence[str]
) -> LoadReport:
    """Perform the writes for :func:`append_v1`. A newly created offer table includes ``line_no``."""
    warehouse = update.warehouse
    if any(state != COMPLETE for state in warehouse.mark(tables.history, {}).values()):
        raise RuntimeError(
            f"a load of {tables.offers} is unfinished; resume or replace it first"
        )
    parsed = ParsedLines.v1(warehouse.spark, lines, labels)
    offers = good_lines(parsed.rows)
    max_key = _get_max_key(warehouse, tables)
    if tables.offers in warehouse:
        stored_keys = warehouse.read_matching(tables.side, offers, NATURAL_KEY)
        known_keys, new_keys = split_known_and_new_keys(offers, stored_keys)
        keep_line_no = "line_no" in warehouse.read(tables.offers).columns
    else:
        new_keys = assign_keys(offers)
        known_keys, keep_line_no = new_keys.limit(0), True
    written = update.write_all(
        {
            tables.side: Append(renumber_keys_after(new_keys, max_key)),
            tables.quarantine: Append(bad_lines(parsed.rows)),
        }
    )
    offer_keys = known_keys.unionByName(written[tables.side])
    update.write(
        tables.offers, Append(attach_keys(offers, offer_keys, labels, keep_line_no))
    )
    high_water_mark = {"highest_key": max_key + update.rows_written[tables.side]}
    update.marks |= {tables.side: high_water_mark, tables.offers: high_water_mark}
    return parsed.report(update, tables)


def load_v1_in_batches(
    warehouse: Warehouse,
    delivery: Delivery,
    base: str,
    *,
    batch_lines: int = LINES_PER_BATCH,
    labels: Sequence[str] = DEFAULT_LABELS,
    approve: Callable[[LoadReport], bool] | None = None,
) -> list[LoadReport]:
    """Load a large v1 delivery in separately committed batches, resuming from the last checkpoint.

    The final tables match those of a single full load. All lines are parsed and keyed once,
    before the first batch, so no batch reads the target tables. Returns a report per batch loaded.
    ``approve`` is called with each report before its batch is committed, e.g. to check the bad-line
    rate. If it returns False, that batch is discarded and :class:`LoadStoppedError` is raised.
    """
    tables = OfferTables.v1(base)
    line_no = col("line_no")
    delivery_id = compute_delivery_id(warehouse.spark, delivery, labels)
    checkpoint = warehouse.mark(tables.history, {}).get(delivery_id)
    if checkpoint == COMPLETE:
        return []
    if warehouse.mark(tables.pending_lines) != delivery_id:
        with short_lived_scratch(warehouse.spark), warehouse.step() as update:
            parsed = ParsedLines.v1(warehouse.spark, delivery, labels).rows
            keyed_lines = union_all(
                [add_offer_keys(good_lines(parsed)), bad_lines(parsed)]
            )
            update.write(tables.pending_lines, Replace(keyed_lines.orderBy(line_no)))
            update.marks[tables.pending_lines] = delivery_id
    pending = warehouse.read(tables.pending_lines)
    options = LoadOptions(labels=labels)

    def get_remaining_lines() -> DataFrame:
        return pending if checkpoint is None else pending.filter(line_no > checkpoint)

    reports = []
    for end in [
        *compute_batch_boundaries(get_remaining_lines(), batch_lines)[:-1],
        COMPLETE,
    ]:
        batch = (
            get_remaining_lines()
            if end == COMPLETE
            else get_remaining_lines().filter(line_no <= end)
        )
        with warehouse.step() as update:
            write_mode = Replace if checkpoint is None else Append
            write_keyed_v1(
                update, tables, good_lines(batch), bad_lines(batch), options, write_mode
            )
            batch_stats = batch.agg(count("*"), F.max(line_no)).first()
            report = ParsedLines(batch, *batch_stats).report(update, tables)
            if approve is not None and not approve(report):
                raise LoadStoppedError(f"{tables.offers}: batch not approved: {report}")
            update.marks[tables.history] = {delivery_id: end}
            if end == COMPLETE:
                update.write(tables.pending_lines, Replace(pending.limit(0)))
        reports.append(report)
        checkpoint = end
    return reports


def upsert_v2(
    warehouse: Warehouse, delivery: Delivery, tables: OfferTables = CATALOG_TABLES
) -> LoadReport:
    """Upsert a v2 delivery into the loaded tables.

    The last valid line for each id replaces that offer and all of its identifiers. Stored
    identifiers that are still orphaned afterwards are quarantined. A replayed delivery is always
    applied, because it may revert a later one, but its bad lines are quarantined only once.
    """
    spark = warehouse.spark
    with short_lived_scratch(spark), warehouse.step() as update:
        lines = read_delivery_lines(spark, delivery)
        history = warehouse.mark(tables.history, {})
        delivery_id = compute_delivery_id(spark, lines)
        parsed = ParsedLines.v2(lines)
        latest_offers = materialize(
            get_latest_per_key(good_lines(parsed.rows), ["id"], ["line_no"])
        )
        replaced = warehouse.read_matching(tables.offers, latest_offers, ["id"])
        replaced = replaced.select("id", lit("replaced").alias("outcome"))
        outcomes = (
            latest_offers.select("id")
            .join(replaced, "id", "left")
            .fillna({"outcome": "inserted"})
        )
        orphans = update.write(
            tables.side_quarantine,
            Append(_find_orphan_identifiers(warehouse, tables, latest_offers)),
        )
        delete_keys = orphans.select("prod_id").union(latest_offers.select("id"))
        rejected = bad_lines(parsed.rows).filter(lit(delivery_id not in history))
        update.write_all(
            {
                tables.offers: Upsert(project_offers_v2(latest_offers), ["id"]),
                tables.side: Upsert(
                    explode_identifiers(latest_offers), ["prod_id"], delete_keys
                ),
                tables.quarantine: Append(rejected),
                tables.outcomes: Replace(outcomes),
            }
        )
        update.marks[tables.history] = {**history, delivery_id: COMPLETE}
        update.marks |= dict.fromkeys([tables.offers, tables.side], _NO_ORPHANS_MARKER)
    return parsed.report(update, tables)


def _find_orphan_identifiers(
    warehouse: Warehouse, tables: OfferTables, latest_offers: DataFrame
) -> DataFrame:
    """Return stored identifiers with no matching offer. None exist if the last write was an upsert."""
    identifiers = warehouse.read(tables.side)
    if all(
        warehouse.mark(table) == _NO_ORPHANS_MARKER
        for table in (tables.offers, tables.side)
    ):
        return identifiers.limit(0)
    all_ids = (
        warehouse.read(tables.offers).select("id").union(latest_offers.select("id"))
    )
    return find_orphans(identifiers, "prod_id", all_ids, "id")


def _get_max_key(warehouse: Warehouse, tables: OfferTables) -> int:
    """Return the maximum stored key, scanning a table only if its last write was not an append."""

    def get_table_max_key(table: str) -> int | None:
        if high_water_mark := warehouse.mark(table):
            return high_water_mark["highest_key"]
        return (
            warehouse.read(table).agg(F.max("offer_key")).first()[0]
            if table in warehouse
            else 0
        )

    return max(
        get_table_max_key(tables.side) or 0, get_table_max_key(tables.offers) or 0, 0
    )
