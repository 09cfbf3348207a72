"""End-to-end pipeline from raw v1 files to the probabilistic merged table and the node report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from offerloom.layouts import DEFAULT_LABELS, property_columns
from offerloom.operators.audits import audit_nodes
from offerloom.plans.load import (
    COMPLETE,
    LoadOptions,
    OfferTables,
    compute_delivery_id,
    write_load_v1,
)
from offerloom.plans.merge import MergeSpec, write_merge
from offerloom.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)


def node_report_table_name(base: str) -> str:
    """Return the name of the table that reports duplicate node ids."""
    return f"{base}_repeated_nodes"


def integrate(
    warehouse: Warehouse,
    path: str,
    base: str,
    spec: MergeSpec = MergeSpec(),
    labels: Sequence[str] = DEFAULT_LABELS,
) -> list[str]:
    """Load, merge and audit the v1 files at ``path``, and return the stages that were run.

    The offer table gets a column for each of the ``labels``, and only those can be merged.
    Each stage commits its tables together with a record of its inputs. Later runs skip stages
    whose inputs are unchanged, so an interrupted job resumes at its first incomplete stage.
    """
    if unknown_attrs := [
        attr for attr in spec.prefixes if attr not in property_columns(labels)
    ]:
        raise ValueError(
            f"{unknown_attrs} cannot be merged: the columns are {property_columns(labels)}"
        )
    tables, stages_run = OfferTables.v1(base), []

    delivery_id = compute_delivery_id(warehouse.spark, path, labels)
    if warehouse.mark(tables.history, {}).get(delivery_id) != COMPLETE:
        with warehouse.step() as update:
            write_load_v1(update, path, base, LoadOptions(labels=labels))
            update.marks[tables.history] = {delivery_id: COMPLETE}
        stages_run.append("load")

    offers = warehouse.read(tables.offers)
    offer_keys = warehouse.read(tables.side)
    source_version = warehouse.version(tables.offers)

    if warehouse.mark(spec.merged) != {"spec": asdict(spec), "source": source_version}:
        with warehouse.step() as update:
            write_merge(update, offers, spec)
            update.marks[spec.merged]["source"] = source_version
        stages_run.append("merge")

    report_table = node_report_table_name(base)
    if warehouse.mark(report_table) != {"source": source_version}:
        with warehouse.step() as update:
            update.write(report_table, Replace(audit_nodes(offers, offer_keys)))
            update.marks[report_table] = {"source": source_version}
        stages_run.append("audit")

    log.info("%s: ran the stages %s", base, stages_run)
    return stages_run
