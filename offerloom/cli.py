"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from offerloom import queries
from offerloom.layouts import DEFAULT_LABELS, LAYOUTS
from offerloom.operators.alternatives import DEFAULT_PREFIXES
from offerloom.operators.audits import audit_nodes
from offerloom.operators.integrity import IntegrityError
from offerloom.operators.parsing import validate_json
from offerloom.plans import export, increment, integrate, load, merge
from offerloom.plans.dictionaries import add_texts, format_stored_dictionaries
from offerloom.plans.load import (
    CATALOG_TABLES,
    LoadOptions,
    LoadReport,
    OfferTables,
    OnBadLine,
)
from offerloom.plans.merge import MergeSpec
from offerloom.session import build_session
from offerloom.sources.database import Database
from offerloom.sources.lines import read_lines
from offerloom.sources.warehouse import Warehouse
from offerloom.streaming import monitors, updates
from offerloom.streaming.runner import read_line_stream, read_stream

log = logging.getLogger("offerloom")

MAX_DISPLAY_ROWS = 20

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on an integrity error, in which case no table is modified."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except IntegrityError as error:
        log.error("%s", error)
        return 1
    return 0


def available_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`offerloom.queries`, by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the input lines that a load would reject, and fail if there are any."""
    if n_invalid := _write_or_show(
        validate_json(read_lines(spark, args.input), args.layout), args
    ):
        raise IntegrityError(f"{args.input} has {n_invalid} bad lines")


def _load_v1(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load v1 input, overwriting the key and offer tables."""
    options = LoadOptions(args.cap, OnBadLine(args.on_bad_line), args.labels)
    _print_report(
        load.load_v1(Warehouse(spark, args.warehouse), args.input, args.base, options)
    )


def _resume_v1(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load v1 input in batches, resuming after the last committed batch."""
    warehouse = Warehouse(spark, args.warehouse)
    for report in increment.load_v1_in_batches(
        warehouse,
        args.input,
        args.base,
        batch_lines=args.batch_lines,
        labels=args.labels,
    ):
        _print_report(report)


def _append_v1(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append v1 input to existing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_report(
        increment.append_v1(warehouse, args.input, args.base, labels=args.labels)
    )


def _load_v2(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load v2 input, overwriting the offer and identifier tables."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = OfferTables(*args.tables)
    options = LoadOptions(args.cap, OnBadLine(args.on_bad_line))
    _print_report(load.load_v2(warehouse, args.input, tables, options))


def _upsert_v2(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert v2 input into existing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_report(increment.upsert_v2(warehouse, args.input, OfferTables(*args.tables)))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of offers into an uncertain table and its dictionary."""
    warehouse = Warehouse(spark, args.warehouse)
    job = merge.refresh if args.add else merge.merge
    _write_or_show(
        job(
            warehouse,
            _read_offer_table(warehouse, args.offers),
            _build_merge_spec(args),
        ),
        args,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report duplicate node ids among the loaded v1 offers."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = OfferTables.v1(args.base)
    _write_or_show(
        audit_nodes(warehouse.read(tables.offers), warehouse.read(tables.side)), args
    )


def _integrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, merge and audit v1 input, skipping completed stages."""
    warehouse = Warehouse(spark, args.warehouse)
    stages = integrate.integrate(
        warehouse, args.input, args.base, _build_merge_spec(args), args.labels
    )
    print(json.dumps({"stages": stages}))


def _stream_v1(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load v1 files as they arrive in a directory."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox)
    query = updates.start_v1_load(
        warehouse, lines, args.base, args.labels, args.interval
    )
    query.awaitTermination()


def _stream_v2(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert v2 files as they arrive in a directory."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox)
    tables = OfferTables(*args.tables)
    updates.start_catalog_upsert(
        warehouse, lines, tables, args.interval
    ).awaitTermination()


def _stream_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge Parquet files of offers as they arrive in a directory."""
    warehouse = Warehouse(spark, args.warehouse)
    offers = read_stream(spark, args.inbox, "offers")
    updates.start_merge(
        warehouse, offers, _build_merge_spec(args), args.interval
    ).awaitTermination()


def _watch_progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track daily counts of valid and invalid incoming lines in LAYOUT_progress."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox)
    table = f"{args.layout}_progress"
    query = monitors.start_progress_monitor(
        warehouse, {args.layout: lines}, table, args.interval
    )
    query.awaitTermination()


def _watch_nodes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track duplicate node ids among incoming v1 lines in BASE_arriving_nodes."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox)
    table = f"{args.base}_arriving_nodes"
    monitors.start_node_audit(warehouse, lines, table, args.interval).awaitTermination()


def _watch_values(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new names and prices from incoming v1 lines to BASE_new_values."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_line_stream(spark, args.inbox)
    offers = warehouse.read(OfferTables.v1(args.base).offers)
    table = f"{args.base}_new_values"
    monitors.start_announcements(
        warehouse, lines, offers, table, args.interval
    ).awaitTermination()


def _add_texts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a Parquet table of definition texts to the stored dictionaries."""
    add_texts(Warehouse(spark, args.warehouse), spark.read.parquet(args.texts))


def _print_dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a stored dictionary, one entry per row."""
    entries = format_stored_dictionaries(
        Warehouse(spark, args.warehouse), args.dictionary
    )
    _write_or_show(entries.orderBy("entry_no"), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export loaded or merged tables to a relational database, overwriting the target tables."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database.from_file(args.config)
    if args.what == "v1":
        tables = OfferTables.v1(args.base)
        export.export_crawl(
            warehouse, database, *map(warehouse.read, [tables.offers, tables.side])
        )
    elif args.what == "v2":
        export.export_catalog(warehouse, database, *map(warehouse.read, args.tables))
    else:
        export.export_uncertain(warehouse, database, MergeSpec(args.name))
    warehouse.read(export.REPORT_TABLE).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of a warehouse."""
    Warehouse(spark, args.warehouse).publish_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory containing the standard tables."""
    _write_or_show(available_queries()[args.query](spark, args.data_dir), args)


def _read_offer_table(warehouse: Warehouse, name: str) -> DataFrame:
    if "/" in name:
        return warehouse.spark.read.parquet(name)
    return warehouse.read(name) if name in warehouse else warehouse.spark.table(name)


def _build_merge_spec(args: argparse.Namespace) -> MergeSpec:
    prefixes = dict(args.attribute or DEFAULT_PREFIXES)
    return MergeSpec(args.name, prefixes, args.below, args.max_cluster_rows)


def _print_report(report: LoadReport | None) -> None:
    if report is not None:
        print(json.dumps(asdict(report)))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> int:
    """Write to ``--output`` if set, otherwise show a preview. Print and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    if args.output:
        writer.parquet(args.output)
    else:
        writer.format("noop").mode("append").save()
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    row_count = observation.get["rows"]
    is_truncated = row_count > MAX_DISPLAY_ROWS and not args.output
    print(
        f"{row_count} rows" + ("; use --output to get them all" if is_truncated else "")
    )
    return row_count


def _argument_specs() -> dict[str, dict]:
    return {
        "warehouse": dict(help="the folder of the tables"),
        "input": dict(help="a file, folder or glob of JSON lines, plain or gzipped"),
        "inbox": dict(help="the folder in which files arrive"),
        "layout": dict(choices=LAYOUTS),
        "offers": dict(
            help="a table of the warehouse or the catalog, or a path with a '/'"
        ),
        "dictionary": dict(help="the name of the dictionary"),
        "what": dict(choices=[*LAYOUTS, "merge"]),
        "texts": dict(help="Parquet files with text_id, dict_name, attr and vardef"),
        "statement": dict(),
        "query": dict(
            choices=available_queries(), metavar="query", help="see the list below"
        ),
        "data_dir": dict(),
        "--base": dict(
            default="crawl", help="names the tables BASE_key and BASE_offer"
        ),
        "--tables": dict(
            nargs=2,
            metavar=("OFFERS", "IDENTIFIERS"),
            default=(CATALOG_TABLES.offers, CATALOG_TABLES.side),
        ),
        "--labels": dict(
            nargs="+", default=DEFAULT_LABELS, help="the properties to load"
        ),
        "--cap": dict(type=int, help="take only this many first lines"),
        "--on-bad-line": dict(
            choices=[policy.value for policy in OnBadLine], default="quarantine"
        ),
        "--batch-lines": dict(type=int, default=increment.LINES_PER_BATCH),
        "--name": dict(
            default=MergeSpec.name, help="names NAME_merged, NAME_dict and NAME_values"
        ),
        "--attribute": dict(nargs=2, action="append", metavar=("COLUMN", "PREFIX")),
        "--below": dict(type=int, help="merge only the clusters with a smaller id"),
        "--max-cluster-rows": dict(
            type=int, help="fail if a cluster would give more records"
        ),
        "--add": dict(
            action="store_true", help="add to the stored merge instead of replacing it"
        ),
        "--interval": dict(help="keep running, with a batch every e.g. '1 minute'"),
        "--config": dict(
            default="database.ini", help="the INI file with the connection settings"
        ),
        "--output": dict(help="write all rows as Parquet to this new folder"),
    }


_MERGE_OPTIONS = ("--name", "--attribute", "--below", "--max-cluster-rows")
_COMMANDS = {
    "validate": (_validate, "layout", "input", "--output"),
    "load-v1": (
        _load_v1,
        "input",
        "warehouse",
        "--base",
        "--labels",
        "--cap",
        "--on-bad-line",
    ),
    "resume-v1": (
        _resume_v1,
        "input",
        "warehouse",
        "--base",
        "--labels",
        "--batch-lines",
    ),
    "append-v1": (_append_v1, "input", "warehouse", "--base", "--labels"),
    "load-v2": (_load_v2, "input", "warehouse", "--tables", "--cap", "--on-bad-line"),
    "upsert-v2": (_upsert_v2, "input", "warehouse", "--tables"),
    "merge": (_merge, "warehouse", "offers", *_MERGE_OPTIONS, "--add", "--output"),
    "audit": (_audit, "warehouse", "--base", "--output"),
    "integrate": (
        _integrate,
        "input",
        "warehouse",
        "--base",
        "--labels",
        *_MERGE_OPTIONS,
    ),
    "stream-v1": (_stream_v1, "inbox", "warehouse", "--base", "--labels", "--interval"),
    "stream-v2": (_stream_v2, "inbox", "warehouse", "--tables", "--interval"),
    "stream-merge": (
        _stream_merge,
        "inbox",
        "warehouse",
        *_MERGE_OPTIONS,
        "--interval",
    ),
    "watch-progress": (_watch_progress, "layout", "inbox", "warehouse", "--interval"),
    "watch-nodes": (_watch_nodes, "inbox", "warehouse", "--base", "--interval"),
    "watch-values": (_watch_values, "inbox", "warehouse", "--base", "--interval"),
    "add-texts": (_add_texts, "texts", "warehouse"),
    "print-dictionary": (_print_dictionary, "warehouse", "dictionary", "--output"),
    "export": (
        _export,
        "what",
        "warehouse",
        "--config",
        "--base",
        "--tables",
        "--name",
    ),
    "sql": (_sql, "warehouse", "statement", "--output"),
    "query": (_query, "query", "data_dir", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerloom", description="Load, audit and merge offers."
    )
    parser.add_argument("--master", help="a Spark master such as 'local[8]'")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = _argument_specs()
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in sorted(available_queries().items())
    )
    return parser
