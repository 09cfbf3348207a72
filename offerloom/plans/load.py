"""Full loads: each delivery overwrites the previously loaded tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from offerloom.layouts import DEFAULT_LABELS
from offerloom.operators.integrity import (
    compute_fingerprint,
    find_orphans,
    require_no_violations,
)
from offerloom.operators.keys import (
    take_first_lines,
    build_key_rows,
    build_offer_rows,
    add_offer_keys,
)
from offerloom.operators.parsing import (
    bad_lines,
    explode_identifiers,
    flatten_v1,
    good_lines,
    summarize_file_validity,
    parse_v2,
    project_offers_v2,
    find_duplicate_id_lines,
    add_faults,
)
from offerloom.operators.skew import lookup_join
from offerloom.sources.lines import (
    Delivery,
    has_only_small_files,
    read_delivery_lines,
    list_files,
    number_lines,
    read_lines_with_position,
)
from offerloom.sources.scratch import materialize, materialize_with_metrics
from offerloom.sources.warehouse import Change, Replace, Step, Warehouse

log = logging.getLogger(__name__)

# Status recorded in a table's load history for a fully loaded delivery.
COMPLETE = "complete"


class OnBadLine(Enum):
    """How to handle a bad line: quarantine it, reject its file, or fail the load."""

    QUARANTINE = "quarantine"
    REFUSE_FILE = "refuse-file"
    FAIL = "fail"


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a delivery.

    ``cap`` limits the load to the first N lines, including bad ones. In v1, each of the
    ``labels`` becomes a column, and ``keep_line_no`` adds each offer's source line number.
    """

    cap: int | None = None
    on_bad_line: OnBadLine = OnBadLine.QUARANTINE
    labels: Sequence[str] = DEFAULT_LABELS
    keep_line_no: bool = False


@dataclass(frozen=True)
class OfferTables:
    """Table names for a load. ``side`` is the key table in v1 and the identifier table in v2."""

    offers: str
    side: str

    @classmethod
    def v1(cls, base: str) -> OfferTables:
        return cls(f"{base}_offer", f"{base}_key")

    @property
    def quarantine(self) -> str:
        return f"{self.offers}_quarantine"

    @property
    def side_quarantine(self) -> str:
        return f"{self.side}_quarantine"

    @property
    def files(self) -> str:
        """Table of per-file validation results, written by loads that reject whole files."""
        return f"{self.offers}_files"

    @property
    def pending_lines(self) -> str:
        """Staging table for the parsed and keyed lines of a batched load until it completes."""
        return f"{self.offers}_pending_lines"

    @property
    def outcomes(self) -> str:
        """Table of the ids inserted or replaced by the latest upsert."""
        return f"{self.offers}_outcomes"

    @property
    def versions(self) -> str:
        """Table of the crawl time and line of each offer upserted by a stream."""
        return f"{self.offers}_versions"

    @property
    def history(self) -> str:
        """Name of the mark that tracks the progress of each delivery since the last full load."""
        return f"{self.offers}.deliveries"


CATALOG_TABLES = OfferTables("catalog_offers", "catalog_identifiers")


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``lines_taken`` is less than ``lines_read`` only when a cap is set."""

    lines_read: int
    lines_taken: int
    last_line_no: int | None
    offers_loaded: int
    side_rows: int
    lines_quarantined: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        counts = (
            lit(value).cast("long").alias(name) for name, value in asdict(self).items()
        )
        return spark.range(1, numPartitions=1).select(*counts)


class ParsedLines(NamedTuple):
    """Lines parsed and materialized once for all tables. Only bad lines keep their raw text."""

    rows: DataFrame
    n_lines: int
    last_line_no: int | None

    @classmethod
    def v1(
        cls, spark: SparkSession, delivery: Delivery, labels: Sequence[str]
    ) -> ParsedLines:
        if isinstance(delivery, str) and has_only_small_files(spark, delivery):
            parsed = flatten_v1(read_lines_with_position(spark, delivery), labels)
            rows = number_lines(_drop_valid_line_text(parsed))
            n_lines = rows.count()
            return cls(rows, n_lines, n_lines or None)
        return cls._staged(flatten_v1(read_delivery_lines(spark, delivery), labels))

    @classmethod
    def v2(cls, lines: DataFrame) -> ParsedLines:
        return cls._staged(parse_v2(lines))

    @classmethod
    def _staged(cls, parsed: DataFrame) -> ParsedLines:
        metric_exprs = {"n_lines": count("*"), "last_line_no": F.max("line_no")}
        rows, metrics = materialize_with_metrics(
            _drop_valid_line_text(parsed), **metric_exprs
        )
        return cls(rows, **metrics)

    def report(
        self, update: Step, tables: OfferTables, lines_read: int | None = None
    ) -> LoadReport:
        """Log and return the load report for the step that wrote these lines."""
        report = LoadReport(
            self.n_lines if lines_read is None else lines_read,
            self.n_lines,
            self.last_line_no,
            update.rows_written[tables.offers],
            update.rows_written[tables.side],
            update.rows_written[tables.quarantine],
        )
        log.info("%s: %s", tables.offers, report)
        return report


def load_v1(
    warehouse: Warehouse,
    delivery: Delivery,
    base: str,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load a v1 delivery into ``<base>_key`` and ``<base>_offer``.

    The key table has one row per ``(url, node_id)``, and the offer table one per valid line.
    """
    with warehouse.step() as update:
        return write_load_v1(update, delivery, base, options)


def write_load_v1(
    update: Step, delivery: Delivery, base: str, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Perform the writes for :func:`load_v1` within an existing step."""
    spark = update.warehouse.spark
    tables = OfferTables.v1(base)
    lines_read = None
    if options.cap is not None:
        lines = read_delivery_lines(spark, delivery)
        delivery = take_first_lines(lines, options.cap)
        lines_read = lines.count()
    parsed = ParsedLines.v1(spark, delivery, options.labels)
    keyed_offers = add_offer_keys(
        _apply_bad_line_policy(update, tables, parsed.rows, options.on_bad_line)
    )
    write_keyed_v1(
        update, tables, keyed_offers, bad_lines(parsed.rows), options, Replace
    )
    update.marks[tables.history] = {}
    return parsed.report(update, tables, lines_read)


def write_keyed_v1(
    update: Step,
    tables: OfferTables,
    keyed_offers: DataFrame,
    rejected: DataFrame,
    options: LoadOptions,
    write_mode: Callable[[DataFrame], Change],
) -> None:
    """Write keyed offers to the offer and key tables, and rejected lines to quarantine."""
    update.write_all(
        {
            tables.offers: write_mode(
                build_offer_rows(keyed_offers, options.labels, options.keep_line_no)
            ),
            tables.side: write_mode(build_key_rows(keyed_offers)),
            tables.quarantine: write_mode(rejected),
        }
    )


def load_v2(
    warehouse: Warehouse,
    delivery: Delivery,
    tables: OfferTables = CATALOG_TABLES,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load a v2 delivery into an offer table keyed by ``id`` and its identifier table.

    A line that would violate the primary key of either table is treated as a bad line.
    """
    lines = read_delivery_lines(warehouse.spark, delivery)
    parsed = ParsedLines.v2(take_first_lines(lines, options.cap))
    duplicates = materialize(find_duplicate_id_lines(parsed.rows))
    rejected = bad_lines(parsed.rows).unionByName(
        bad_lines(lines.join(duplicates, "line_no"))
    )
    with warehouse.step() as update:
        offers = _apply_bad_line_policy(
            update, tables, add_faults(parsed.rows, duplicates), options.on_bad_line
        )
        written = update.write_all(
            {
                tables.offers: Replace(project_offers_v2(offers)),
                tables.side: Replace(explode_identifiers(offers)),
                tables.quarantine: Replace(rejected),
            }
        )
        orphans = find_orphans(
            written[tables.side], "prod_id", written[tables.offers], "id"
        )
        require_no_violations(orphans, "identifiers belong to no accepted offer")
        if tables.versions in warehouse:
            update.write(
                tables.versions, Replace(warehouse.read(tables.versions).limit(0))
            )
        update.marks[tables.history] = {}
    return parsed.report(update, tables, None if options.cap is None else lines.count())


def compute_delivery_id(
    spark: SparkSession, delivery: Delivery, labels: Sequence[str] = ()
) -> str:
    """Compute the fingerprint that identifies a delivery and its labels in a table's load history.

    Files are identified by path, size and timestamp; lines by line number, file name and text.
    """
    if isinstance(delivery, str):
        content = list_files(spark, delivery)
    else:
        content = delivery.select("line_no", "file_name", "json_line")
    return compute_fingerprint(content.withColumn("labels", lit(" ".join(labels))))


def _drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("json_line", when(isnotnull("fault"), col("json_line")))


def _apply_bad_line_policy(
    update: Step, tables: OfferTables, parsed: DataFrame, on_bad_line: OnBadLine
) -> DataFrame:
    if on_bad_line is OnBadLine.FAIL:
        require_no_violations(
            bad_lines(parsed).drop("json_line"), "the delivery has bad lines"
        )
    if on_bad_line is OnBadLine.REFUSE_FILE:
        file_validity = update.write(
            tables.files, Replace(summarize_file_validity(parsed))
        )
        parsed = lookup_join(
            parsed, file_validity.filter("loaded"), ["file_name"], "left_semi"
        )
    return good_lines(parsed)
