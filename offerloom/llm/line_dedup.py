"""Line-level deduplication: remove boilerplate lines that occur in many documents.

Lines are counted by a 128-bit hash. The counts are stored in a sharded index of about ten bytes
per line, where each shard is a minimal perfect hash with arrays of fingerprints and counts.
Documents look up their lines in this index, which avoids a line-level join and a re-sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, octet_length, pmod, sequence

from offerloom.llm.arrays import segment_offsets, segment_ids, find_runs, segment_sums
from offerloom.llm.blocks import Block, BlockedCorpus, message_sizes, unpack_messages
from offerloom.llm.perfect_hash import PerfectHash
from offerloom.llm.texts import (
    Columns,
    TextBatch,
    with_text_derived_columns,
    binary_array,
    set_default_arrow_batch_size,
    sanitize_text,
)
from offerloom.sources.scratch import materialize_with_metrics

MIN_DOCUMENTS = 10
LINES_PER_SHARD = 1_000_000

# Maximum index size to broadcast. For larger indexes, probes are shuffled to the shards instead.
BROADCAST_BYTES = 64 * 1024 * 1024

# Without a broadcast, each shard replica handles about this many blocks' worth of probes.
BLOCKS_PER_REPLICA = 32

_SLICE_BYTES = 2 * 1024 * 1024
_SHARD_SCHEMA = "shard long, words binary, level_bits array<long>, fingerprints binary, counts binary"
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of all lines that occur in at least ``min_documents`` documents."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int


def build_line_index(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Build an index of the lines that occur in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are compared by their *key*: the line trimmed of
    whitespace and ASCII-lowercased. Empty keys are not counted. Every row counts as a document,
    including duplicate rows. Setting ``min_documents`` to 1 indexes every distinct line.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    key_counts = (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(_count_keys, "high long, low long, n long")
        .groupBy("high", "low")
        .agg(F.sum("n").alias("n"))
    )
    keys, metrics = materialize_with_metrics(
        key_counts.filter(col("n") >= min_documents), lines=count("*")
    )
    n_shards = max(1, -(-metrics["lines"] // lines_per_shard))
    sharded_keys = keys.withColumn("shard", pmod("high", lit(n_shards)))
    shard_bytes = sum(
        octet_length(name) for name in ("words", "fingerprints", "counts")
    )
    shards, metrics = materialize_with_metrics(
        sharded_keys.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA),
        size=F.sum(shard_bytes),
    )
    return LineIndex(shards, n_shards, metrics["size"] or 0, min_documents)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` documents.

    Document frequencies come from ``index``, which is built from ``docs`` by default. Adds or
    replaces ``n_lines`` (the original line count) and ``n_dropped``, preserving all other columns.
    Blank lines are never dropped. Null or empty text counts as one empty line and yields an empty
    string, as does a text whose lines are all dropped.
    """
    index = index or build_line_index(docs, min_documents)
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index lacks lines of fewer than {index.min_documents} documents"
        )
    if index.n_bytes > broadcast_bytes:
        blocks = BlockedCorpus.of(docs, block_bytes, replaced=["n_lines", "n_dropped"])
        drop_lines = partial(
            _drop_lines_from_replies,
            n_shards=index.n_shards,
            min_documents=min_documents,
        )
        return blocks.rewrite(
            _probe_partitioned_index(blocks, index), drop_lines, _RESULT_SCHEMA
        )

    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    drop_lines = _BroadcastIndex(
        broadcast_shards, index.n_shards, min_documents
    ).drop_from
    return with_text_derived_columns(
        docs, "text", drop_lines, _RESULT_SCHEMA, _SLICE_BYTES
    )


class _Lines:
    """The lines of a text batch and their distinct ``(high, low)`` key hashes, sorted by shard."""

    def __init__(self, texts: TextBatch, n_shards: int = 1) -> None:
        self._lines, self._counts = texts.lines()
        keys = self._lines.stripped().lowered()
        nonblank_indices = np.flatnonzero(keys.sizes)
        high, low = (keys.hashes(seed)[nonblank_indices] for seed in (0, 1))
        shard_ids = high.view(np.int64) % n_shards
        order = np.lexsort((low, high, shard_ids))
        run_starts, self._repeats = find_runs(high[order], low[order])
        self._by_key = nonblank_indices[order]
        self.high, self.low, self.shards = (
            values[order[run_starts]] for values in (high, low, shard_ids)
        )

    def documents_per_key(self) -> np.ndarray:
        key_ids = segment_ids(self._repeats)
        run_starts, _ = find_runs(key_ids, segment_ids(self._counts)[self._by_key])
        return np.bincount(key_ids[run_starts])

    def without(self, is_common: np.ndarray) -> Columns:
        """Drop the lines whose key is flagged in ``is_common`` and return the result columns."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._by_key] = ~np.repeat(is_common, self._repeats)
        n_retained = segment_sums(keep_mask, self._counts)
        retained_lines = self._lines.strings.filter(keep_mask)
        lines_by_text = pa.LargeListArray.from_arrays(
            segment_offsets(n_retained), retained_lines
        )
        return {
            "text": pc.binary_join(lines_by_text, pa.scalar("\n", pa.large_string())),
            "n_lines": self._counts,
            "n_dropped": self._counts - n_retained,
        }


class _Shard:
    """An index shard, deserialized from its row for lookups."""

    def __init__(self, row: Mapping[str, Any]) -> None:
        self._hash = PerfectHash(
            np.frombuffer(row["words"], "<u8"), np.array(row["level_bits"])
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        bytes_per_count = len(row["counts"]) // len(self._fingerprints)
        self._counts = np.frombuffer(row["counts"], f"u{bytes_per_count}")

    def counts(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's document frequency, or 0 if it has no matching fingerprint."""
        slots = self._hash.slots(high, low)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == low)
        return np.where(is_indexed, self._counts[slots], 0).astype(np.int64)


@dataclass
class _BroadcastIndex:
    rows: Broadcast
    n_shards: int
    min_documents: int

    @cached_property
    def _shards(self) -> dict[int, _Shard]:
        return {row["shard"]: _Shard(row) for row in self.rows.value}

    def drop_from(self, texts: TextBatch) -> Columns:
        lines = _Lines(texts, self.n_shards)
        counts = np.zeros(len(lines.shards), np.int64)
        for shard_id, shard in self._shards.items():
            shard_slice = slice(
                *np.searchsorted(lines.shards, [shard_id, shard_id + 1])
            )
            counts[shard_slice] = shard.counts(
                lines.high[shard_slice], lines.low[shard_slice]
            )
        return lines.without(counts >= self.min_documents)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in TextBatch(batch["text"]).slices(_SLICE_BYTES):
            lines = _Lines(texts)
            high = lines.high.view(np.int64)
            low = lines.low.view(np.int64)
            yield pa.record_batch(
                {"high": high, "low": low, "n": lines.documents_per_key()}
            )


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low, counts = (
        keys[name].to_numpy().view(np.uint64) for name in ("high", "low", "n")
    )
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    shard = {
        "shard": keys["shard"][0].as_py(),
        "words": perfect_hash.words.tobytes(),
        "level_bits": perfect_hash.level_bits.tolist(),
        "fingerprints": low[slot_order].tobytes(),
        "counts": counts[slot_order].astype(np.min_scalar_type(counts.max())).tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_partitioned_index(blocks: BlockedCorpus, index: LineIndex) -> DataFrame:
    """Look up the counts of each block's distinct keys by cogrouping them with shard replicas."""
    n_replicas = -(-blocks.count // (BLOCKS_PER_REPLICA * index.n_shards))
    probes = blocks.visit(
        partial(_build_probes, n_shards=index.n_shards),
        "shard long, block long, high binary, low binary",
    ).withColumn("copy", col("block") % n_replicas)
    replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1))
    replicas = index.shards.withColumn("copy", explode(replica_ids))
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        _answer_probes, "shard long, block long, counts binary"
    )


def _build_probes(block: Block, n_shards: int) -> pa.Table:
    lines = _Lines(block.texts, n_shards)
    return block.parcels(lines.shards, high=lines.high, low=lines.low)


def _answer_probes(probes: pa.Table, shard: pa.Table) -> pa.Table:
    high = unpack_messages(probes, "high", np.uint64)
    low = unpack_messages(probes, "low", np.uint64)
    counts = np.zeros(len(high), np.int64)
    if shard.num_rows:
        counts = _Shard(shard.to_pylist()[0]).counts(high, low)
    packed_counts = binary_array(counts, message_sizes(probes, "high", np.uint64)).cast(
        pa.binary()
    )
    return probes.select(["shard", "block"]).append_column("counts", packed_counts)


def _drop_lines_from_replies(
    block: Block, replies: pa.Table, n_shards: int, min_documents: int
) -> Columns:
    is_common = unpack_messages(replies, "counts", np.int64) >= min_documents
    return _Lines(block.texts, n_shards).without(is_common)
