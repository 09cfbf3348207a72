"""Partition documents into size-bounded blocks that exchange messages with hash shards.

A corpus has hundreds of windows per document, too many to shuffle as individual rows. Instead, a
block sends each shard one *message*: a row whose binary columns are arrays with one element per
item. The shard replies in the same item order, and a second pass processes each block with its
replies. Items are deduplicated within a block, so a hot key cannot overload a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.llm.arrays import find_runs
from offerloom.llm.texts import (
    Columns,
    TextBatch,
    binary_array,
    to_bytes_and_sizes,
    sanitize_text,
)
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize

# A task needs about 25 times its block's size in memory.
MIN_BLOCK_BYTES = 6 * 1024 * 1024
MAX_BLOCK_BYTES = 128 * 1024 * 1024

# With less text per message than this, per-row overhead would dominate the message size.
TEXT_BYTES_PER_MESSAGE = 160


def choose_block_size(corpus_bytes: int) -> int:
    """Return the smallest block size that amortizes message overhead, within task memory bounds.

    There are as many shards as blocks, so the size grows with the square root of the corpus size.
    """
    return min(
        max(isqrt(TEXT_BYTES_PER_MESSAGE * corpus_bytes), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )


class Block:
    """The documents of one block within a task, sorted by ascending ``doc_id`` on every pass."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.texts = TextBatch(rows["text"])
        self.carried = rows["carried"]

    def parcels(self, shards: np.ndarray, **arrays: np.ndarray) -> pa.Table:
        """Pack the arrays into one message per shard; they must be sorted by ``shards``."""
        starts, sizes = find_runs(shards)
        keys = {
            "shard": shards[starts].astype(int),
            "block": np.full(len(sizes), self.number),
        }
        payload = {name: binary_array(values, sizes) for name, values in arrays.items()}
        return pa.table(keys | payload)


def unpack_messages(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Decode binary column ``name`` of all messages into one flat array, in message order."""
    return to_bytes_and_sizes(messages[name].combine_chunks())[0].view(dtype)


def message_sizes(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Return each message's element count in binary column ``name``."""
    return (
        to_bytes_and_sizes(messages[name].combine_chunks())[1]
        // np.dtype(dtype).itemsize
    )


def map_shards(
    messages: DataFrame, reply_fn: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group messages by shard; ``reply_fn`` returns the ``schema`` columns, one row per message."""
    output_schema = StructType.fromDDL(f"shard long, block long, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def build_replies(shard_messages: pa.Table) -> pa.Table:
        keys = {name: shard_messages[name] for name in ("shard", "block")}
        return pa.table({**keys, **reply_fn(shard_messages)}).cast(arrow_schema)

    repartitioned = messages.repartition(
        get_shuffle_partitions(messages.sparkSession), "shard"
    )
    return repartitioned.groupBy("shard").applyInArrow(build_replies, output_schema)


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus split into ``count`` blocks. All passes in a query reuse one shuffle of the text."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int | None = None,
        replaced: Sequence[str] = (),
    ) -> BlockedCorpus:
        """Hash-partition documents by id into blocks, by default sized by :func:`choose_block_size`.

        If the duplicates of one id would overflow a block, all rows are partitioned by a generated
        row id instead. Columns listed in ``replaced`` are dropped from the passthrough columns.
        """
        passthrough = [
            _quote_identifier(name) for name in docs.drop("text", *replaced).columns
        ]
        doc_id = col("doc_id").cast("long").alias("doc_id")
        text = sanitize_text("text").alias("text")
        rows = docs.select(doc_id, text, struct(*passthrough).alias("carried"))

        corpus_bytes, max_duplicate_bytes = _measure_corpus(docs.select(doc_id, "text"))
        block_bytes = block_bytes or choose_block_size(corpus_bytes)
        keyed = rows.withColumn("ticket", col("doc_id"))
        if max_duplicate_bytes > block_bytes:
            # Materialize the generated ids so that a retried task assigns rows to the same blocks.
            keyed = materialize(
                rows.withColumn("ticket", monotonically_increasing_id())
            )

        n_partitions = get_shuffle_partitions(docs.sparkSession)
        n_blocks = max(-(-corpus_bytes // block_bytes), n_partitions)
        block = pmod(xxhash64("ticket"), lit(n_blocks)).alias("block")
        return cls(
            keyed.select(block, *rows.columns).repartition(n_partitions, "block"),
            n_blocks,
        )

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        output_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(output_schema)

        def visit_block(rows: pa.Table) -> pa.Table:
            return func(Block(rows)).cast(arrow_schema)

        return self.rows.groupBy("block").applyInArrow(visit_block, output_schema)

    def revisit(
        self,
        replies: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`visit`, but ``func`` also receives the block's replies, sorted by shard."""
        output_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        arrow_schema = to_arrow_schema(output_schema)

        def revisit_block(rows: pa.Table, block_replies: pa.Table) -> pa.Table:
            return func(Block(rows), block_replies.sort_by("shard")).cast(arrow_schema)

        # Re-project both sides to avoid ambiguous column references, as one derives from the other.
        grouped = [df.toDF(*df.columns).groupBy("block") for df in (self.rows, replies)]
        return grouped[0].cogroup(grouped[1]).applyInArrow(revisit_block, output_schema)

    def rewrite(
        self,
        replies: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return the documents' passthrough columns, followed by the columns ``func`` computes."""
        new_fields = StructType.fromDDL(schema)

        def with_passthrough(block: Block, block_replies: pa.Table) -> pa.Table:
            return pa.table({"carried": block.carried, **func(block, block_replies)})

        output_schema = StructType(
            [self.rows.schema["carried"], *new_fields]
        ).toNullable()
        return self.revisit(replies, with_passthrough, output_schema).select(
            "carried.*", *new_fields.names
        )


def _measure_corpus(docs: DataFrame) -> tuple[int, int]:
    """Return the total bytes, and the maximum bytes of any one id excluding its largest row."""
    size = coalesce(octet_length("text"), lit(0)) + 8
    by_id = docs.groupBy("doc_id").agg(
        F.sum(size).alias("total"), F.max(size).alias("largest")
    )
    total, duplicate_bytes = by_id.agg(
        F.sum("total"), F.max(col("total") - col("largest"))
    ).first()
    return total or 0, duplicate_bytes or 0


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
