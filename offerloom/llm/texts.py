"""Text batches stored as flat byte arrays for vectorized processing of words and lines.

Throughout this package, a *word* is a run of characters other than space and U+0009 to U+000D, a
null text is treated as empty, and invalid UTF-8 is treated as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.llm.arrays import (
    hash64,
    segment_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
    window_hashes,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time (or one longer text), regardless of Spark's batch size.
SLICE_BYTES = 256 * 1024

# The JVM and the Python worker each hold several copies of a batch outside the executor heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"

Columns = Mapping[str, "np.ndarray | pa.Array"]


class TextBatch:
    """A batch of non-null texts, stored as UTF-8 bytes in ``data`` and delimited by ``offsets``."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray) -> None:
        strings = strings.cast(pa.large_string())
        self.strings = (
            strings.combine_chunks()
            if isinstance(strings, pa.ChunkedArray)
            else strings
        )
        self.data, self.sizes = to_bytes_and_sizes(self.strings)
        self.offsets = segment_offsets(self.sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    def slices(self, slice_bytes: int = SLICE_BYTES) -> Iterator[TextBatch]:
        """Yield consecutive sub-batches of about ``slice_bytes``, without splitting any text."""
        for start, count in zip(*find_runs(self.offsets[:-1] // slice_bytes)):
            yield TextBatch(self.strings.slice(start, count))

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return _span_hashes(self.data, self.offsets[:-1], self.offsets[1:], seed)

    def lines(self) -> tuple[TextBatch, np.ndarray]:
        """Return all lines as one batch, and each text's line count; an empty text has one line."""
        lines = pc.split_pattern(self.strings, "\n")
        return TextBatch(lines.flatten()), lines.value_lengths().to_numpy()

    def lowered(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(pc.ascii_lower(self.strings))

    def stripped(self) -> TextBatch:
        """Return the texts with leading and trailing whitespace removed."""
        return TextBatch(pc.ascii_trim(self.strings, WHITE_SPACE))

    @cached_property
    def words(self) -> WordSpans:
        return WordSpans(self.data, self.offsets)


class WordSpans:
    """The words of a batch, in order: byte ``starts`` and ``ends``, and per-text ``counts``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._data = data
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _span_hashes(self._data, self.starts, self.ends, seed)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each window of ``width`` words."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the window at each start, truncated at the end of its text."""
        return window_hashes(self.hashes(seed), self.counts, width)[starts]


def to_bytes_and_sizes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the size of each value."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose element ``i`` holds the next ``sizes[i]`` items."""
    buffers = [segment_offsets(sizes) * values.itemsize, np.ascontiguousarray(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def sanitize_text(column: str) -> Column:
    """Convert a column to non-null, valid UTF-8 text, as :class:`TextBatch` requires."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def with_text_derived_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[TextBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each slice of a text column.

    Only that column is sent to the Python worker. The new columns replace any of the same name.
    """
    set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in TextBatch(batch).slices(slice_bytes):
                computed = pa.record_batch(compute(texts)).select(arrow_schema.names)
                yield computed.cast(arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    derived = compute_udf(sanitize_text(column))
    return df.withColumns({name: derived[name] for name in spark_schema.names})


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each span in 8-byte chunks, salting each chunk with its distance from the span's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, chunk_counts, step=8)
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] << (8 * np.maximum(8 - remaining, 0)).astype(
        np.uint64
    )
    return segment_sums(hash64(chunks ^ hash64(remaining, seed), seed), chunk_counts)
