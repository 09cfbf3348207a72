"""Exact substring deduplication: remove passages that also occur in an earlier document.

Most word windows in a corpus occur only once. A count-min sketch filters out nearly all of these at
a cost of four bytes each, and only the remaining candidates are grouped exactly. The sketch never
underestimates, so no duplicate window is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.arrays import (
    window_coverage_mask,
    segment_offsets,
    segment_ids,
    find_runs,
    segment_sums,
)
from offerloom.llm.blocks import (
    Block,
    BlockedCorpus,
    map_shards,
    message_sizes,
    unpack_messages,
)
from offerloom.llm.count_min import (
    ADDRESS_BITS,
    hash_to_locations,
    merge_sketches,
    read_estimates,
)
from offerloom.llm.texts import Columns, TextBatch, binary_array

WINDOW_WORDS = 13

_COUNTER_DTYPE = np.uint8
_SPAN_FIELDS = ["first_word", "n_words"]
_CANDIDATE_SCHEMA = (
    "shard long, block long, addresses binary, checks binary, doc_ids binary, starts binary, "
    "echoes binary"
)
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed array<struct<first_word: long, n_words: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    A window is ``window_words`` consecutive words, matched exactly against the original input.
    Each word is removed with its trailing whitespace. Adds or replaces ``n_words`` (the count
    before removal), ``n_removed`` and ``removed`` (the removed spans, with 0-based word offsets).
    All other columns are preserved.

    A null text becomes empty, and a text shorter than a window is unchanged. Repeats within a
    document and duplicate rows are kept, because neither has a smaller id. A null ``doc_id`` sorts
    last. Windows are identified by their shard plus 96 more hash bits, so the probability of any
    collision in 100 TB of text is below one in a billion.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word: {window_words}")
    blocks = BlockedCorpus.of(
        docs, block_bytes, replaced=["n_words", "n_removed", "removed"]
    )
    estimates = merge_sketches(
        blocks, partial(_window_hashes, width=window_words), _COUNTER_DTYPE
    )
    emit_candidates = partial(_emit_candidates, width=window_words, shards=blocks.count)
    candidates = blocks.revisit(estimates, emit_candidates, _CANDIDATE_SCHEMA)
    duplicates = map_shards(
        candidates, _resolve_candidates, "lost binary, echoes binary"
    )
    return blocks.rewrite(
        duplicates,
        partial(_remove_duplicate_windows, width=window_words),
        _RESULT_SCHEMA,
    )


def _window_hashes(block: Block, width: int) -> np.ndarray:
    words = block.texts.words
    return words.window_hashes(words.window_starts(width), width)


def _emit_candidates(
    block: Block, replies: pa.Table, width: int, shards: int
) -> pa.Table:
    """Emit the block's first occurrence of each possibly duplicated window as a candidate.

    Later occurrences in the block go in the ``echoes`` column as (start, candidate start) pairs.
    That message is routed to the block's own shard and returned unchanged.
    """
    words = block.texts.words
    locations = hash_to_locations(_window_hashes(block, width), shards)
    is_candidate = read_estimates(locations, replies, _COUNTER_DTYPE) > 1
    starts = words.window_starts(width)[is_candidate]
    locations = locations[is_candidate]
    checksums = words.window_hashes(starts, width, seed=1)

    order = np.lexsort((checksums, locations))
    starts = starts[order].astype(np.uint32)
    locations = locations[order]
    checksums = checksums[order]
    run_starts, run_lengths = find_runs(locations, checksums)
    doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    candidates = block.parcels(
        locations[run_starts] >> ADDRESS_BITS,
        addresses=locations[run_starts].astype(np.uint32),
        checks=checksums[run_starts],
        doc_ids=doc_ids[segment_ids(words.counts)[starts[run_starts]]],
        starts=starts[run_starts],
    )
    pairs = np.column_stack([starts, np.repeat(starts[run_starts], run_lengths)])
    local_repeats = np.delete(pairs, run_starts, axis=0).ravel()
    repeats_message = block.parcels(
        np.full(len(local_repeats), block.number), echoes=local_repeats
    )
    return pa.concat_tables([candidates, repeats_message], promote_options="default")


def _resolve_candidates(claims: pa.Table) -> Columns:
    """Group a shard's candidates by window; those above the minimum ``doc_id`` are duplicates."""
    addresses = unpack_messages(claims, "addresses", np.uint32)
    checksums = unpack_messages(claims, "checks", np.uint64)
    doc_ids = unpack_messages(claims, "doc_ids", np.int64)
    order = np.lexsort((doc_ids, checksums, addresses))
    run_starts, run_lengths = find_runs(addresses[order], checksums[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids[order] > np.repeat(
        doc_ids[order[run_starts]], run_lengths
    )
    sizes = segment_sums(is_duplicate, message_sizes(claims, "starts", np.uint32))
    duplicate_starts = binary_array(
        unpack_messages(claims, "starts", np.uint32)[is_duplicate], sizes
    )
    return {"lost": duplicate_starts, "echoes": claims["echoes"]}


def _remove_duplicate_windows(block: Block, rulings: pa.Table, width: int) -> Columns:
    words = block.texts.words
    doc_indices = segment_ids(words.counts)
    doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[unpack_messages(rulings, "lost", np.uint32)] = True
    repeat_pos, first_pos = (
        unpack_messages(rulings, "echoes", np.uint32).reshape(-1, 2).T
    )
    is_duplicate[repeat_pos] = is_duplicate[first_pos] | (
        doc_ids[doc_indices[repeat_pos]] > doc_ids[doc_indices[first_pos]]
    )

    is_removed = window_coverage_mask(np.flatnonzero(is_duplicate), width, len(words))
    starts, lengths = find_runs(doc_indices, is_removed)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices[starts]], lengths], _SPAN_FIELDS
    )
    span_counts = np.bincount(doc_indices[starts], minlength=len(block.texts))
    return {
        "text": _remove_spans(block.texts, starts, lengths, span_counts),
        "n_words": words.counts,
        "n_removed": segment_sums(lengths, span_counts),
        "removed": pa.LargeListArray.from_arrays(segment_offsets(span_counts), spans),
    }


def _remove_spans(
    texts: TextBatch,
    span_starts: np.ndarray,
    lengths: np.ndarray,
    span_counts: np.ndarray,
) -> pa.Array:
    word_starts = np.append(texts.words.starts, len(texts.data))
    starts = word_starts[span_starts]
    ends = np.minimum(
        word_starts[span_starts + lengths], np.repeat(texts.offsets[1:], span_counts)
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return binary_array(
        texts.data[keep_mask], texts.sizes - segment_sums(ends - starts, span_counts)
    )
