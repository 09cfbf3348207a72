"""Word shingle sets of documents, ordered by rarity for prefix filtering in a similarity join."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.arrays import (
    hash64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from offerloom.llm.blocks import Block, BlockedCorpus
from offerloom.llm.count_min import hash_to_locations, merge_sketches, read_estimates
from offerloom.llm.texts import binary_array

_COUNTER_DTYPE = np.uint32
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, n_unique int, n_rare int, digest binary, shingles array<long>"


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int | None = None
) -> DataFrame:
    """Return one row per document with its distinct shingle hashes, rarest in the corpus first.

    Two sets with Jaccard similarity of at least ``threshold`` share one of the first ``n_rare``
    shingles of each (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). The first
    ``n_unique`` shingles occur in no other document. If they cover the whole prefix, the document
    cannot have a near duplicate and its ``shingles`` are left empty, as they are for a null
    ``doc_id``. Equal sets have the same 128-bit ``digest``.

    Document frequencies are estimated with a count-min sketch. Overestimates cost time but cause no
    false negatives, because all documents see the same estimate for a shingle and an estimate of 1
    is always exact.
    """
    blocks = BlockedCorpus.of(docs.select("doc_id", "text"), block_bytes)
    estimates = merge_sketches(
        blocks, lambda block: _hash_shingles(block, width)[0], _COUNTER_DTYPE
    )
    order_shingles = partial(
        _order_by_rarity, width=width, threshold=threshold, shards=blocks.count
    )
    return blocks.revisit(estimates, order_shingles, _SHINGLE_SET_SCHEMA)


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingle hashes, concatenated, and their counts."""
    words = block.texts.lowered().words
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    hashes = words.window_hashes(concat_ranges(words.offsets[:-1], counts), width)
    for start, end in pairwise(segment_offsets(counts).tolist()):
        hashes[start:end].sort()
    doc_indices = segment_ids(counts)
    run_starts, _ = find_runs(doc_indices, hashes)
    return hashes[run_starts], np.bincount(
        doc_indices[run_starts], minlength=len(counts)
    )


def _order_by_rarity(
    block: Block, replies: pa.Table, width: int, threshold: Fraction, shards: int
) -> pa.Table:
    hashes, sizes = _hash_shingles(block, width)
    estimates = read_estimates(
        hash_to_locations(hashes, shards), replies, _COUNTER_DTYPE
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_rare = sizes - min_overlap + 1
    n_unique = segment_sums(estimates == 1, sizes)
    is_candidate = (n_unique < n_rare) & block.doc_ids.is_valid().to_numpy()

    keep_mask = np.repeat(is_candidate, sizes)
    output_sizes = sizes * is_candidate
    hashes, estimates = hashes[keep_mask], estimates[keep_mask]
    ordered = hashes[np.lexsort((estimates, segment_ids(output_sizes)))].view(np.int64)
    digests = np.column_stack(
        [segment_sums(hash64(hashes, seed), output_sizes) for seed in (0, 1)]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_unique": n_unique,
            "n_rare": n_rare,
            "digest": binary_array(digests[output_sizes > 0], 2 * (output_sizes > 0)),
            "shingles": pa.LargeListArray.from_arrays(
                segment_offsets(output_sizes), ordered
            ),
        }
    )
