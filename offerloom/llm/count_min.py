"""Distributed count-min sketch over all items in a corpus (Cormode and Muthukrishnan, 2005).

Distinguishing unique items from duplicates takes a few counters per item, so the sketch grows with
the corpus and is too large to collect or broadcast. It is partitioned into as many shards as there
are blocks. An item's hash determines its shard and a 32-bit *address*, which maps to one counter
in each row of that shard.

Each block builds a local sketch. Local sketches are mostly empty, so they are shuffled in sparse
form as addresses and their increments. Each shard sums the local sketches and returns the minimum
counter for each address, which is an upper bound on the item's true count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.arrays import hash64, find_runs
from offerloom.llm.blocks import (
    Block,
    BlockedCorpus,
    map_shards,
    message_sizes,
    unpack_messages,
)
from offerloom.llm.texts import Columns, binary_array

# These settings overestimate the count for about 1% of the items that occur once.
SKETCH_DEPTH = 3
COUNTERS_PER_ENTRY = 4

ADDRESS_BITS = np.uint64(32)


def hash_to_locations(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map hashes to locations: the shard ID in the upper 32 bits and the address in the lower."""
    shard_ids = (hashes >> ADDRESS_BITS) * np.uint64(shards) >> ADDRESS_BITS
    return shard_ids << ADDRESS_BITS | hashes.astype(np.uint32)


def merge_sketches(
    blocks: BlockedCorpus, item_hashes: Callable[[Block], np.ndarray], counter: type
) -> DataFrame:
    """Build a sketch per block, merge them by shard, and return each block's count estimates.

    Counts saturate at the maximum value of the unsigned ``counter`` dtype.
    """
    build_sketch = partial(
        _build_block_sketch,
        item_hashes=item_hashes,
        shards=blocks.count,
        counter=counter,
    )
    sketches = blocks.visit(
        build_sketch, "shard long, block long, addresses binary, amounts binary"
    )
    return map_shards(
        sketches, partial(_merge_shard_sketches, counter=counter), "estimates binary"
    )


def read_estimates(
    locations: np.ndarray, replies: pa.Table, counter: type
) -> np.ndarray:
    """Return the estimated corpus-wide count of each item in a block, in ``locations`` order."""
    order = np.argsort(locations)
    estimates = np.empty(len(locations), counter)
    estimates[order] = np.repeat(
        unpack_messages(replies, "estimates", counter), find_runs(locations[order])[1]
    )
    return estimates


def _build_block_sketch(
    block: Block, item_hashes: Callable[[Block], np.ndarray], shards: int, counter: type
) -> pa.Table:
    locations, counts = np.unique(
        hash_to_locations(item_hashes(block), shards), return_counts=True
    )
    return block.parcels(
        locations >> ADDRESS_BITS,
        addresses=locations.astype(np.uint32),
        amounts=_saturating_cast(counts, counter),
    )


def _merge_shard_sketches(sketches: pa.Table, counter: type) -> Columns:
    addresses = unpack_messages(sketches, "addresses", np.uint32)
    increments = unpack_messages(sketches, "amounts", counter)
    width = COUNTERS_PER_ENTRY * len(addresses)
    estimates = np.full(len(addresses), np.inf)
    for row in range(SKETCH_DEPTH):
        buckets = (hash64(addresses, row) % np.uint64(width)).view(np.int64)
        merged_row = np.bincount(buckets, increments, width)
        np.minimum(estimates, merged_row[buckets], out=estimates)
    sizes = message_sizes(sketches, "addresses", np.uint32)
    return {"estimates": binary_array(_saturating_cast(estimates, counter), sizes)}


def _saturating_cast(counts: np.ndarray, counter: type) -> np.ndarray:
    return np.minimum(counts, np.iinfo(counter).max).astype(counter)
