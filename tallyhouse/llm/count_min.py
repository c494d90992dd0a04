"""A distributed count-min sketch that is sized to its input and never collected on one node.

It only needs to detect repeated keys, so its counters saturate at two. Counters are grouped into
blocks of ``DEPTH`` rows by 16 columns, and a key increments one counter in each row of its block.
A block is stored as two 64-bit masks, marking the counters that have reached one and two.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    buffer_arrays,
    from_binary_array,
    map_groups,
    map_tasks,
    numbers,
)
from tallyhouse.operators.joins import HotKeys

DEPTH = 4

# This load factor gives a false positive rate of about 0.1% for unique keys.
KEYS_PER_BLOCK = 2

# The size of the block range each task merges, and the maximum blocks buffered before a merge.
BLOCKS_PER_SHARD = 1 << 16
BUFFERED_BLOCKS = 1 << 19

_BLOCK_DTYPE = np.dtype([("block", "<i8"), ("once", "<i8"), ("twice", "<i8")])


def filter_candidate_duplicates(
    df: DataFrame, keys_df: DataFrame, row_id: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` has an estimated count above one in ``keys_df``.

    The sketch never underestimates, so there are no false negatives. Each partition builds a sparse
    sketch of its own keys, and the sketches are merged by block range. A key is therefore shuffled
    once per partition, however often it occurs there.
    """
    num_blocks = keys_df.count() // KEYS_PER_BLOCK + 1
    counter_masks = [
        f"shiftleft(1L, {16 * row} + int(shiftrightunsigned(xxhash64(key, 1), {4 * row}) & 15))"
        for row in range(DEPTH)
    ]
    hash_exprs = [
        f"pmod(xxhash64(key), {num_blocks}) AS block",
        f"{' | '.join(counter_masks)} AS counters",
    ]

    sketches = map_tasks(
        keys_df.selectExpr(*hash_exprs), _sketch_partition, "shard bigint, part binary"
    )
    merged = map_groups(sketches, "shard", _merge_shard, "block bigint, twice bigint")
    probed = HotKeys(df.selectExpr("*", *hash_exprs), "block", row_id).lookup(merged)
    return probed.where("twice & counters = counters").select(*df.columns)


def _sketch_partition(batches: Batches) -> Iterator[Columns]:
    def iter_increments() -> Iterator[np.ndarray]:
        for batch in batches:
            counts = np.zeros(len(batch), _BLOCK_DTYPE)
            counts["block"], counts["once"] = map(numbers, batch.columns)
            yield counts

    for sketch in map(
        _merge_block_counters, buffer_arrays(iter_increments(), BUFFERED_BLOCKS)
    ):
        shards, sizes = np.unique(
            sketch["block"] // BLOCKS_PER_SHARD, return_counts=True
        )
        yield {"shard": shards, "part": to_binary_array(sketch, sizes)}


def _merge_shard(batches: Batches) -> Iterator[Columns]:
    merged = np.zeros(0, _BLOCK_DTYPE)
    partial_sketches = (
        from_binary_array(batch["part"], _BLOCK_DTYPE) for batch in batches
    )
    for parts in buffer_arrays(partial_sketches, BUFFERED_BLOCKS):
        merged = _merge_block_counters(np.concatenate([merged, parts]))
    candidate_blocks = merged[
        np.bitwise_count(merged["twice"].view(np.uint64)) >= DEPTH
    ]
    yield {"block": candidate_blocks["block"], "twice": candidate_blocks["twice"]}


def _merge_block_counters(parts: np.ndarray) -> np.ndarray:
    """Sum counters by block, merging adjacent pairs until one record per block remains."""
    parts = parts[np.argsort(parts["block"])]
    while (is_duplicate := np.diff(parts["block"], prepend=-1) == 0).any():
        indices = np.arange(len(parts))
        is_right = (
            indices - np.maximum.accumulate(np.where(is_duplicate, 0, indices))
        ) % 2 == 1
        right = parts[is_right]
        left_indices = indices[is_right] - 1
        parts["twice"][left_indices] |= (
            right["twice"] | right["once"] & parts["once"][left_indices]
        )
        parts["once"][left_indices] |= right["once"]
        parts = parts[~is_right]
    return parts
