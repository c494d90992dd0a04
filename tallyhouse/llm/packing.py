"""Pack document pieces into training sequences, minimising the sequence count by local search."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_groups,
    numbers,
    counts_to_offsets,
)
from tallyhouse.llm.bins import pack_best_fit_decreasing, improve_by_swaps
from tallyhouse.sources.folders import materialize

# Large enough that nearly every gap has an exact fit, and small enough to keep the search fast.
PIECES_PER_GROUP = 30_000

_PLACEMENT_SCHEMA = (
    "row bigint, draw bigint, length bigint, "
    "sequence_id bigint, sequence_draw bigint, offset bigint, fill bigint"
)


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each of ``pieces`` (doc_id, piece, length).

    Pieces are never split, and sequences are filled contiguously from offset 0, up to
    ``max_tokens``. Only lengths are shuffled for the search: they are hash-partitioned into groups
    of about ``pieces_per_group``, and each group is packed by best fit and improved by swaps.
    Underfilled sequences are then repartitioned, so that those from different groups can merge.

    Which pieces share a sequence does not depend on how the input is partitioned; the sequence
    ids do. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are
    overwritten. A null length counts as 0, and a piece of ``max_tokens`` or more gets its own
    sequence.
    """
    indexed_pieces = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "piece").alias("draw"),
            expr("greatest(length, 0L) AS length"),
            struct("*").alias("piece"),
        )
    )
    placements = indexed_pieces.selectExpr(
        "row",
        "draw",
        "length",
        "row AS sequence_id",
        "draw AS sequence_draw",
        "0L AS offset",
        "length AS fill",
    )
    for pass_index in range(2):
        underfilled = placements.where(col("fill") < max_tokens)
        n_groups = underfilled.count() // pieces_per_group + 1
        group_id = pmod(xxhash64("sequence_draw", lit(pass_index)), n_groups)
        packed = map_groups(
            underfilled.withColumn("group", group_id).repartition(n_groups, "group"),
            "group",
            partial(_pack_group, max_tokens),
            _PLACEMENT_SCHEMA,
        )
        placements = placements.where(col("fill") >= max_tokens).union(
            materialize(packed)
        )
        if n_groups == 1:
            break

    piece = col("piece")
    for name in ("sequence_id", "offset"):
        piece = piece.withField(name, col(name))
    return (
        indexed_pieces.join(placements, "row")
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids`` and ``length``, plus ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_group(capacity: int, batches: Batches) -> Iterator[Columns]:
    """Repack a group's sequences. Each new sequence inherits its first piece's id and hash."""
    group = pa.Table.from_batches(list(batches)).sort_by("draw")
    row_ids, hashes, lengths = (
        numbers(group[name]) for name in ("row", "draw", "length")
    )
    sequences = defaultdict(list)
    for piece_index, sequence_id in enumerate(numbers(group["sequence_id"]).tolist()):
        sequences[sequence_id].append(piece_index)

    sizes = lengths.tolist()
    bins = improve_by_swaps(
        pack_best_fit_decreasing(sequences.values(), sizes, capacity), sizes, capacity
    )

    order = np.concatenate(bins)
    counts = list(map(len, bins))
    bin_offsets = counts_to_offsets(counts)
    token_offsets = counts_to_offsets(lengths[order])
    bin_starts = np.repeat(bin_offsets[:-1], counts)
    yield {
        "row": row_ids[order],
        "draw": hashes[order],
        "length": lengths[order],
        "sequence_id": row_ids[order[bin_starts]],
        "sequence_draw": hashes[order[bin_starts]],
        "offset": token_offsets[:-1] - token_offsets[bin_starts],
        "fill": np.repeat(np.diff(token_offsets[bin_offsets]), counts),
    }
