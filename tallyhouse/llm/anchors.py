"""Hamming-distance similarity join on 64-bit fingerprints, using the anchors of a covering code.

The codewords of a covering code are the anchors: every bit string has one within the covering
radius, its *home* anchor. A string replicated to all anchors within that radius plus a threshold
therefore reaches the home of every string within the threshold, so comparisons are needed only
per anchor (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances", 2014).

A single code over all 64 bits would need thousands of replicas. The bits are instead split into
segments, each with its own code and threshold, so that any matching pair matches in some segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.llm.batches import (
    Batches,
    Columns,
    map_tasks,
    numbers,
    concat_ranges,
    slice_by_weight,
)
from tallyhouse.llm.clusters import union_sets
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.folders import materialize

COVERING_RADIUS = 1

# A skewed anchor is split into tiles of about this many home rows and as many candidate rows.
TILE_SIDE = 2048

# Shuffling one copy of a fingerprint takes about as long as this many comparisons.
_COMPARISONS_PER_COPY = 100

_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Segment:
    """A bit range of a fingerprint, covered by a lengthened Hamming code of covering radius 1."""

    first_bit: int
    length: int
    threshold: int

    @property
    def checks(self) -> int:
        return (self.length + 1).bit_length() - 1

    def syndrome_of_bit(self, bit: int) -> int:
        """Return a bit's syndrome. All nonzero syndromes occur, so one flip reaches a codeword."""
        return bit % (2**self.checks - 1) + 1

    def routes(self) -> list[list[int]]:
        """Return each syndrome's XOR masks for the anchors in range, home anchor first."""
        masks = [[] for _ in range(2**self.checks)]
        for num_flips in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.length), num_flips):
                syndrome = reduce(xor, map(self.syndrome_of_bit, bits), 0)
                masks[syndrome].append(sum(1 << bit for bit in bits))
        return masks

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        distances = range(COVERING_RADIUS + self.threshold + 1)
        replication = (
            sum(comb(self.length, distance) for distance in distances) / 2**self.checks
        )
        home_rows_per_anchor = num_fingerprints / 2 ** (self.length - self.checks)
        return replication * (_COMPARISONS_PER_COPY + home_rows_per_anchor)

    def reading(self) -> str:
        """Return SQL for a struct of this segment's fingerprint ``bits`` and their ``syndrome``."""
        bits = f"(shiftrightunsigned(fingerprint, {self.first_bit}) & {2**self.length - 1}L)"
        syndromes = list(map(self.syndrome_of_bit, range(self.length)))
        parities = []
        for check in range(self.checks):
            mask = sum(
                (syndrome >> check & 1) << bit for bit, syndrome in enumerate(syndromes)
            )
            parities.append(f"shiftleft(bit_count({bits} & {mask}L) & 1, {check})")
        return f"struct({bits} AS bits, {' + '.join(parities)} AS syndrome)"


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the bits so that any pair within ``max_distance`` meets some segment's threshold."""
    lengths = [(64 + index) // num_segments for index in range(num_segments)]
    thresholds = [
        (max_distance + 1 + index) // num_segments - 1 for index in range(num_segments)
    ]
    specs = zip(accumulate(lengths, initial=0), lengths, thresholds)
    return [Segment(*spec) for spec in specs if spec[2] >= 0]


def choose_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest split. Fewer segments mean more replicas but far fewer comparisons each."""
    splits = [
        split_into_segments(count, max_distance)
        for count in range(2, max(max_distance, 1) + 2)
    ]
    return min(
        splits,
        key=lambda split: sum(segment.cost(num_fingerprints) for segment in split),
    )


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    segments: list[Segment],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (a, b) that connect ``nodes`` (node, fingerprint) as all matching pairs would.

    Each task reduces its pairs to a spanning forest, so the edge count stays linear in the number
    of nodes even when the pair count is quadratic.
    """
    replicas = _replicate_to_anchors(nodes, segments)
    skewed_anchors = materialize(
        replicas.groupBy("anchor")
        .agg(
            expr(f"greatest(ceil(count_if(home) / {tile_side}), 1) AS home_lanes"),
            expr(f"ceil(count(*) / {tile_side}) AS guest_lanes"),
        )
        .where("guest_lanes > 1")
    )
    home_salt, candidate_salt = (
        f"pmod(xxhash64(node), {side}_lanes)" for side in ("home", "guest")
    )
    tiles = (
        lookup(replicas, skewed_anchors, "anchor", "left")
        .fillna(1, ["home_lanes", "guest_lanes"])
        .selectExpr("*", f"{home_salt} AS home_lane", f"{candidate_salt} AS guest_lane")
        .selectExpr("*", "explode(sequence(0, home_lanes - 1)) AS row")
        .selectExpr("*", "home AND row = home_lane AS resident")
        .selectExpr(
            "*",
            "explode(IF(resident, sequence(0, guest_lanes - 1), array(guest_lane))) AS column",
        )
        .selectExpr(
            "xxhash64(anchor, row, column) AS tile", "resident", "node", "fingerprint"
        )
        .repartition(shuffle_tasks(nodes), "tile")
        .sortWithinPartitions("tile")
    )
    return map_tasks(
        tiles, partial(_find_tile_edges, max_distance), "a bigint, b bigint"
    ).distinct()


def _replicate_to_anchors(nodes: DataFrame, segments: list[Segment]) -> DataFrame:
    """Replicate each node to every ``anchor`` in range, flagging its ``home`` anchor."""
    masks_json = str([segment.routes() for segment in segments])
    masks_sql = f"from_json('{masks_json}', 'array<array<array<bigint>>>')[segment][read.syndrome]"
    segments_sql = ", ".join(segment.reading() for segment in segments)
    return (
        nodes.selectExpr("*", f"posexplode(array({segments_sql})) AS (segment, read)")
        .selectExpr("*", f"posexplode({masks_sql}) AS (place, route)")
        .selectExpr(
            "(read.bits ^ route) * 64 + segment AS anchor", "place = 0 AS home", "*"
        )
    )


def _find_tile_edges(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Compare each tile's home rows with all of its rows, vectorised across many small tiles."""
    for batch in _rebatch_by_tile(batches):
        tile, is_home, node, fingerprint = map(numbers, batch.columns)
        node_ids, node_indices = np.unique(node, return_inverse=True)
        roots = np.arange(len(node_ids))
        home_rows = np.flatnonzero(is_home)
        tile_starts = np.searchsorted(tile, tile[home_rows])
        tile_sizes = np.searchsorted(tile, tile[home_rows], "right") - tile_starts
        for start, stop in slice_by_weight(tile_sizes, _PAIRS_AT_ONCE):
            left = np.repeat(home_rows[start:stop], tile_sizes[start:stop])
            right = concat_ranges(tile_starts[start:stop], tile_sizes[start:stop])
            differing_bits = (fingerprint[left] ^ fingerprint[right]).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= max_distance
            roots = union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        has_parent = node_ids[roots] != node_ids
        yield {"a": node_ids[roots[has_parent]], "b": node_ids[has_parent]}


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile = numbers(rows["tile"])
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending
