"""Hierarchies of any depth, given as an adjacency list with one ``parent`` per ``node``.

A parent may be null or unknown, and paths may lead into cycles. Ancestors are never enumerated,
as that would be quadratic for deep hierarchies. Instead, each node stores aggregates for a segment
of its ancestor path and repeatedly appends the segments above it (pointer jumping). Each pass
processes one row per node, and the number of passes is logarithmic in the depth.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.sources.folders import materialize

# SQL templates that merge a segment's value with the next segment's, which is null at a path's end.
NEAREST = "coalesce({own}, {further})"
FARTHEST = "coalesce({further}, {own})"
LOWEST = "least({own}, {further})"
SUM = "{own} + coalesce({further}, 0)"

# Three jumps quadruple the segment length in each materialised pass.
_JUMPS_PER_PASS = 3


class Hierarchy:
    """Traverses every ancestor path in ``edges_df`` to its root or all the way around its cycle.

    Each keyword names a column of ``edges_df`` to aggregate along the path, starting at the node
    itself, with ``NEAREST``, ``FARTHEST``, ``LOWEST`` or ``SUM``. Only ``NEAREST`` and ``LOWEST``
    are well defined for paths that reach a cycle.
    """

    def __init__(self, edges_df: DataFrame, **aggregations: str):
        self._folded = list(aggregations)
        paths_df = edges_df.selectExpr(
            "node",
            "parent AS ahead",
            "bigint(NULL) AS loop",
            "node AS top",
            "node AS lowest",
            "1L AS length",
            *aggregations,
        )
        aggregations = {
            "top": FARTHEST,
            "lowest": LOWEST,
            "length": SUM,
            **aggregations,
        }
        self._passes = [materialize(_extend_paths(paths_df, aggregations))]
        while (
            not self._passes[-1].where("ahead IS NOT NULL AND loop IS NULL").isEmpty()
        ):
            self._passes.append(
                materialize(_extend_paths(self._passes[-1].drop("stops"), aggregations))
            )

    def chains(self) -> DataFrame:
        """Return each node's aggregates with its ``root`` and ``depth``, or the cycle it reaches.

        The ``loop`` column identifies a cycle by its smallest node ID.
        """
        return self._passes[-1].selectExpr(
            "node",
            "IF(loop IS NULL, top, NULL) AS root",
            "IF(loop IS NULL, length - 1, NULL) AS depth",
            "loop",
            *self._folded,
        )

    def loop_members(self) -> DataFrame:
        """Return ``node`` and ``loop`` for cycle members, excluding nodes that only lead into one.

        All cyclic paths have advanced the same distance, which maps each cycle onto itself.
        """
        cyclic_paths_df = self._passes[-1].where("loop IS NOT NULL")
        return cyclic_paths_df.selectExpr("ahead AS node", "loop").distinct()

    def subtree_sums(self, weights_df: DataFrame) -> DataFrame:
        """Sum each value column of ``weights_df`` over every ``node`` and its descendants.

        The pointer jumps are replayed: in each pass, a node propagates its partial sums to its
        ``stops``, so every weight reaches every ancestor exactly once. All members of a cycle get
        the sum over every node that reaches the cycle.
        """
        value_dtypes = [
            (name, dtype) for name, dtype in weights_df.dtypes if name != "node"
        ]
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in value_dtypes
        ]
        cycle_members_df = self.loop_members()

        sums_df = weights_df
        for pass_df in self._passes:
            joined_df = sums_df.join(pass_df.select("node", "stops"), "node")
            sums_df = (
                joined_df.withColumn("node", explode("stops"))
                .groupBy("node")
                .agg(*sum_exprs)
            )

        cyclic_paths_df = self.chains().where("loop IS NOT NULL").select("node", "loop")
        cycle_sums_df = (
            weights_df.join(cyclic_paths_df, "node").groupBy("loop").agg(*sum_exprs)
        )
        member_sums_df = lookup(cycle_members_df, cycle_sums_df, "loop").drop("loop")
        return sums_df.join(cycle_members_df, "node", "left_anti").unionByName(
            member_sums_df
        )


def _extend_paths(paths_df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    """Append the next few segments to each node's path, recording their start nodes in ``stops``.

    If two segments of a path share a minimum node, they reveal a cycle with that same minimum.

    Pointers converge on a few nodes near the root, which skews the joins. The path is therefore
    built from its far end, so every join uses the same ``ahead`` key, whose hot values are detected
    once and salted.
    """
    merge_exprs = [
        "node",
        "next_ahead AS ahead",
        "coalesce(loop, next_loop, IF(lowest = next_lowest, lowest, NULL)) AS loop",
        "IF(next_node IS NULL, stops, concat(stops, next_stops)) AS stops",
        *[
            template.format(own=name, further=f"next_{name}") + f" AS {name}"
            for name, template in aggregations.items()
        ],
    ]
    extended_df = paths_df = paths_df.withColumn("stops", array("node"))
    hot_keys = HotKeys(paths_df.where("ahead IS NOT NULL"), "ahead", "node")
    next_columns = [f"{name} AS next_{name}" for name in paths_df.columns]
    for _ in range(_JUMPS_PER_PASS):
        joined_df = hot_keys.lookup(
            extended_df.selectExpr("node AS ahead", *next_columns), "left"
        )
        extended_df = joined_df.selectExpr(*merge_exprs).unionByName(
            paths_df.where("ahead IS NULL")
        )
    return extended_df
