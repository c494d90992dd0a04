"""Connected components of many small, dense clusters, in a few passes of one shuffle each.

Nodes are hash-partitioned. Each task runs union-find over all edges of one partition and
replaces them with shortcut edges (after Park et al., "Partition Aware Connected Component
Computation in Distributed Systems", 2016). Only one node per partition links to a cluster's root,
so even a cluster with a third of all nodes stays distributed across all tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Batches, Columns, map_groups, numbers
from tallyhouse.sources.folders import materialize

EDGES_PER_PARTITION = 1 << 18


def find_clusters(
    edges: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each ``node`` of undirected ``edges`` (a, b) with the lowest id in its ``component``."""
    edges = materialize(edges.selectExpr("a", "b", "least(a, b) AS lowest"))
    parts = max(
        edges.count() // links_per_part,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    endpoint_partitions = (
        f"array_distinct(array(pmod(hash_a, {parts}), pmod(hash_b, {parts})))"
    )
    schema = "a bigint, b bigint, lowest bigint, own boolean, settled boolean"
    while True:
        hashed = edges.selectExpr(
            "a", "b", "lowest", "xxhash64(a) hash_a", "xxhash64(b) hash_b"
        )
        partitioned = hashed.selectExpr("*", f"explode({endpoint_partitions}) AS part")
        edges = materialize(
            map_groups(partitioned, "part", partial(_contract_edges, parts), schema)
        )
        if edges.where("NOT settled").isEmpty():
            return edges.where("own").selectExpr("b AS node", "lowest AS component")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` maps each element to the lowest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(parts: int, batches: Batches) -> Iterator[Columns]:
    """Link each node ``b`` to its cluster's leader in its partition, and each leader to the root.

    Leaders are chosen by lowest hash, so a chain of increasing ids is not a worst case. A partition
    has converged (``settled``) when every cross-partition edge already has the lowest label known
    locally.
    """
    edges = pa.Table.from_batches(list(batches))
    endpoints, hashes = (
        np.append(numbers(edges[f"{prefix}a"]), numbers(edges[f"{prefix}b"]))
        for prefix in ("", "hash_")
    )
    hashes, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, partition_ids, (left, right) = (
        endpoints[first_indices],
        hashes % parts,
        np.split(node_indices, 2),
    )
    roots = union_sets(np.arange(len(nodes)), left, right)

    edge_labels = numbers(edges["lowest"])
    min_labels = nodes.copy()
    np.minimum.at(min_labels, roots[left], edge_labels)
    is_stale = (edge_labels != min_labels[roots[left]]) & (
        partition_ids[left] != partition_ids[right]
    )

    _, leaders, groups = np.unique(
        roots * parts + partition_ids, return_index=True, return_inverse=True
    )
    parents = leaders[groups]
    parents[leaders] = roots[leaders]
    yield {
        "a": nodes[parents],
        "b": nodes,
        "lowest": min_labels[roots],
        "own": partition_ids == edges["part"][0].as_py(),
        "settled": np.full(len(nodes), not is_stale.any()),
    }
