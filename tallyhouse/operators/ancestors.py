"""Find the nearest ancestor with a given label, without path traversal or a self-join on label.

Nodes are numbered depth first, so each subtree occupies a contiguous interval of positions.
Intervals with the same label are nested or disjoint, and the nearest ancestor is the innermost
interval containing the query node's position. Two ordered scans find it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by

from tallyhouse.operators.hierarchy import SUM, Hierarchy
from tallyhouse.operators.joins import HotKeys, union_all
from tallyhouse.operators.ordering import lag_non_null, running_sum, scan_groups
from tallyhouse.sources.folders import materialize

# Sort order of events at the same position. A node's probe comes before its own interval opens.
_CLOSE, _ASK_ABOVE, _OPEN, _ASK_FROM = range(4)


def nearest_labelled_ancestor(links: DataFrame, queries: DataFrame) -> DataFrame:
    """Resolve distinct ``queries`` (node, label) against ``links`` (node, parent, label).

    Returns node, label, ``ancestor`` and ``distance`` where an ancestor other than the node
    itself has the label. A cycle is followed until a node would be revisited.
    """
    tree = materialize(_number_depth_first(links))
    intervals = tree.select("root", "label", "node", "depth", "position", "size")
    opens = intervals.withColumn("event", lit(_OPEN))
    closes = intervals.withColumns(
        {"event": lit(_CLOSE), "position": expr("position + size")}
    )
    events = union_all([opens, closes, _build_ancestor_probes(tree, queries)]).drop(
        "size"
    )
    nesting_delta = expr(
        f"CASE event WHEN {_OPEN} THEN 1 WHEN {_CLOSE} THEN -1 ELSE 0 END"
    )
    order_by = ["position", "event", "node"]
    nested = scan_groups(
        events, ["root", "label"], order_by, nesting=running_sum(nesting_delta)
    )

    open_node = expr(f"IF(event = {_OPEN}, struct(node, depth), NULL)")
    enclosed = nested.where(f"nesting > 0 AND event != {_CLOSE}")
    return (
        scan_groups(
            enclosed,
            ["root", "label", "nesting"],
            order_by,
            innermost=lag_non_null(open_node),
        )
        .where(f"event != {_OPEN} AND innermost.node != node")
        .withColumn("distance", expr("depth - innermost.depth"))
        .groupBy("node", "label")
        .agg(
            min_by("innermost.node", "distance").alias("ancestor"),
            F.min("distance").alias("distance"),
        )
    )


def _number_depth_first(links: DataFrame) -> DataFrame:
    """Return each node's root, depth, preorder position and subtree size.

    A cycle is broken at its smallest node, which becomes a root and keeps its original parent in
    ``cut_parent``. Nodes on a cycle take the size of their whole tree, which sorts them last among
    their siblings and extends their intervals to the end of the tree.
    """
    hierarchy = Hierarchy(links)
    sizes = hierarchy.subtree_sums(links.selectExpr("node", "1L AS size"))
    forest = (
        links.join(sizes, "node")
        .join(hierarchy.chains(), "node")
        .selectExpr(
            "node",
            "label",
            "size",
            "IF(node = loop, NULL, parent) AS parent",
            "IF(node = loop, parent, NULL) AS cut_parent",
        )
    )
    siblings = scan_groups(
        forest, ["parent"], ["size", "node"], taken=running_sum("size")
    )
    offsets = materialize(siblings.withColumn("position", expr("taken - size + 1")))
    return (
        Hierarchy(offsets, position=SUM).chains().join(offsets.drop("position"), "node")
    )


def _build_ancestor_probes(tree: DataFrame, queries: DataFrame) -> DataFrame:
    """Build a probe event at each query node, and another at ``cut_parent`` for broken cycles."""
    cut_parents = tree.where("cut_parent IS NOT NULL").selectExpr("cut_parent AS node")
    cut_positions = tree.join(cut_parents, "node").selectExpr(
        "root", "struct(position, depth) AS far"
    )
    positions = tree.select("node", "root", "position", "depth")
    positions = HotKeys(positions, "root", "node").lookup(cut_positions, "left")
    probes = f"""inline(array(
        struct(position, {_ASK_ABOVE} AS event, depth),
        struct(far.position, {_ASK_FROM} AS event, depth + 1 + far.depth AS depth)
    ))"""
    return (
        HotKeys(queries, "node", "label")
        .lookup(positions)
        .selectExpr("root", "label", "node", probes)
        .where("position IS NOT NULL")
    )
