"""Connected components by repeated graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.hierarchy import Hierarchy
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``edges`` (a, b) with the smallest id in its ``component``.

    Each node takes its smallest neighbour as its parent, if smaller than itself. The resulting
    trees are contracted to their roots, and the contracted graph is solved recursively. Every node
    merges with another within two rounds, so the number of rounds is logarithmic in the size of the
    largest component. High-degree nodes only pass through a min aggregation and salted joins.
    """
    links = (
        edges.selectExpr("explode(array(a, b)) AS node", "least(a, b) AS parent")
        .groupBy("node")
        .agg(expr("nullif(min(parent), node) AS parent"))
    )
    roots = Hierarchy(links).chains().select("node", "root")
    edge_roots = HotKeys(edges, "a", "b").lookup(roots.toDF("a", "root_a"))
    edge_roots = HotKeys(edges, "b", "a").lookup(
        roots.toDF("b", "root_b"), rows=edge_roots
    )
    contracted_edges = materialize(
        edge_roots.where("root_a != root_b")
        .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        .distinct()
    )
    if contracted_edges.isEmpty():
        return roots.toDF("node", "component")
    root_components = connected_components(contracted_edges).toDF("root", "component")
    labelled = HotKeys(roots, "root", "node").lookup(root_components, "left")
    return labelled.selectExpr("node", "coalesce(component, root) AS component")
