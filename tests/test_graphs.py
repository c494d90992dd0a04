"""Tests comparing the hierarchy and connected components operators with naive graph traversal."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.operators.ancestors import nearest_labelled_ancestor
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchy import Hierarchy
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def build_edge_case_parents() -> dict[int, int | None]:
    """Build a node-to-parent mapping that covers hierarchy edge cases.

    Includes a deep chain, a long cycle with a long tail, short cycles, a missing parent and
    random branches.
    """
    rng = Random(5)
    nodes = rng.sample(range(-500, 5000), 700)
    parents = dict(zip(nodes, nodes[1:450]))
    parents[nodes[299]] = None
    parents[nodes[420]] = nodes[380]
    parents[nodes[425]] = nodes[425]
    parents[nodes[430]] = nodes[429]
    parents[nodes[449]] = 99_999
    for index in range(450, 700):
        parents[nodes[index]] = nodes[
            rng.choice([400, rng.randrange(index), index - 1])
        ]
    return parents


PARENTS = build_edge_case_parents()


def find_ancestor_chain(node: int) -> list[int]:
    visited = {}
    while node in PARENTS and node not in visited:
        visited[node] = None
        node = PARENTS[node]
    return list(visited)


def find_cycle(node: int) -> list[int]:
    chain = find_ancestor_chain(node)
    next_node = PARENTS[chain[-1]]
    return chain[chain.index(next_node) :] if next_node in chain else []


@pytest.fixture(scope="module")
def hierarchy(spark):
    return Hierarchy(
        literal_table(spark, PARENTS.items(), "node bigint, parent bigint")
    )


def test_chains_end_at_root_or_in_cycle(hierarchy):
    def build_expected_row(node):
        if cycle := find_cycle(node):
            return node, None, None, min(cycle)
        return (
            node,
            find_ancestor_chain(node)[-1],
            len(find_ancestor_chain(node)) - 1,
            None,
        )

    assert_rows(hierarchy.chains(), map(build_expected_row, PARENTS))


def test_cycle_members_exclude_descendants_outside_cycle(hierarchy):
    expected = [
        (node, min(find_cycle(node))) for node in PARENTS if node in find_cycle(node)
    ]
    assert_rows(hierarchy.loop_members(), expected)


def test_subtree_sums_count_each_node_once(spark, hierarchy):
    expected_sums = Counter()
    for node in PARENTS:
        expected_sums.update(dict.fromkeys(find_ancestor_chain(node), node))
    weights_df = literal_table(
        spark, zip(PARENTS, PARENTS), "node bigint, weight bigint"
    )
    assert_rows(hierarchy.subtree_sums(weights_df), expected_sums.items())


def test_nearest_ancestor_with_many_duplicate_labels(spark):
    rng = Random(6)
    labels = {
        node: rng.choice([0, rng.randrange(5), rng.randrange(200)]) for node in PARENTS
    }
    queries = {
        (node, label)
        for node in PARENTS
        for label in (
            0,
            labels[node],
            labels[find_ancestor_chain(node)[-1]],
            rng.randrange(200),
        )
    }
    expected = []
    for node, label in queries:
        ancestors = enumerate(find_ancestor_chain(node)[1:], start=1)
        expected += [
            (node, label, ancestor, hops)
            for hops, ancestor in ancestors
            if labels[ancestor] == label
        ][:1]

    edges = [(node, parent, labels[node]) for node, parent in PARENTS.items()]
    result_df = nearest_labelled_ancestor(
        literal_table(spark, edges, "node bigint, parent bigint, label int"),
        literal_table(spark, queries, "node bigint, label int"),
    )
    assert_rows(result_df, expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(7)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 700) for leaf in range(400, 600)],
        *[(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)],
        *[(-1, -1), (2000, 2001), (2001, 2000)],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )
