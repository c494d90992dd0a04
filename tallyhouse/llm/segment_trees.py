"""Hash-consed segment trees over counts, for summing leaf-wise costs between pairs of trees."""

from collections.abc import Callable

import numpy as np

from tallyhouse.llm.batches import factorize

# Sentinel count for the leaves that pad a tree to a power of two. Padding has zero cost.
_PADDING = -1

# Worst-case number of leaf pairs held by one traversal, assuming no duplicates.
_LEAF_BATCH_SIZE = 1 << 21

CostFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SegmentForest:
    """One segment tree per row of ``counts``, with identical subtrees shared across the forest.

    Node ids are assigned per level. ``leaves`` holds the count of each leaf, and each entry of
    ``levels`` holds the two child ids of every node at that level, bottom-up to the ``roots``.
    """

    def __init__(self, counts: np.ndarray):
        num_trees, width = counts.shape
        self.width = 1 << max(width - 1, 0).bit_length()
        padded = np.full((num_trees, self.width), _PADDING)
        padded[:, :width] = counts
        self.leaves, nodes = factorize(padded.ravel())
        self.levels: list[np.ndarray] = []
        while len(nodes) > num_trees:
            children, nodes = factorize(nodes[0::2] << 32 | nodes[1::2])
            self.levels.append(np.column_stack(np.divmod(children, 1 << 32)))
        self.roots = nodes

    def compare(
        self,
        first: np.ndarray,
        second: np.ndarray,
        cost_keys: np.ndarray,
        cost_fn: CostFunction,
    ) -> np.ndarray:
        """Sum ``cost_fn(cost_key, count_a, count_b)`` over the aligned leaves of each tree pair.

        Both trees are traversed together, level by level. Node pairs with the same cost key are
        deduplicated within and across tree pairs, so each is visited and evaluated only once.
        """

        def visit(
            height: int, cost_key: np.ndarray, node_a: np.ndarray, node_b: np.ndarray
        ):
            nodes = self.levels[height - 1] if height else self.leaves
            distinct, inverse = factorize(
                (cost_key * len(nodes) + node_a) * len(nodes) + node_b
            )
            cost_key, pair = np.divmod(distinct, len(nodes) ** 2)
            node_a, node_b = (
                nodes[node_ids] for node_ids in np.divmod(pair, len(nodes))
            )
            if height == 0:
                costs = np.zeros(len(distinct), np.int64)
                is_valid = node_a != _PADDING
                costs[is_valid] = cost_fn(
                    cost_key[is_valid], node_a[is_valid], node_b[is_valid]
                )
            else:
                child_costs = visit(
                    height - 1, np.repeat(cost_key, 2), node_a.ravel(), node_b.ravel()
                )
                costs = child_costs[0::2] + child_costs[1::2]
            return costs[inverse]

        sums = np.zeros(len(first), np.int64)
        step = _LEAF_BATCH_SIZE // self.width + 1
        for batch in (
            slice(start, start + step) for start in range(0, len(first), step)
        ):
            roots = self.roots[first[batch]], self.roots[second[batch]]
            sums[batch] = visit(len(self.levels), cost_keys[batch], *roots)
        return sums
