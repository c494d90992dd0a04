"""Row-by-row reference implementation of hierarchical priors, to verify the grouped version."""

import numpy as np

from tallyhouse.llm.priors import MAX_STRENGTH, MIN_STRENGTH


def reference_priors(groups: list[tuple], shares: np.ndarray) -> np.ndarray:
    """Compute each row's prior from the nested group keys (coarsest first) and class shares."""
    n_rows, n_classes = shares.shape
    paths = [(*keys, row) for row, keys in enumerate(groups)]
    depths = range(len(paths[0]) + 1)
    group_masks = [
        np.array([[a[:n] == b[:n] for b in paths] for a in paths]) for n in depths
    ]
    sizes = [mask.sum(axis=1, keepdims=True) for mask in group_masks]
    means = [mask @ shares / size for mask, size in zip(group_masks, sizes)]
    n_groups = [len({path[:depth] for path in paths}) for depth in depths]

    def estimate_strength(depth):
        within_var = ((shares - means[depth]) ** 2).sum() / (n_rows - n_groups[depth])
        between_sum_sq = ((means[depth] - means[depth - 1]) ** 2).sum()
        excess = between_sum_sq - (n_groups[depth] - n_groups[depth - 1]) * within_var
        between_var = excess / (n_rows - (sizes[depth] / sizes[depth - 1]).sum())
        return (
            np.clip(within_var / between_var, MIN_STRENGTH, MAX_STRENGTH)
            if excess > 0
            else MAX_STRENGTH
        )

    prior = np.full(shares.shape, 1 / n_classes)
    for depth in depths[:-1]:
        siblings = group_masks[depth] & ~group_masks[depth + 1]
        weight = estimate_strength(depth) if depth else n_classes
        prior = (siblings @ shares + weight * prior) / (
            siblings.sum(axis=1, keepdims=True) + weight
        )
    return prior
