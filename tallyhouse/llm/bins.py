"""Bin packing within one task: best-fit decreasing, then exchanges between underfull bins."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby, islice

Bin = list[int]
ItemGroup = tuple[int, ...]


def pack_best_fit_decreasing(
    groups: Iterable[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Put each group of items, largest first, into the bin where it leaves the least free space."""
    bins, bins_by_free_space = [], defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n units of free space.
    )
    sized_groups = [(sum(sizes[item] for item in group), group) for group in groups]
    for size, group in sorted(sized_groups, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.extend(group)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def improve_by_swaps(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins while doing so increases the sum of squared loads.

    An exchange moves one or two items, or swaps one or two for one or two. Each shifts load to a
    fuller bin, which concentrates the free space in fewer bins until those are empty.
    """
    loads = [sum(sizes[item] for item in items) for items in bins]
    min_bins = -(-sum(loads) // capacity)
    while sum(map(bool, loads)) > min_bins and _run_exchange_pass(
        bins, loads, sizes, capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(
    bins: list[Bin], loads: list[int], sizes: Sequence[int], capacity: int
) -> bool:
    """Apply each underfull bin's best exchange, fullest first. Return whether any bin changed."""
    underfull = [index for index, load in enumerate(loads) if 0 < load < capacity]
    underfull.sort(key=loads.__getitem__, reverse=True)
    subsets = {index: _subsets_by_total_size(bins[index], sizes) for index in underfull}

    # Index donor bins by the subset sizes they can supply. The emptiest is best and comes last.
    donors_by_size = defaultdict(list)
    for index in underfull:
        for size in subsets[index]:
            donors_by_size[size].append(index)
    donor_sizes = sorted(donors_by_size)

    visited, changed = set(), False
    for receiver in underfull:
        if receiver in visited:
            continue
        visited.add(receiver)
        best = (0,)
        free_space = capacity - loads[receiver]
        for out_size in subsets[receiver]:
            feasible_sizes = donor_sizes[
                bisect_right(donor_sizes, out_size) : bisect_right(
                    donor_sizes, out_size + free_space
                )
            ]
            for in_size in feasible_sizes:
                candidates = donors_by_size[in_size]
                while candidates and candidates[-1] in visited:
                    candidates.pop()
                if candidates:
                    donor, delta = candidates[-1], in_size - out_size
                    gain = delta * (loads[receiver] + delta - loads[donor])
                    best = max(best, (gain, donor, out_size, in_size))
        if best[0]:
            _, donor, out_size, in_size = best
            for source, target, size in (
                (receiver, donor, out_size),
                (donor, receiver, in_size),
            ):
                for item in subsets[source][size]:
                    bins[source].remove(item)
                    bins[target].append(item)
                loads[source] -= size
                loads[target] += size
            visited.add(donor)
            changed = True
    return changed


def _subsets_by_total_size(items: Bin, sizes: Sequence[int]) -> dict[int, ItemGroup]:
    """Map each total size reachable with at most two items to one subset with that total."""
    size_groups = groupby(sorted(items, key=sizes.__getitem__), sizes.__getitem__)
    candidates = [item for _, group in size_groups for item in islice(group, 2)]
    singles = {sizes[item]: (item,) for item in candidates}
    pairs = {sizes[a] + sizes[b]: (a, b) for a, b in combinations(candidates, 2)}
    return {**singles, **pairs, 0: ()}
