"""Bin packing on a histogram of item sizes: dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so each step processes identical bins as a group. Running time
and output size are bounded by the bin capacity, regardless of the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinGroup:
    """A group of ``count`` identical bins, each holding ``items`` given as (size, quantity) pairs."""

    items: tuple[tuple[int, int], ...]
    count: int
    load: int = 0

    def taking(self, size: int, quantity: int, count: int) -> BinGroup:
        """Return a group of ``count`` of these bins, each with ``quantity`` more items of the given size."""
        return BinGroup(
            (*self.items, (size, quantity)) if quantity else self.items,
            count,
            self.load + size * quantity,
        )


def pack_bins(counts: np.ndarray) -> list[BinGroup]:
    """Pack ``counts[size]`` items of each size (starting at 1) into bins of capacity ``len(counts) - 1``."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    return fixed_bins + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Fix bins of up to three items that are part of some optimal packing (Martello and Toth 1990).

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct item
    of A. A set that dominates every feasible set containing the same item is fixed permanently. It remains
    dominant as items are removed, so it is fixed as many times as the counts allow. Returns the fixed bins
    and the remaining counts.
    """
    counts = counts.copy()
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (other_sizes := _find_dominant_set(counts, size)) is not None
            ):
                sizes, quantities = np.unique([size, *other_sizes], return_counts=True)
                num_bins = int((counts[sizes] // quantities).min())
                counts[sizes] -= num_bins * quantities
                items = tuple(
                    zip(sizes[::-1].tolist(), quantities[::-1].tolist(), strict=True)
                )
                fixed_bins.append(BinGroup(items, num_bins, size + sum(other_sizes)))
                changed = True
    return fixed_bins, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    capacity = len(counts) - 1
    sorted_groups: list[BinGroup] = []

    def get_free_space(group: BinGroup) -> int:
        return capacity - group.load

    for size in np.flatnonzero(counts)[::-1].tolist():
        unassigned = int(counts[size])
        while unassigned:
            index = bisect_left(sorted_groups, size, key=get_free_space)
            best = (
                sorted_groups.pop(index)
                if index < len(sorted_groups)
                else BinGroup((), unassigned)
            )
            # A bin that receives an item remains the best fit for this size until no more fit.
            per_bin = get_free_space(best) // size
            n_full = min(best.count, unassigned // per_bin)
            remainder = unassigned - n_full * per_bin if n_full < best.count else 0
            n_partial = min(remainder, 1)
            for quantity, count in (
                (per_bin, n_full),
                (remainder, n_partial),
                (0, best.count - n_full - n_partial),
            ):
                if count and (group := best.taking(size, quantity, count)).items:
                    insort(sorted_groups, group, key=get_free_space)
            unassigned -= n_full * per_bin + remainder
    return sorted_groups


def _find_dominant_set(counts: np.ndarray, size: int) -> list[int] | None:
    """Return the sizes that form a dominant set with one item of ``size``, or None if none is provably dominant."""
    free_space = len(counts) - 1 - size
    available_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    # The dominance checks need at most three items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == free_space:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest item of equal or greater size that still fits.
    pair_indices = np.searchsorted(candidates, free_space - candidates, "right") - 1
    has_pair = pair_indices > np.arange(len(candidates))
    smaller = candidates[has_pair]
    larger = candidates[pair_indices[has_pair]]
    undominated_sizes = smaller[smaller + larger > largest]
    if not len(undominated_sizes):
        return [largest]
    if largest + undominated_sizes.max() <= free_space:
        return [largest, int(undominated_sizes.max())]
    return None
