"""Bin packing on a histogram of item sizes: Martello-Toth reduction followed by best-fit decreasing.

Items of the same size are interchangeable, so a solution is a list of patterns, each with the number of bins
that use it. Time and memory depend on the bin capacity rather than the number of items.

S. Martello and P. Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` bins, with their ``items`` given as ``(size, count)`` pairs."""

    items: tuple[tuple[int, int], ...]
    bins: int

    @property
    def load(self) -> int:
        return sum(size * count for size, count in self.items)


class _RemainingItems:
    """A sorted multiset of the item sizes not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {size: count for size, count in counts.items() if count}
        self.sizes = sorted(self.counts)

    def add(self, size: int, count: int) -> None:
        """Add items of the given size, or remove them if ``count`` is negative."""
        if size not in self.counts:
            insort(self.sizes, size)
        self.counts[size] = self.counts.get(size, 0) + count
        if not self.counts[size]:
            del self.counts[size], self.sizes[bisect_left(self.sizes, size)]

    def smallest(self, n_items: int, above: int = 0) -> list[int]:
        start = bisect_right(self.sizes, above)
        items = (
            size
            for size in self.sizes[start : start + n_items]
            for _ in range(self.counts[size])
        )
        return list(islice(items, n_items))

    def largest(self, max_size: int) -> int:
        """Return the largest remaining size up to ``max_size``, or 0 if there is none."""
        index = bisect_right(self.sizes, max_size)
        return self.sizes[index - 1] if index else 0

    def partner(self, size: int, space: int) -> int:
        """Return the largest other item, up to ``size``, that fits with it in ``space``, or 0 if there is none."""
        return self.largest(
            min(space - size, size if self.counts[size] > 1 else size - 1)
        )

    def any_fit(self, n_items: int, space: int, above: int = 0) -> bool:
        items = self.smallest(n_items, above)
        return len(items) == n_items and sum(items) <= space


def _find_dominant_completion(
    remaining: _RemainingItems, space: int
) -> list[int] | None:
    """Find a dominant set of at most two items that fits in ``space``, or return None if dominance is unproven.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct item of A.
    Swapping them never exceeds a bin's capacity, so some optimal packing contains the dominant set.
    """
    first = remaining.largest(space)
    if not first:
        return []
    if first == space or not remaining.any_fit(2, space):
        return [first]
    if remaining.any_fit(3, space):
        return None
    if second := remaining.partner(first, space):
        return None if remaining.any_fit(2, space, above=second) else [first, second]
    pairs = (
        (size, remaining.partner(size, space))
        for size in remaining.sizes[: bisect_left(remaining.sizes, first)]
    )
    return (
        None
        if any(other and size + other > first for size, other in pairs)
        else [first]
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bin patterns that can be fixed without losing optimality, and the remaining item counts.

    Removing items only removes alternatives, so a dominant set stays dominant while its sizes are available, and
    all its copies are fixed at once. Each pattern therefore exhausts a size or leaves too few for another bin.
    """
    remaining = _RemainingItems(counts)
    fixed_patterns = []
    while True:
        n_fixed_before = len(fixed_patterns)
        for size in remaining.sizes[::-1]:
            while size in remaining.counts:
                remaining.add(size, -1)
                completion = _find_dominant_completion(remaining, capacity - size)
                remaining.add(size, 1)
                if completion is None:
                    break
                items = Counter([size, *completion])
                n_bins = min(
                    remaining.counts[item_size] // count
                    for item_size, count in items.items()
                )
                fixed_patterns.append(BinPattern(tuple(items.items()), n_bins))
                for item_size, count in items.items():
                    remaining.add(item_size, -count * n_bins)
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, remaining.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Identical bins are filled in one step."""
    patterns_by_space: list[tuple[int, BinPattern]] = [
        (capacity, BinPattern((), sum(counts.values())))
    ]
    for size in sorted(counts, reverse=True):
        n_remaining = counts[size]
        while n_remaining:
            space, pattern = patterns_by_space.pop(
                bisect_left(patterns_by_space, (size,))
            )
            # The chosen bin remains the best fit until it cannot hold another item of this size.
            per_bin = min(space // size, n_remaining)
            n_bins = min(pattern.bins, n_remaining // per_bin)
            insort(
                patterns_by_space,
                (
                    space - size * per_bin,
                    BinPattern((*pattern.items, (size, per_bin)), n_bins),
                ),
            )
            if n_bins < pattern.bins:
                insort(
                    patterns_by_space,
                    (space, BinPattern(pattern.items, pattern.bins - n_bins)),
                )
            n_remaining -= per_bin * n_bins
    return [pattern for _, pattern in patterns_by_space if pattern.items]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the given number of items of each size."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)


class SlotRange(NamedTuple):
    """An assignment of same-size items ranked in [first_rank, end_rank) to consecutive bins, ``per_bin`` in each."""

    size: int
    first_rank: int
    end_rank: int
    per_bin: int
    first_bin: int
    first_offset: int


def assign_slots(patterns: list[BinPattern]) -> Iterator[SlotRange]:
    """Yield slot ranges that map each item's size and rank to a bin and offset."""
    assigned, first_bin = Counter(), 0
    for pattern in patterns:
        offset = 0
        for size, per_bin in pattern.items:
            yield SlotRange(
                size,
                assigned[size],
                assigned[size] + per_bin * pattern.bins,
                per_bin,
                first_bin,
                offset,
            )
            assigned[size] += per_bin * pattern.bins
            offset += size * per_bin
        first_bin += pattern.bins
