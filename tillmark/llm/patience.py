"""Patience diff: align two sequences on items that are unique in both, then repeat on the gaps between them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence

Match = tuple[int, int]


def _unique_positions(items: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in span:
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: Iterable[Match]) -> list[Match]:
    """Find the longest subsequence with increasing right index by patience sorting. Input is sorted by left index."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Return index pairs of matching items, in ascending order on both sides."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_span
                and right_span
                and left[left_span[end]] == right[right_span[end]]
            ):
                matches.append((left_span[end], right_span[end]))
                left_span = left_span[rest]
                right_span = right_span[rest]
        left_unique, right_unique = _unique_positions(
            left, left_span
        ), _unique_positions(right, right_span)
        anchors = _longest_increasing_subsequence(
            (pos, right_unique[item])
            for item, pos in left_unique.items()
            if item in right_unique
        )
        if anchors:
            matches += anchors
            bounds = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable], seeds: Iterable[Match] = ()
) -> list[range]:
    """Return the ranges of ``left`` that align with a contiguous range of ``right``.

    A diff preserves order and uses each item once, so it misses moved or duplicated blocks. ``seeds`` are matches
    known in advance; any that the diff misses are extended into separate blocks.
    """
    blocks, covered = [], set()
    for left_pos, right_pos in [*patience_matches(left, right), *seeds]:
        offset, start, stop = right_pos - left_pos, left_pos, left_pos
        if (left_pos, offset) in covered:
            continue
        while (
            min(start, start + offset) > 0
            and left[start - 1] == right[start - 1 + offset]
        ):
            start -= 1
        while (
            stop < min(len(left), len(right) - offset)
            and left[stop] == right[stop + offset]
        ):
            stop += 1
        blocks.append(range(start, stop))
        covered.update((pos, offset) for pos in blocks[-1])
    return blocks
