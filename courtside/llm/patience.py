"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Given ``matches`` sorted by left position, return the longest subsequence with increasing right positions."""
    pile_tops, backpointers = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        backpointers[pile : pile + 1] = [
            (match, backpointers[pile - 1] if pile else None)
        ]
    subsequence = []
    node = backpointers[-1] if backpointers else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the position pairs of equal items matched by patience diff, in increasing order on both sides.

    Items that are unique on both sides serve as anchors. Each gap between anchors is aligned the same way, since
    more items may be unique within it. A gap with no anchors is aligned by its common prefix and suffix.
    """
    matches = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        gap_start, gap_end = gaps.pop()
        (i, j), (left_end, right_end) = gap_start, gap_end
        left_unique, right_unique = _unique_positions(
            left, i + 1, left_end
        ), _unique_positions(right, j + 1, right_end)
        if anchors := _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        ):
            matches += anchors
            gaps += pairwise([gap_start, *anchors, gap_end])
            continue
        while i + 1 < left_end and j + 1 < right_end and left[i + 1] == right[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while (
            i + 1 < left_end
            and j + 1 < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
    return sorted(matches)


def common_blocks(matches: Sequence[Match]) -> Iterator[list[int]]:
    """Yield the left positions of each run of ``matches`` that is contiguous on both sides."""
    for _, run in groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        yield [pos for _, (pos, _) in run]
