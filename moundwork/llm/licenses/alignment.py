"""Alignment of two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) position pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence is
    kept. The gaps between anchors are aligned the same way, since words that repeat overall are often unique in a gap.
    A gap with no such words falls back to matching its common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        template_index = _unique_positions(template, right)
        candidates = [
            (i, template_index[word])
            for word, i in _unique_positions(text, left).items()
            if word in template_index
        ]
        anchors = longest_increasing_subsequence(candidates) or _match_common_ends(
            text, template, left, right
        )
        if not anchors:
            continue
        pairs += anchors
        boundaries = [
            (left.start - 1, right.start - 1),
            *anchors,
            (left.stop, right.stop),
        ]
        for lower, upper in zip(boundaries, boundaries[1:]):
            gap = (range(lower[0] + 1, upper[0]), range(lower[1] + 1, upper[1]))
            if all(gap):
                gaps.append(gap)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_positions(
    words: Sequence[Hashable], search_range: range
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for position in search_range:
        positions[words[position]] = None if words[position] in positions else position
    return {
        word: position for word, position in positions.items() if position is not None
    }


def _match_common_ends(
    text: Sequence[Hashable], template: Sequence[Hashable], left: range, right: range
) -> list[Pair]:
    for end in (0, -1):
        if left and right and text[left[end]] == template[right[end]]:
            return [(left[end], right[end])]
    return []
