"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are candidate anchors, and their longest common
    subsequence is kept. The gaps between anchors are aligned in the same way, since a word that is
    common overall is often unique within a gap. A gap with no anchor falls back to matching its
    common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        template_index = _unique_word_positions(template, template_range)
        shared = [
            (n, template_index[w])
            for w, n in _unique_word_positions(text, text_range).items()
            if w in template_index
        ]
        anchors = longest_increasing(shared) or _match_prefix_and_suffix(
            text, text_range, template, template_range
        )
        if anchors:
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            adjacent_bounds = zip(bounds, bounds[1:])
            new_gaps = (
                (range(a[0] + 1, b[0]), range(a[1] + 1, b[1]))
                for a, b in adjacent_bounds
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, given pairs sorted by the first."""
    pile_tops: list[int] = []
    backpointers: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile + 1 : pile + 2] = [(pair, backpointers[pile])]
    subsequence, node = [], backpointers[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[n]: n for n in positions if counts[words[n]] == 1}


def _match_prefix_and_suffix(
    text: Sequence[str],
    text_range: range,
    template: Sequence[str],
    template_range: range,
) -> list:
    def match_prefix(text_positions: range, template_positions: range) -> list[Pair]:
        matched = []
        for pair in zip(text_positions, template_positions):
            if text[pair[0]] != template[pair[1]]:
                break
            matched.append(pair)
        return matched

    prefix = match_prefix(text_range, template_range)
    return (
        prefix
        + match_prefix(
            text_range[len(prefix) :][::-1], template_range[len(prefix) :][::-1]
        )[::-1]
    )
