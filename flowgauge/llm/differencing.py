"""Karmarkar-Karp multiway partitioning for a single bounded batch of sequence lengths."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from math import ceil
from operator import itemgetter
from typing import NamedTuple


class Part(NamedTuple):
    """A slice of ``length`` tokens at offset ``skipped`` in the sequence at batch index ``item``."""

    item: int
    skipped: int
    length: int


def balance(lengths: Sequence[int], n_windows: int) -> list[list[int]]:
    """Partition the indices of ``lengths`` into up to ``n_windows`` windows with near-equal sums.

    Each length starts as a partial partition whose other windows are empty. The two most imbalanced
    partitions are repeatedly merged until one remains. Each merge pairs the fullest window of one
    with the emptiest of the other so that their imbalances cancel.
    """
    heap = [
        (-length, index, [(length, [index])]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Empty windows are implicit, so only the smallest windows of each list need pairing.
        n_pairs = max(len(left) + len(right) - n_windows, 0)
        left_split = len(left) - n_pairs
        right_split = len(right) - n_pairs
        pairs = zip(left[left_split:], reversed(right[right_split:]))
        merged = (
            left[:left_split]
            + right[:right_split]
            + [(a[0] + b[0], a[1] + b[1]) for a, b in pairs]
        )
        merged.sort(key=itemgetter(0), reverse=True)
        min_load = merged[-1][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[0][0], partition_id, merged))
    return [indices for _, _, partition in heap for _, indices in partition]


def fill_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Pack sequences into windows of at most ``capacity`` tokens. No length may exceed that limit.

    Starts with the minimum window count and adds one whenever a balanced window overflows. Some
    inputs pack poorly, such as many lengths just over half the capacity. Once another window would
    exceed the ``max_padding`` ratio, the overflow is split off and moved to windows with free space.
    """
    parts = [Part(item, 0, length) for item, length in enumerate(lengths)]
    full_windows = [[part] for part in parts if part.length == capacity]
    parts = [part for part in parts if part.length < capacity]
    total_tokens = sum(part.length for part in parts)
    n_windows = ceil(total_tokens / capacity)
    while True:
        assignments = balance([part.length for part in parts], n_windows)
        windows = [[parts[index] for index in indices] for indices in assignments]
        if all(_count_window_tokens(window) <= capacity for window in windows):
            return full_windows + windows
        if total_tokens < (n_windows + 1) * capacity * (1 - max_padding):
            return full_windows + _rebalance_windows(windows, capacity)
        n_windows += 1


def _count_window_tokens(window: list[Part]) -> int:
    return sum(part.length for part in window)


def _split_part(part: Part, length: int) -> tuple[Part, Part]:
    remainder = Part(part.item, part.skipped + length, part.length - length)
    return part._replace(length=length), remainder


def _rebalance_windows(windows: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Move each window's overflow to the least-loaded windows, longest part first."""
    overflow_parts: list[Part] = []
    for window in windows:
        window.sort(key=lambda part: -part.length)
        while (excess_tokens := _count_window_tokens(window) - capacity) > 0:
            evicted = window.pop()
            if evicted.length > excess_tokens:
                retained, evicted = _split_part(evicted, evicted.length - excess_tokens)
                window.append(retained)
            overflow_parts.append(evicted)
    load_heap = [
        (_count_window_tokens(window), index) for index, window in enumerate(windows)
    ]
    heapq.heapify(load_heap)
    for part in sorted(overflow_parts, key=lambda part: -part.length):
        while part.length:
            load, index = load_heap[0]
            assigned, part = _split_part(part, min(part.length, capacity - load))
            windows[index].append(assigned)
            heapq.heapreplace(load_heap, (load + assigned.length, index))
    return windows
