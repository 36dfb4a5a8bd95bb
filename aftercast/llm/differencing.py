"""Partition items into load-balanced windows with Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence

# A window's total load and the indices of its items.
Window = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition all items into at most ``num_windows`` windows, sorted by ascending load.

    Each item starts as a partial partition with one non-empty window. The two most imbalanced
    partitions are repeatedly merged until one remains, pairing high-load windows with low-load
    ones so that the imbalances cancel. Empty windows are not stored.
    """
    heap = [(-size, idx, [(size, [idx])]) for idx, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, idx, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = (
            _merge_partitions(left, right, num_windows)
            if len(left) >= len(right)
            else _merge_partitions(right, left, num_windows)
        )
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], idx, merged))
    return heap[0][2] if heap else []


def _merge_partitions(
    larger: list[Window], smaller: list[Window], num_windows: int
) -> list[Window]:
    """Merge ``smaller`` into ``larger`` in place, pairing windows in opposite load order.

    The highest-load windows pair with the other partition's empty windows and stay unchanged.
    """
    num_pairs = max(len(larger) + len(smaller) - num_windows, 0)
    combined = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in zip(
            larger, reversed(smaller[:num_pairs])
        )
    ]
    del larger[:num_pairs]
    for window in combined + smaller[num_pairs:]:
        insort(larger, window)
    return larger


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of at most ``capacity`` and return each window's item indices.

    Starts from the lower bound on the window count. While any balanced window exceeds the
    capacity, adds enough windows to hold the overflow and partitions again.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"every size must be 1 to {capacity}")
    windows, num_windows, overflow = [], 0, sum(sizes)
    while overflow:
        num_windows += -(-overflow // capacity)
        windows = partition_balanced(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return [sorted(items) for _, items in windows]
