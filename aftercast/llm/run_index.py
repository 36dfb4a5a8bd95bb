"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run ends.

Repetitive text has far fewer runs than bytes, and the samples are enough to locate each suffix's
nearest match (Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded
space"; Boucher et al., "PHONI: streamed matching statistics with multi-genome references").
Each index covers one shard of the corpus and is built within a single task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

END_OF_TEXT = -1


def read_uint64_windows(text: bytes) -> np.ndarray:
    """Read eight bytes at each offset, including the end, as a zero-padded big-endian integer."""
    return np.ndarray(len(text) + 1, ">u8", text + bytes(8), strides=(1,)).astype(
        np.uint64
    )


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array, empty suffix first. Each prefix-doubling step re-sorts only ties."""
    size = len(text) + 1
    rows = np.arange(size)
    # Pack seven bytes and their unpadded length, so the end of text sorts before a zero byte.
    keys = read_uint64_windows(text) >> 8 << 8 | np.minimum(rows[::-1], 7).astype(
        np.uint64
    )
    suffix_array = np.argsort(keys)
    tied = suffix_array.copy()
    keys = keys[suffix_array]
    depth = 7
    rank = np.empty(size, np.int64)
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        rank[tied] = group_ranks
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(unresolved):
            return suffix_array
        rows, tied = rows[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] * size + rank[tied + depth]
        sort_order = np.argsort(keys, kind="stable")
        tied = tied[sort_order]
        keys = keys[sort_order]
        depth = 2 * depth
        suffix_array[rows] = tied


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix array samples of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray


def build_index(text: bytes) -> RunIndex:
    suffix_array = build_suffix_array(text)
    preceding = np.full(len(text) + 1, END_OF_TEXT, np.int16)
    preceding[1:] = np.frombuffer(text, np.uint8)
    bwt = preceding[suffix_array]
    boundaries = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1], [True]]))
    starts, ends = boundaries[:-1], boundaries[1:] - 1
    return RunIndex(
        bwt[starts], np.diff(boundaries), suffix_array[starts], suffix_array[ends]
    )


def compute_matching_statistics(
    index: RunIndex, text: bytes, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their match length, capped at ``limit``.

    The text is processed backwards. Within a run, a suffix and its predecessor are preceded by
    the same byte, so the match grows by one. At the start of a run the match ends and restarts
    at the last sample of the previous run in last-to-first (LF) order. Bytes are compared only
    at these positions, once per run.
    """
    size = len(text) + 1
    last_to_first = np.argsort(index.symbols, kind="stable")
    breaks = (index.first_suffixes[last_to_first] - 1) % size
    predecessor_at = np.full(size, -1)
    predecessor_at[breaks] = np.roll((index.last_suffixes[last_to_first] - 1) % size, 1)

    breaks = np.flatnonzero(predecessor_at[:-1] >= 0)
    predecessors = predecessor_at[breaks]
    segment_lengths = np.diff(breaks, prepend=-1)
    match_ends = breaks + _common_prefix_lengths(text, breaks, predecessors, limit)
    positions = np.arange(len(text))
    pointers = positions + np.repeat(predecessors - breaks, segment_lengths)
    return pointers, np.minimum(
        np.repeat(match_ends, segment_lengths) - positions, limit
    )


def _common_prefix_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limit``."""
    words = read_uint64_windows(text)
    byte_thresholds = np.uint64(256) ** np.arange(8, dtype=np.uint64)
    max_lengths = np.minimum(len(text) - np.maximum(left, right), limit)
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    depth = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + depth] ^ words[right[active_pairs] + depth]
        )
        depth += 8
        lcp[active_pairs] = depth - np.searchsorted(byte_thresholds, diff_bits, "right")
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > depth)
        ]
    return np.minimum(lcp, max_lengths)


def label_equal_windows(text: bytes, width: int) -> np.ndarray:
    """Label positions so that two share a label if and only if their next ``width`` bytes match."""
    pointers, lengths = compute_matching_statistics(build_index(text), text, width)
    labels = np.where(lengths >= width, pointers, np.arange(len(text)))
    while ((next_labels := labels[labels]) != labels).any():
        labels = next_labels
    return labels
