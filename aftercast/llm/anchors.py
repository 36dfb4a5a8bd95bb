"""Content-defined anchors: short substrings selected from sliding windows of text.

Identical windows have identical anchors, and adjacent windows usually share one
(Schleimer, Wilkerson and Aiken, "Winnowing"). Partitioning by anchor therefore co-locates all
duplicates of a window, at a cost of one row per few dozen bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aftercast.llm.frames import Batches, chunked, map_batches, iter_rows
from aftercast.llm.run_index import read_uint64_windows

_COLUMNS = ["doc_id", "base", "start", "stop", "anchor", "hits"]
_CHUNK_BYTES = 64 << 10
# Fibonacci hashing: an odd multiplier near 2**64 divided by the golden ratio mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_anchors(
    pieces: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Group consecutive windows in ``pieces`` (``doc_id``, ``base``, ``data``) by anchor hash.

    Each output row covers the windows starting in ``[start, stop)`` within a piece. ``hits`` is
    the number of anchor positions they selected. Every piece must contain at least one window.
    """

    def extract_anchors(batches: Batches) -> Batches:
        for chunk in chunked(iter_rows(batches), lambda row: len(row[2]), _CHUNK_BYTES):
            doc_ids, bases, texts = zip(*chunk)
            piece_idx, *span_columns = _compute_anchor_spans(
                texts, window_bytes, anchor_bytes
            )
            columns = [
                np.take(doc_ids, piece_idx),
                np.take(bases, piece_idx),
                *span_columns,
            ]
            yield pa.record_batch(columns, _COLUMNS)

    schema = ", ".join(f"{name} long" for name in _COLUMNS)
    return map_batches(pieces.select("doc_id", "base", "data"), extract_anchors, schema)


def _compute_anchor_spans(
    texts: Sequence[bytes], window_bytes: int, anchor_bytes: int
) -> list[np.ndarray]:
    boundaries = np.cumsum([0, *map(len, texts)])
    words = read_uint64_windows(b"".join(texts))
    minimizers = _find_minimizers(words, window_bytes - anchor_bytes + 1)[
        : boundaries[-1] - window_bytes + 1
    ]

    is_span_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_span_start[boundaries[:-1]] = True
    starts = np.flatnonzero(is_span_start)
    piece_idx = np.searchsorted(boundaries, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)),
        boundaries[piece_idx + 1] - window_bytes + 1,
    )
    in_bounds = starts < stops
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    piece_idx = piece_idx[in_bounds]

    positions = minimizers[starts]
    anchors = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        anchors = (anchors ^ words[positions + offset]) * _HASH_MULTIPLIER
        anchors ^= anchors >> 29

    # Periodic text repeats the same anchor, so merge each run of repeats into a single span.
    is_run_start = np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (piece_idx[1:] != piece_idx[:-1])]
    )
    run_starts = np.flatnonzero(is_run_start)
    hits = np.diff(run_starts, append=len(starts))
    piece_idx = piece_idx[run_starts]
    starts = starts[run_starts]
    stops = stops[run_starts + hits - 1]
    piece_offsets = boundaries[piece_idx]
    return [
        piece_idx,
        starts - piece_offsets,
        stops - piece_offsets,
        anchors[run_starts].view(np.int64),
        hits,
    ]


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each window of ``window_size`` words."""
    minima = words * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)
