"""Detect benchmark contamination in documents with approximate string matching.

An item that allows k edits is split into k + 1 segments, at least one of which must match exactly.
A single Aho-Corasick pass finds all segments, and Myers's bit-parallel edit distance verifies the
surrounding text. Case and whitespace are normalized before matching.

A segment may be a common phrase or a prompt shared by thousands of items, so a second pigeonhole
filter runs before the expensive verification: with twice as many segments, at most k may be absent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import Rows, evaluate_once, map_rows, settle, select_texts
from aftercast.operators.relational import union_all

ERROR_RATE = 0.05
PASSAGE_CHARS = 100


def normalize(text: str) -> str:
    return " ".join(text.casefold().split())


def least_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Each column of the distance matrix is stored as two bit vectors, its positive and negative
    vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching").
    """
    char_masks: dict[str, int] = defaultdict(int)
    for row, char in enumerate(pattern):
        char_masks[char] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class _BenchmarkMatcher:
    """Approximate string matcher for a fixed set of benchmark items."""

    def __init__(self, items: Sequence[tuple[int, str]], error_rate: float) -> None:
        cleaned = ((item_id, normalize(text)) for item_id, text in items)
        self._items = [
            (key, text, int(error_rate * len(text))) for key, text in cleaned if text
        ]
        self._halves = [
            _split_evenly(text, 2 * max_edits + 2) for _, text, max_edits in self._items
        ]
        segment_index = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            segments = _split_evenly(text, max_edits + 1)
            for segment, stop in zip(segments, accumulate(map(len, segments))):
                segment_index[segment].append((item_idx, stop))
        self._pieces = ahocorasick.Automaton()
        for segment, postings in segment_index.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the id and minimum edit distance of each item matched within its edit limit."""
        text = normalize(text)
        starts_by_item = defaultdict(set)
        for match_end, postings in self._pieces.iter(text) if self._items else ():
            for item_idx, stop in postings:
                starts_by_item[item_idx].add(match_end + 1 - stop)
        for item_idx, candidates in starts_by_item.items():
            item_id, item, max_edits = self._items[item_idx]
            regions = _merge_search_regions(
                sorted(candidates), max_edits, len(item) + max_edits
            )
            distances = (
                least_edit_distance(item, substring)
                for substring in (text[start:stop] for start, stop in regions)
                if sum(segment not in substring for segment in self._halves[item_idx])
                <= max_edits
            )
            if (distance := min(distances, default=max_edits + 1)) <= max_edits:
                yield item_id, distance


def _split_evenly(text: str, num_segments: int) -> list[str]:
    boundaries = (len(text) * i // num_segments for i in range(num_segments + 1))
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def _merge_search_regions(
    starts: list[int], before: int, after: int
) -> list[list[int]]:
    """Return the intervals around sorted ``starts``, merged so that no text is checked twice."""
    regions: list[list[int]] = []
    for start in starts:
        if regions and start - before <= regions[-1][1]:
            regions[-1][1] = start + after
        else:
            regions.append([max(start - before, 0), start + after])
    return regions


def with_passages(
    benchmark: DataFrame, passage_chars: int = PASSAGE_CHARS
) -> DataFrame:
    """Return the benchmark items plus their passages, with 50% overlap and the same item ids.

    Passages allow partial matches: an item's first or last ``passage_chars`` characters, or any
    substring 1.5 times that length. Shorter items are not split. A passage shared by several
    items, such as a prompt, is deduplicated to the lowest item id, so that a document containing
    it does not fan out to all of those items.
    """
    if passage_chars < 2:
        raise ValueError(f"a passage needs at least 2 characters, got {passage_chars}")

    def split_passages(text: Column) -> Column:
        last_start = F.length(text) - passage_chars + 1
        starts = F.array_append(
            F.sequence(F.lit(1), last_start - 1, F.lit(passage_chars // 2)), last_start
        )
        passages = F.transform(
            starts, lambda start: F.substring(text, start, passage_chars)
        )
        return F.when(last_start > 1, passages)

    normalized_text = F.trim(
        F.regexp_replace(F.col("text").cast("string"), r"(?U)\s+", " ")
    )
    items_df = benchmark.select("item_id", normalized_text.alias("text"))
    passages_df = items_df.select(
        "item_id", F.explode(evaluate_once(F.col("text"), split_passages)).alias("text")
    )
    return items_df.unionByName(
        passages_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each benchmark item found in a document.

    An item (``item_id``, ``text``) may differ by ``error_rate`` edits per character, rounded
    down. Items with a null id or blank text never match, and neither do empty documents. Pairs
    are deduplicated, and the result is empty if either input is empty.

    The benchmark is sized and hash-partitioned into blocks of about ``block_chars`` characters.
    Blocks are collected and broadcast one at a time. Each requires a scan of the documents, which
    are never shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, got {error_rate}"
        )
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).dropna()
    num_blocks = (
        1 + (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // block_chars
    )
    block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(block_id_col == block_id).distinct().collect()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, block_items))
        )

        def search_partition(rows: Rows) -> Rows:
            matcher = _BenchmarkMatcher(broadcast_items.value, error_rate)
            return (
                (doc_id, *hit) for doc_id, text in rows for hit in matcher.search(text)
            )

        block_matches_df = map_rows(
            select_texts(docs),
            search_partition,
            "doc_id long, item_id long, distance int",
        )
        materialized_df = settle(block_matches_df, "leaks")
        broadcast_items.unpersist()
        return materialized_df

    matches_df = union_all(map(search_block, range(num_blocks)))
    return matches_df.groupBy("doc_id", "item_id").agg(
        F.min("distance").alias("distance")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items``, and nearest item and distance.

    See ``find_contamination``. Ties on distance go to the lowest item id. Clean documents have a
    null ``item_id`` and ``distance``.
    """
    nearest = F.min(F.struct("distance", "item_id")).alias("nearest")
    matches_df = find_contamination(docs, benchmark, error_rate)
    summary_df = matches_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), nearest
    )
    return (
        select_texts(docs)
        .join(summary_df, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "nearest.item_id",
            "nearest.distance",
        )
    )
