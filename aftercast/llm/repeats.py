"""Exact substring deduplication: find and remove long substrings that occurred earlier.

A corpus is too large to index on one machine, and most of it is unique, so the work is sharded:

1. An anchor is selected for every window of ``min_bytes``. If that anchor occurs only once in
   the corpus, the window cannot have a duplicate.
2. All other windows get a routing key from their anchor: the hash of one piece that contains it.
   This co-locates a duplicated passage and its source, intact, in a small, highly repetitive shard.
3. Each shard gets a run-length index, whose matching statistics identify the later occurrences.

A high-frequency anchor would cause data skew. It gets a dedicated route, where identical pieces
are deduplicated before the shuffle. If the distinct pieces still overflow a shard, the route is
salted to spread them over several. The first occurrences in each shard then go through a second
pass with the whole window as the anchor, which leaves one piece per route.
Hashes only determine co-location; every duplicate is confirmed by byte equality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.llm.anchors import choose_anchors
from aftercast.llm.frames import (
    Rows,
    evaluate_once,
    chunked,
    map_rows,
    settle,
    select_texts,
)
from aftercast.llm.run_index import label_equal_windows
from aftercast.operators.relational import union_all

MIN_BYTES = 100

_SHARD_RESULT_SCHEMA = "doc_id long, start long, stop long, data binary"
# Match a truncated UTF-8 character at the start and at the end of a string, respectively.
_LEADING_PARTIAL_UTF8 = r"\A[\x80-\xBF]+"
_TRAILING_PARTIAL_UTF8 = (
    r"(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
)


class ShardingConfig(NamedTuple):
    """Tuning parameters for sharding. None of them affects the result.

    Attributes:
        anchor_bytes: Anchor length; must be at least 8.
        piece_bytes: Documents are split into overlapping pieces of this many windows.
        common_hits: An anchor with more occurrences than this gets a dedicated route.
        route_bytes: A dedicated route is salted if its distinct pieces exceed this total size.
        shard_bytes: Small routes are batched into one index until it reaches this size.
    """

    anchor_bytes: int = 32
    piece_bytes: int = 4096
    common_hits: int = 32
    route_bytes: int = 512 << 10
    shard_bytes: int = 64 << 10


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the UTF-8 byte ``spans`` (``start``, ``stop``) that repeat earlier text.

    A byte is a duplicate if it is covered by a substring of ``min_bytes`` that also starts in a
    document with a smaller id, or earlier in the same one, overlaps included. Spans are maximal
    and sorted. Documents without any, such as empty and short ones, are omitted. Rows with the
    same id count as one document, so duplicate rows do not match each other.
    """
    if min(min_bytes, sharding.anchor_bytes) < 8:
        raise ValueError("repeats and anchors must be at least 8 bytes long")
    pending = _split_documents(docs, min_bytes, sharding.piece_bytes)
    span_dfs = []
    for anchor_bytes in sorted({min(sharding.anchor_bytes, min_bytes), min_bytes}):
        routed = _assign_routes(pending, min_bytes, anchor_bytes, sharding.common_hits)
        hot_pieces = routed.filter("common")
        distinct = _deduplicate_pieces(hot_pieces)
        duplicates = hot_pieces.join(distinct, ["doc_id", "base"], "left_anti")
        span_dfs.append(
            duplicates.selectExpr("doc_id", "base AS start", "base + size AS stop")
        )

        if anchor_bytes < min_bytes:
            distinct = _split_skewed_routes(distinct, sharding.route_bytes)
        pieces = union_all(
            [routed.filter("NOT common").withColumn("split", F.lit(False)), distinct]
        )
        shard_results = _index_shards(pieces, min_bytes, sharding.shard_bytes)
        span_dfs.append(shard_results.filter("data IS NULL").drop("data"))
        pending = shard_results.filter("data IS NOT NULL").withColumnRenamed(
            "start", "base"
        )
        if pending.isEmpty():
            break

    spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
    merged_spans = _merge_adjacent_spans(
        spans, lambda span, next_span: next_span["start"] <= span["stop"]
    )
    return settle(
        union_all(span_dfs).groupBy("doc_id").agg(merged_spans.alias("spans")), "spans"
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans`` and remaining bytes as ``kept``.

    See ``find_repeated_spans``. Returns one row per input row; empty input yields empty output.
    """
    docs_with_spans = select_texts(docs).join(
        find_repeated_spans(docs, min_bytes), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array())
    return docs_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.concat_ws("", _extract_remaining_parts(F.col("text"), spans))
        .cast("binary")
        .alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, leaving all other columns unchanged.

    A character split by a span boundary is removed entirely, so text stays valid UTF-8. Fully
    duplicated documents are dropped. Those without duplicates, even null or empty, are unchanged.
    """

    def trim_partial_utf8(part: Column) -> Column:
        latin1_text = F.decode(part.cast("binary"), "ISO-8859-1")
        trimmed = F.regexp_replace(
            latin1_text, f"{_LEADING_PARTIAL_UTF8}|{_TRAILING_PARTIAL_UTF8}", ""
        )
        utf8_text = F.encode(trimmed, "ISO-8859-1").cast("string")
        return F.when(F.is_valid_utf8(part), part).otherwise(utf8_text)

    nested_docs = docs.dropna(subset="doc_id").select(
        "doc_id", F.struct("*").alias("doc")
    )
    docs_with_spans = nested_docs.join(
        find_repeated_spans(docs, min_bytes), "doc_id", "left"
    )
    text = F.col("doc.text").cast("string")
    spans = F.col("spans")
    remaining_text = F.concat_ws(
        "", F.transform(_extract_remaining_parts(text, spans), trim_partial_utf8)
    )
    is_full_duplicate = (spans[0]["start"] == 0) & (
        spans[0]["stop"] >= F.octet_length(text)
    )
    updated_doc = F.col("doc").withField(
        "text", F.when(spans.isNull(), text).otherwise(remaining_text)
    )
    return docs_with_spans.filter(spans.isNull() | ~is_full_duplicate).select(
        F.inline(F.array(updated_doc))
    )


def _split_documents(docs: DataFrame, min_bytes: int, piece_bytes: int) -> DataFrame:
    """Return overlapping pieces (``doc_id``, ``base``, ``data``); each window is in exactly one."""

    def split_into_pieces(data: Column) -> Column:
        def build_piece(base: Column) -> Column:
            piece_data = F.substring(data, base + 1, F.lit(piece_bytes + min_bytes - 1))
            return F.struct(base.cast("long").alias("base"), piece_data.alias("data"))

        base_offsets = F.sequence(
            F.lit(0), F.length(data) - min_bytes, F.lit(piece_bytes)
        )
        return F.transform(base_offsets, build_piece)

    eligible_docs = select_texts(docs).filter(F.octet_length("text") >= min_bytes)
    return eligible_docs.select(
        "doc_id",
        F.inline(evaluate_once(F.col("text").cast("binary"), split_into_pieces)),
    )


def _assign_routes(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return the parts of ``pieces`` that may have duplicates, with matches sharing a ``route``."""
    anchors = choose_anchors(pieces, min_bytes, anchor_bytes)
    is_hot_anchor = F.col("hits") > hot_anchor_threshold
    routes = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("hits").alias("hits"),
            F.min(F.xxhash64("doc_id", "base")).alias("home"),
        )
        .filter("hits > 1")
        .select(
            "anchor",
            F.when(is_hot_anchor, F.col("anchor"))
            .otherwise(F.col("home"))
            .alias("route"),
            is_hot_anchor.alias("common"),
        )
    )

    def can_merge(span: Column, next_span: Column) -> Column:
        return (span["stop"] == next_span["start"]) & (
            span["route"] == next_span["route"]
        )

    spans = F.sort_array(F.collect_set(F.struct("start", "stop", "route", "common")))
    # Materialize the routes so they get their own shuffle, which lets Spark split a skewed join key.
    by_piece = anchors.join(settle(routes, "routes"), "anchor").groupBy(
        "doc_id", "base"
    )
    merged_spans = settle(
        by_piece.agg(_merge_adjacent_spans(spans, can_merge).alias("cuts")), "cuts"
    )

    size = F.col("stop") - F.col("start") + min_bytes - 1
    pieces_with_spans = pieces.select("doc_id", "base", "data").join(
        merged_spans, ["doc_id", "base"]
    )
    routed = pieces_with_spans.select(
        "doc_id", "base", "data", F.inline("cuts")
    ).select(
        "route",
        "common",
        "doc_id",
        (F.col("base") + F.col("start")).alias("base"),
        size.alias("size"),
        F.substring("data", (F.col("start") + 1).cast("int"), size.cast("int")).alias(
            "data"
        ),
    )
    return settle(routed.filter(F.length("data") == F.col("size")), "routed")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the first occurrence of each piece, using partial aggregation before the shuffle."""
    earliest = F.min(F.struct("doc_id", "base")).alias("earliest")
    deduplicated = pieces.groupBy("route", "size", "data").agg(earliest)
    return settle(
        deduplicated.select("route", "earliest.*", "size", "data"), "distinct"
    )


def _split_skewed_routes(pieces: DataFrame, route_bytes: int) -> DataFrame:
    """Salt routes larger than ``route_bytes`` and flag their pieces as ``split``."""
    num_salts = F.ceil(F.sum("size") / route_bytes).alias("shares")
    skewed_routes = settle(
        pieces.groupBy("route").agg(num_salts).filter("shares > 1"), "crowded"
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id", "base"), "shares"), F.lit(0))
    salted_cols = {
        "route": F.col("route").bitwiseXOR(salt),
        "split": F.isnotnull("shares"),
    }
    return pieces.join(skewed_routes, "route", "left").withColumns(salted_cols)


def _index_shards(pieces: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Batch whole routes into shards, index each shard and return the duplicate spans.

    The remaining spans of a ``split`` piece may still have duplicates in another shard, so they
    are also returned, with their ``data``.
    """

    def index_partition(rows: Rows) -> Rows:
        routes = (list(route) for _, route in groupby(rows, itemgetter(0)))
        for shard in chunked(
            routes, lambda route: sum(len(row[-1]) for row in route), shard_bytes
        ):
            _, *columns, texts = zip(*chain.from_iterable(shard))
            yield from _find_shard_duplicates(*map(np.array, columns), texts, min_bytes)

    shard_input = pieces.selectExpr(
        "route", "doc_id", "base", "split IS TRUE AS split", "data"
    )
    shard_input = shard_input.repartition("route").sortWithinPartitions("route")
    return settle(
        map_rows(shard_input, index_partition, _SHARD_RESULT_SCHEMA), "judged"
    )


def _find_shard_duplicates(
    doc_ids: np.ndarray,
    base_offsets: np.ndarray,
    is_split: np.ndarray,
    texts: Sequence[bytes],
    window_bytes: int,
) -> Rows:
    text = b"".join(texts)
    boundaries = np.cumsum([0, *map(len, texts)])
    sizes = np.diff(boundaries)
    positions = np.arange(len(text))
    shifts = base_offsets - boundaries[:-1]
    is_window = positions + window_bytes <= np.repeat(boundaries[1:], sizes)
    # Sort keys follow corpus order. Windows that cross a piece boundary get the sentinel value.
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    sentinel = np.iinfo(np.int64).max
    sort_keys = np.where(
        is_window, positions + np.repeat((doc_ranks << 32) + shifts, sizes), sentinel
    )

    window_labels = label_equal_windows(text, window_bytes)
    min_keys = np.full(len(text), sentinel)
    np.minimum.at(min_keys, window_labels, sort_keys)
    is_first = sort_keys == min_keys[window_labels]

    def iter_spans(mask: np.ndarray, with_data: bool) -> Rows:
        run_edges = np.flatnonzero(
            np.diff(is_window & mask, prepend=False, append=False)
        )
        starts = run_edges[::2]
        stops = run_edges[1::2] + window_bytes - 1
        piece_indices = np.searchsorted(boundaries, starts, "right") - 1
        span_rows = np.column_stack(
            [doc_ids[piece_indices], shifts[piece_indices], starts, stops]
        )
        for doc_id, shift, start, stop in span_rows.tolist():
            yield doc_id, start + shift, stop + shift, (
                text[start:stop] if with_data else None
            )

    yield from iter_spans(~is_first, with_data=False)
    yield from iter_spans(is_first & np.repeat(is_split, sizes), with_data=True)


def _merge_adjacent_spans(
    spans: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive sorted (``start``, ``stop``) structs wherever ``can_merge`` is true."""

    def merge_spans(sorted_spans: Column) -> Column:
        def is_boundary(span: Column, next_span: Column) -> Column:
            return ~can_merge(span, next_span).eqNullSafe(True)

        run_starts = F.filter(
            sorted_spans,
            lambda span, idx: is_boundary(F.get(sorted_spans, idx - 1), span),
        )
        run_ends = F.filter(
            sorted_spans,
            lambda span, idx: is_boundary(span, F.get(sorted_spans, idx + 1)),
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return evaluate_once(spans, merge_spans)


def _extract_remaining_parts(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans, as strings that may start or end mid-character."""

    def extract_parts(data: Column) -> Column:
        def slice_bytes(start: Column, stop: Column) -> Column:
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
        stops = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        return F.zip_with(starts, stops, slice_bytes)

    return evaluate_once(text.cast("binary"), extract_parts)
