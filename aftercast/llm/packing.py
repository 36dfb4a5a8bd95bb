"""Pack tokenized documents into fixed-length training sequences.

Documents are hash-partitioned into groups of bounded size, which also mixes their sources. Within
a group, long documents fill whole sequences, and the remainders are bin-packed into as few
additional sequences as the differencing method can achieve.

Differencing needs some small items to balance its bins. These come from documents that must be
split anyway: their remainders are repeatedly halved, down to ``filler_tokens``.
Shorter documents are only split if padding would otherwise exceed ``max_padding``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.llm.differencing import pack_windows
from aftercast.llm.frames import Rows, chunked, map_rows, select_texts
from aftercast.llm.tokens import TOKEN_ID, TextEncoder

_CHARS_PER_BATCH = 12 << 20
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


class _Piece(NamedTuple):
    group: int
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    filler_tokens: int = 64,
    max_padding: float = 0.01,
    group_docs: int = 2048,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``; each token is in exactly one piece.
    ``token_ids`` holds little-endian 32-bit ids, padded to ``capacity`` unless the token count is
    a power of two. Sequence ids are unique but not consecutive. The result is deterministic
    regardless of row order or partitioning; ties are broken by ``doc_id``.

    Empty text is encoded as just ``end_id``. Duplicate rows are packed once per occurrence. Empty
    input yields empty output.
    """

    def tokenize_and_split(rows: Rows) -> Iterator[_Piece]:
        for batch in chunked(rows, lambda row: len(row[2]) + 100, _CHARS_PER_BATCH):
            groups, doc_ids, texts = zip(*batch)
            for group, doc_id, text_ids in zip(groups, doc_ids, encoder.encode(texts)):
                ids = np.append(text_ids, TOKEN_ID.type(end_id))
                for start in range(0, len(ids), capacity):
                    yield _Piece(
                        group, doc_id, start, len(ids), ids[start:][:capacity].copy()
                    )

    balance_fn = partial(
        _balance_pieces, filler_tokens=filler_tokens, max_padding=max_padding
    )

    def pack_partition(rows: Rows) -> Rows:
        for group, group_pieces in groupby(tokenize_and_split(rows), itemgetter(0)):
            sequences = _fill_sequences(
                group_pieces, capacity, balance_fn, 4 * group_docs
            )
            for sequence_idx, pieces in enumerate(sequences):
                yield group << 32 | sequence_idx, *_serialize_sequence(
                    pieces, capacity, pad_id
                )

    texts = select_texts(docs)
    num_groups = max(1, texts.count() // group_docs)
    bucketed = texts.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_groups)).alias("group"), "*"
    )
    num_partitions = min(
        num_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = (F.col("group") % num_partitions).cast("int")
    ordered = bucketed.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*bucketed.columns)
    return map_rows(ordered, pack_partition, _SEQUENCE_SCHEMA)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token ids as stored in the sequence."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * TOKEN_ID.itemsize for name in ("offset", "length")
    )
    crc = F.crc32(F.substring("token_ids", byte_offset + 1, byte_length)).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def _fill_sequences(
    pieces: Iterable[_Piece], capacity: int, balance_fn: Callable, max_buffer_size: int
) -> Iterator[list[_Piece]]:
    buffer: list[_Piece] = []
    for piece in pieces:
        if len(piece.ids) == capacity:
            yield [piece]
        else:
            buffer.append(piece)
        if len(buffer) >= max_buffer_size:
            yield from balance_fn(buffer, capacity)
            buffer = []
    yield from balance_fn(buffer, capacity)


def _balance_pieces(
    pieces: list[_Piece], capacity: int, filler_tokens: int, max_padding: float
) -> list[list[_Piece]]:
    """Bin-pack pieces into sequences, splitting the remainders of long documents first.

    While padding is over budget, retry with more of the other pieces split, longest first.
    """
    ranked = sorted(pieces, key=lambda piece: (piece.start == 0, -len(piece.ids)))
    max_bins = math.ceil(
        sum(len(piece.ids) for piece in pieces) * (1 + max_padding) / capacity
    )
    num_to_split = sum(piece.start > 0 for piece in pieces)
    while True:
        items = [
            half
            for piece in ranked[:num_to_split]
            for half in _halves(piece, filler_tokens)
        ]
        items += ranked[num_to_split:]
        bins = pack_windows([len(item.ids) for item in items], capacity)
        if len(bins) <= max_bins or num_to_split >= len(pieces):
            return [[items[idx] for idx in item_indices] for item_indices in bins]
        num_to_split = max(2 * num_to_split, math.ceil(len(pieces) / 32))


def _halves(piece: _Piece, filler_tokens: int) -> Iterator[_Piece]:
    while len(piece.ids) > max(filler_tokens, 1):
        mid = (len(piece.ids) + 1) // 2
        yield piece._replace(ids=piece.ids[:mid])
        piece = piece._replace(start=piece.start + mid, ids=piece.ids[mid:])
    yield piece


def _serialize_sequence(
    pieces: list[_Piece], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    tokens = np.full(capacity, pad_id, TOKEN_ID)
    piece_metadata = []
    n_tokens = 0
    for _, doc_id, start, doc_tokens, ids in pieces:
        tokens[n_tokens : n_tokens + len(ids)] = ids
        piece_metadata.append((doc_id, start, len(ids), doc_tokens, n_tokens))
        n_tokens += len(ids)
    return (
        n_tokens,
        tokens[: n_tokens if n_tokens.bit_count() == 1 else capacity].tobytes(),
        piece_metadata,
    )
