"""Format multimodal conversations containing text, images, audio and documents.

A visitor walks each turn's typed parts. Text is escaped and written out. Each attachment is
replaced with a numbered placeholder and recorded with its URI and the number of tokens a model
will expand it to, so sequence lengths can be computed without opening any files.
"""

from __future__ import annotations

import hashlib
import math
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.llm import chat_template as template
from aftercast.llm.frames import Rows, chunked, map_rows
from aftercast.llm.tokens import TextEncoder

# Schema of a content part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}

_FORMATTED_SCHEMA = (
    "conv_id long, segment long, piece int, n_turns int, formatted string, "
    "loss_spans array<struct<start long, stop long>>, "
    "attachments array<struct<type string, uri string, start long, tokens long>>, n_tokens long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, n_tokens long"
)

Part = dict[str, Any]


class AttachmentTokenCosts(NamedTuple):
    """Token costs by attachment type. Each image also uses one extra overview tile."""

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part from any of ``PART_FIELDS``."""
    field_values = {"type": F.lit(part_type), **fields}

    def build_field(name: str, data_type: str) -> Column:
        value = field_values.get(name, F.lit(None)).cast(data_type)
        return (F.make_valid_utf8(value) if data_type == "string" else value).alias(
            name
        )

    return F.struct(
        *(build_field(name, data_type) for name, data_type in PART_FIELDS.items())
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


class _ConversationFormatter:
    """Visitor that builds the formatted text, loss spans and attachments from ordered turns."""

    def __init__(self, token_costs: AttachmentTokenCosts) -> None:
        self.written: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self._expansion = token_costs
        self._length = 0
        self._unwritten: list[str] = []
        self._is_learned = False

    def visit_turn(self, role: str, parts: list[Part | None]) -> None:
        opening, closing = template.turn_markers(role)
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._write(opening)
        self._is_learned = role == template.ASSISTANT
        for part in filter(None, parts):
            visitors.get(part["type"], self.visit_text)(part)
        self._write_text()
        self._write(closing)

    def visit_text(self, part: Part) -> None:
        # Buffer adjacent text parts and escape them together, as a control string could span them.
        self._unwritten.append(part["text"] or "")

    def visit_image(self, part: Part) -> None:
        tile_counts = (
            _units(part[dim], self._expansion.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach(
            part, (1 + math.prod(tile_counts)) * self._expansion.tokens_per_tile
        )

    def visit_audio(self, part: Part) -> None:
        self._attach(
            part, _units(part["milliseconds"], 1000) * self._expansion.tokens_per_second
        )

    def visit_document(self, part: Part) -> None:
        self._attach(part, _units(part["pages"], 1) * self._expansion.tokens_per_page)

    def _attach(self, part: Part, n_tokens: int) -> None:
        self._write_text()
        self.attachments.append((part["type"], part["uri"], self._length, n_tokens))
        self._write(template.placeholder(part["type"], len(self.attachments)))

    def _write_text(self) -> None:
        text, self._unwritten = template.escape("".join(self._unwritten)), []
        if text and self._is_learned:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self._length += len(text)


def _units(amount: int | None, unit_size: int) -> int:
    return max(1, math.ceil((amount or 0) / unit_size))


def format_conversations(
    turns: DataFrame,
    encoder: TextEncoder,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    segment_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``) as training examples.

    Each row has the ``formatted`` text, ``loss_spans`` (code point offsets of assistant text),
    ``attachments`` in placeholder order, and ``n_tokens``, which includes expanded attachments
    and one token per turn marker. A typical conversation produces one row. Very long ones are
    distributed across tasks as one ``segment`` per ``segment_turns`` turn numbers. Within a
    segment, a ``piece`` ends once it reaches about ``piece_chars``. Turns are never split.

    Turns are sorted by number (nulls last), then by role and content; duplicates are kept. Null
    roles, parts and text are treated as empty, and unknown part types as text. An attachment of
    unknown size counts as one tile, second or page. Empty input produces no rows.
    """

    def format_piece(rows: list[tuple]) -> tuple:
        formatter = _ConversationFormatter(token_costs)
        for *_, role, parts in rows:
            formatter.visit_turn(role, parts)
        formatted = "".join(formatter.written)
        texts, controls = template.split_controls(formatted)
        base_tokens = len(controls) + sum(
            map(len, encoder.encode(list(filter(None, texts))))
        )
        n_tokens = base_tokens + sum(tokens - 1 for *_, tokens in formatter.attachments)
        return (
            len(rows),
            formatted,
            formatter.loss_spans,
            formatter.attachments,
            n_tokens,
        )

    def format_segments(rows: Rows) -> Rows:
        for key, segment in groupby(rows, itemgetter(0, 1)):
            for piece_idx, piece in enumerate(
                chunked(segment, _estimate_turn_chars, piece_chars)
            ):
                yield *key, piece_idx, *format_piece(piece)

    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.floor(F.col("turn") / segment_turns).alias("segment"),
            F.col("turn").cast("long"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce("parts", F.array()).alias("parts"),
        )
        .dropna(subset="conv_id")
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "turn", "role", "parts")
    )
    return map_rows(sorted_turns, format_segments, _FORMATTED_SCHEMA)


def _estimate_turn_chars(row: tuple) -> int:
    """Estimate a turn's formatted length: its text plus overhead for markers and placeholders."""
    return 16 + sum(16 + len(part["text"] or "") for part in row[-1] if part)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from formatted rows, one output row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Hashing is order-dependent, so a conversation's
    rows are streamed through a single task, one row at a time.
    """

    def compute_digests(rows: Rows) -> Rows:
        for conv_id, pieces in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
            for _, text, spans, attachment_count, token_count in pieces:
                for role, content in template.parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["stop"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                formatted_chars += len(text)
                n_attachments += attachment_count
                n_tokens += token_count
            digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield conv_id, *digests, formatted_chars, n_attachments, n_tokens

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment"), "piece"
    )
    digest_input = sorted_df.select(
        "conv_id", "formatted", "loss_spans", F.size("attachments"), "n_tokens"
    )
    return map_rows(digest_input, compute_digests, _DIGEST_SCHEMA)
