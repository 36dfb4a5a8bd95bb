"""Zstandard's seekable format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, checksum flag and little-endian layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        content, self._pending = self._pending, bytearray()
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` on a corrupt file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = file.seek(0, 2)
        footer_offset = file_size - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, file_size)
        )
        if magic != _SEEKABLE_MAGIC or not flags & _HAS_CHECKSUMS:
            raise ValueError("the file does not end in a seek table with checksums")
        table = self._read(
            footer_offset - num_frames * struct.calcsize(_ENTRY_FORMAT), footer_offset
        )
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, table))
        self._edges = list(accumulate((entry[0] for entry in self._entries), initial=0))

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        _, size, checksum = self._entries[index]
        compressed = self._read(self._edges[index], self._edges[index + 1])
        try:
            content = self._decompressor.decompress(compressed, size)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(stop - start)
