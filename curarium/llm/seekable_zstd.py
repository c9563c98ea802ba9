"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_HEADER = "<II"
_ENTRY = "<II"
_CHECKED_ENTRY = "<II4x"
_FOOTER = "<IBI"


class Frame(NamedTuple):
    """A frame's file offset, compressed size and decompressed size."""

    position: int
    stored_bytes: int
    content_bytes: int


def encode_seek_table(frames: Sequence[Frame]) -> bytes:
    """Serialize the seek table to append after the given frames."""
    entries = b"".join(
        struct.pack(_ENTRY, frame.stored_bytes, frame.content_bytes) for frame in frames
    )
    table = entries + struct.pack(_FOOTER, len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    """Return a file's frames, reading only its trailing seek table. Raise ``ValueError`` if the file is truncated."""
    file_size = file.size()
    header_bytes = struct.calcsize(_HEADER)
    footer_bytes = struct.calcsize(_FOOTER)
    if file_size < header_bytes + footer_bytes:
        raise ValueError("the file is too short to have a seek table")
    n_frames, flags, magic = struct.unpack(
        _FOOTER, file.read_at(footer_bytes, file_size - footer_bytes)
    )
    entry_format = _CHECKED_ENTRY if flags & CHECKSUM_FLAG else _ENTRY
    table_start = file_size - footer_bytes - n_frames * struct.calcsize(entry_format)
    if magic != SEEKABLE_MAGIC or table_start < header_bytes:
        raise ValueError("the file does not end in a seek table")
    entries = list(
        struct.iter_unpack(
            entry_format,
            file.read_at(n_frames * struct.calcsize(entry_format), table_start),
        )
    )
    offsets = list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )
    if offsets[-1] != table_start - header_bytes:
        raise ValueError("the seek table does not account for the file's size")
    return [
        Frame(offset, *sizes) for offset, sizes in zip(offsets, entries, strict=False)
    ]


def read_frame(file: pa.NativeFile, frame: Frame) -> bytes:
    """Read and decompress a single frame without reading the rest of the file."""
    compressed = file.read_at(frame.stored_bytes, frame.position)
    return zstandard.ZstdDecompressor().decompress(compressed, frame.content_bytes)
