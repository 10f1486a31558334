"""Read and write the Zstandard seekable format: independent frames, then a skippable frame listing their sizes.

Any Zstandard decoder can read the file as a single stream. The seek table allows random access to any frame.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"  # magic, payload size
_ENTRY = "<II"  # compressed size, decompressed size
_FOOTER = "<IBI"  # number of frames, flags, magic
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class BundleWriter:
    """Packs records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []
        self.content = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the file contents."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self.content += (
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self.content

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self.content += frame
        self._open_frame.clear()


class BundleReader:
    """Reads individual frames from an open file using its seek table. Each frame's checksum is verified."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER_BYTES, os.SEEK_END)
        self.frame_count, flags, magic = struct.unpack(
            _FOOTER, file.read(_FOOTER_BYTES)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain Zstandard seek table")
        file.seek(-_FOOTER_BYTES - self.frame_count * _ENTRY_BYTES, os.SEEK_END)
        entries = struct.iter_unpack(_ENTRY, file.read(self.frame_count * _ENTRY_BYTES))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
