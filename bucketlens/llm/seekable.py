"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can decompress the file as usual.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Writes frames to ``stream``. Call ``finish`` after the last frame to write the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Loads the seek table from the end of ``file``, then fetches any frame with a single range read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        num_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset).ljust(_FOOTER.size)
        )
        if (flags, magic) != (_WITH_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        self._entries = list(
            _ENTRY.iter_unpack(
                file.read_at(
                    num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
                )
            )
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), content_size
        )
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise ValueError(f"frame {index} does not match the seek table")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
