"""Read and write Zstandard seekable files, which any zstd tool can also decompress sequentially.

A file consists of independent data frames, a skippable frame with writer metadata, and a skippable
frame with the seek table. The table stores each frame's compressed and uncompressed sizes and the
low 32 bits of the XXH64 hash of its content. All integers are little-endian.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from emberlog.llm.words import lengths_to_offsets

# Magic numbers and struct layouts of the seekable format.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFile(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class SeekableWriter:
    """Appends frames to a stream. The file is valid once `finish` has been called."""

    def __init__(self, stream: BinaryIO, compression_level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame and the seek table."""
        self._write(
            _pack_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Provides random access to frames. Opening a file reads only its seek table."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        table_end = stream.seek(0, 2) - footer_size
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(table_end, footer_size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end in a seek table")
        seek_table = self._read(
            table_end - n_frames * entry_size, n_frames * entry_size
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(n_frames, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0])

    def content_offsets(self) -> np.ndarray:
        """Return the byte offset of each frame's content in the decompressed stream."""
        return lengths_to_offsets(self._entries[:, 1])

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        compressed_size, expected_size, expected_checksum = self._entries[
            index
        ].tolist()
        content = self._decompress(int(self._offsets[index]), compressed_size)
        if (len(content), _checksum(content)) != (expected_size, expected_checksum):
            raise CorruptFile(f"frame {index} does not match its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        offset = int(self._offsets[-2]) + struct.calcsize(_SKIPPABLE_HEADER)
        return self._decompress(offset, int(self._offsets[-1]) - offset)

    def _decompress(self, offset: int, size: int) -> bytes:
        try:
            return zstandard.decompress(self._read(offset, size))
        except zstandard.ZstdError as error:
            raise CorruptFile(
                f"the frame at byte {offset} cannot be decompressed"
            ) from error

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("the file is too short")
        self._stream.seek(offset)
        return self._stream.read(size)
