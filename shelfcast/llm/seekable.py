"""Read and write keyed records in the Zstandard seekable format.

    one zstd frame per record | skippable frame: keys | skippable frame: seek table

The seek table stores each frame's compressed size, decompressed size and checksum. It is written last, so
readers can locate it without a scan. Any zstd tool can decompress the file to the concatenated records.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from shelfcast.llm.batches import lengths_to_offsets

# Magic numbers and layouts of the seekable format. The keys frame uses its own skippable frame magic number.
KEYS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER, HEADER_BYTES = "<II", 8
FOOTER, FOOTER_BYTES = "<IBI", 9
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def checksum(record: bytes) -> int:
    return xxhash.xxh64_intdigest(record) & 0xFFFFFFFF


class SeekableWriter:
    """Appends records to a stream. Call `finish` to write the keys and seek table that readers require."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._keys: list[int] = []
        self._entries: list[tuple[int, int, int]] = []

    def append(self, key: int, record: bytes) -> None:
        frame = self._compressor.compress(record)
        self._stream.write(frame)
        self._keys.append(key)
        self._entries.append((len(frame), len(record), checksum(record)))

    def finish(self) -> None:
        keys_frame = _pack_skippable_frame(
            KEYS_MAGIC, np.array(self._keys, "<i8").tobytes()
        )
        entries = np.array(
            [*self._entries, (len(keys_frame), 0, checksum(b""))], SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(FOOTER, len(entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            keys_frame
            + _pack_skippable_frame(SEEK_TABLE_MAGIC, entries.tobytes() + footer)
        )


class SeekableReader:
    """Reads individual records by frame index. Raises `ValueError` if the seek table or a frame is corrupt."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._bytes(table_end, FOOTER_BYTES)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise ValueError("the file does not end in a seek table")
        self._entries = np.frombuffer(
            self._bytes(
                table_end - n_frames * SEEK_ENTRY_DTYPE.itemsize,
                n_frames * SEEK_ENTRY_DTYPE.itemsize,
            ),
            SEEK_ENTRY_DTYPE,
        )
        self._places = lengths_to_offsets(self._entries["stored"])
        self.plain_offsets = lengths_to_offsets(self._entries["plain"])
        self.keys = np.frombuffer(self._frame(n_frames - 1), "<i8", offset=HEADER_BYTES)

    def read(self, frame_index: int) -> bytes:
        try:
            record = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_index} is damaged: {error}") from error
        if checksum(record) != self._entries["checksum"][frame_index]:
            raise ValueError(f"frame {frame_index} is damaged: its checksum differs")
        return record

    def _frame(self, frame_index: int) -> bytes:
        return self._bytes(
            int(self._places[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _bytes(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(payload)) + payload
