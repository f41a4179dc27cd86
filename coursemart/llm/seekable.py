"""Read and write files of independent Zstandard frames with a trailing seek table.

The layout is the Zstandard seekable format, so the `zstd` tool can decompress a whole file:

    one frame per record | a skippable frame with the caller's metadata | the seek table

The table lists every frame's compressed size, decompressed size and checksum.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from coursemart.llm.batches import lengths_to_offsets

# Magic numbers and checksum flag defined by the seekable format.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails decompression or checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes records to a stream as frames. Call `finish` to finalize and close the stream."""

    def __init__(self, stream: pa.NativeFile, level: int = 1) -> None:
        self._stream = stream
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._table = bytearray()

    def extend(self, records: Iterable[bytes]) -> None:
        """Append one frame per record."""
        frames = [self._listed(self._compress(record), record) for record in records]
        self._stream.write(b"".join(frames))

    def finish(self, metadata: bytes) -> None:
        """Append the metadata and the seek table, then close the stream."""
        meta_frame = self._listed(
            _SKIPPABLE.pack(_METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        header = _SKIPPABLE.pack(_TABLE_MAGIC, len(self._table) + len(footer))
        self._stream.write(meta_frame + header + self._table + footer)
        self._stream.close()

    def _listed(self, frame: bytes, content: bytes) -> bytes:
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))
        return frame


class FrameReader:
    """Random access to a file's records. Opening reads only the seek table and the `metadata`."""

    def __init__(self, file: pa.NativeFile) -> None:
        end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, end) if end >= 0 else bytes(_FOOTER.size)
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_size = n_frames * _ENTRY.size
        if (magic, flags) != (_FOOTER_MAGIC, _HAS_CHECKSUMS) or table_size > end:
            raise CorruptFileError("the file does not end in a seek table")
        table = np.frombuffer(
            file.read_at(table_size, end - table_size), "<u4"
        ).reshape(-1, 3)
        self._file = file
        self._starts = lengths_to_offsets(table[:, 0])
        self._checksums = table[:, 2]
        self._decompress = zstandard.ZstdDecompressor().decompress
        self.sizes = table[:-1, 1]
        self.metadata = self._fetch(n_frames - 1, n_frames)[_SKIPPABLE.size :]

    def read(self, first: int, stop: int) -> list[bytes]:
        """Fetch records `first` to `stop` (exclusive) in one read and verify their checksums."""
        content = memoryview(self._fetch(first, stop))
        offsets = (self._starts[first : stop + 1] - self._starts[first]).tolist()
        return [
            self._verified(frame_idx, content[start:end])
            for frame_idx, (start, end) in enumerate(zip(offsets, offsets[1:]), first)
        ]

    def _fetch(self, first: int, stop: int) -> bytes:
        return self._file.read_at(
            self._starts[stop] - self._starts[first], self._starts[first]
        )

    def _verified(self, frame_idx: int, frame: memoryview) -> bytes:
        try:
            record = self._decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(record) != self._checksums[frame_idx]:
            raise CorruptFileError(f"frame {frame_idx} does not match its checksum")
        return record
