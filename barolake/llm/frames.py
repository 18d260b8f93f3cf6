"""A token id file format with per-document random access and checksums.

It follows the zstandard seekable format, so any zstandard tool can decompress it to raw ids::

    one frame per document    token ids as 2- or 4-byte little-endian integers
    skippable frame           each frame's doc_id (8 bytes), the token id width and a checksum
    skippable frame           seek table: compressed size, uncompressed size and checksum per frame

The seek table also includes the doc_ids frame, so the sizes sum to the table's offset.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts of the seekable format.
_DOC_IDS_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE, _FOOTER = "<II", "<IBI"
_SKIPPABLE_BYTES = struct.calcsize(_SKIPPABLE)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_SEEK_ENTRY_DTYPE = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Writes documents to an open file. They must be added in ascending ``doc_id`` order."""

    def __init__(self, file: pa.NativeFile, id_bytes: int, level: int) -> None:
        self.doc_ids: list[int] = []
        self.n_tokens = 0
        self._file = file
        self._id_bytes = id_bytes
        self._packer = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as a frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._packer.compress(uncompressed)
        self._file.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the doc_ids and the seek table."""
        metadata = np.array(self.doc_ids, "<i8").tobytes() + bytes([self._id_bytes])
        frame = _build_skippable_frame(_DOC_IDS_MAGIC, _sealed(metadata))
        entries = np.array(
            [*self._entries, (len(frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(_FOOTER, len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._file.write(
            frame + _build_skippable_frame(_TABLE_MAGIC, entries.tobytes() + footer)
        )


class FrameReader:
    """Loads the seek table and doc_ids from an open file, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        self._unpacker = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        self._require(table_end >= 0, "it is too short")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        table_start = table_end - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        has_table = (flags, magic) == (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._require(has_table and 0 < table_start < table_end, "it has no seek table")
        self._entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_ENTRY_DTYPE
        )
        self._ends = np.cumsum(self._entries["packed"], dtype=np.int64)
        self._require(
            self._ends[-1] + _SKIPPABLE_BYTES == table_start, "its sizes do not add up"
        )

        payload = self._frame(n_frames - 1)[_SKIPPABLE_BYTES:]
        metadata = payload[: -_SEEK_ENTRY_DTYPE["checksum"].itemsize]
        self._require(payload == _sealed(metadata), "its doc_ids fail their checksum")
        self.doc_ids = np.frombuffer(metadata[:-1], "<i8")
        self._id_type = np.dtype(f"<u{metadata[-1]}")
        self.n_tokens = (
            self._entries["plain"][:-1].astype(np.int64) // self._id_type.itemsize
        )

    def read(self, index: int) -> np.ndarray:
        """Read and validate the token ids of the document at ``index`` in ``doc_ids``."""
        _, n_bytes, checksum = self._entries[index].item()
        try:
            uncompressed = self._unpacker.decompress(self._frame(index))
        except zstandard.ZstdError:
            uncompressed = None
        is_valid = uncompressed is not None and (
            len(uncompressed),
            _checksum(uncompressed),
        ) == (n_bytes, checksum)
        self._require(is_valid, f"document {self.doc_ids[index]} fails its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, index: int) -> bytes:
        size = int(self._entries["packed"][index])
        return self._file.read_at(size, int(self._ends[index]) - size)

    def _require(self, condition: bool, reason: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} is damaged: {reason}")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE, magic, len(payload)) + payload


def _sealed(data: bytes) -> bytes:
    return data + struct.pack("<I", _checksum(data))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
