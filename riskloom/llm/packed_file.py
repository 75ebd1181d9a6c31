"""A file format for token ids, bit-packed to the minimum width for the vocabulary.

All numbers are little-endian, and all except the token ids are 64-bit integers. File layout:

* data blocks: up to ``BLOCK_IDS`` ids each, least significant bit first, padded to a whole byte;
* block index: the token offset and byte offset of each block, plus an entry for the end;
* document index: each document's id, a null flag (1 if that id is null) and its end token offset;
* trailer: the bits per id, the block count, the document count and ``MAGIC``.

Reading needs only numpy and a seekable file, so a trainer can fetch any window without Spark.
"""

import struct
from typing import BinaryIO

import numpy as np

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
_TRAILER_FORMAT = "<qqq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def bits_for(vocabulary_size: int) -> int:
    """Return the bit width needed to store any id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack the ids contiguously, using ``bit_width`` bits for each."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    # Eight ids fill a whole number of bytes, so the n-th id of every group has the same bit shift.
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8).T
    packed = np.zeros((bit_width, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = values << np.uint64(shift)
        for byte in range((shift + bit_width + 7) // 8):
            packed[first_byte + byte] |= (shifted >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.T.tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack_ids(
    data: bytes, bit_width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` ids from ``data``, starting at ``bit_offset``."""
    words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    ids = np.empty(count, "<u4")
    for lane in range(min(8, count)):
        first_byte, shift = divmod(bit_offset + lane * bit_width, 8)
        lane_words = words[first_byte::bit_width][: len(ids[lane::8])]
        ids[lane::8] = lane_words >> np.uint64(shift) & np.uint64((1 << bit_width) - 1)
    return ids


class PackedWriter:
    """Streams documents to a file, buffering only the two indexes in memory until ``finish``."""

    def __init__(self, file: BinaryIO, bit_width: int):
        self._file, self._bits = file, bit_width
        self._blocks = [(0, 0)]
        self._documents = [np.empty((0, 3), np.int64)]
        self._document_count = 0

    @property
    def size(self) -> int:
        """The file size in bytes if ``finish`` were called now."""
        num_index_values = 2 * len(self._blocks) + 3 * self._document_count
        return self._blocks[-1][1] + 8 * num_index_values + _TRAILER_BYTES

    def add(
        self,
        doc_ids: np.ndarray,
        is_null: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Append documents, given their ``lengths`` and their concatenated token ``ids``."""
        token_offset, byte_offset = self._blocks[-1]
        self._documents.append(
            np.column_stack([doc_ids, is_null, token_offset + np.cumsum(lengths)])
        )
        self._document_count += len(lengths)
        for start in range(0, len(ids), BLOCK_IDS):
            block = ids[start : start + BLOCK_IDS]
            token_offset += len(block)
            byte_offset += self._file.write(pack_ids(block, self._bits))
            self._blocks.append((token_offset, byte_offset))

    def finish(self) -> tuple[int, int]:
        """Write the indexes and trailer, and return (document count, token count)."""
        document_index = np.concatenate(self._documents)
        for index in (self._blocks, document_index):
            self._file.write(np.array(index, "<i8").tobytes())
        trailer_fields = (self._bits, len(self._blocks) - 1, len(document_index))
        self._file.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, MAGIC))
        return len(document_index), self._blocks[-1][0]


class PackedReader:
    """Random-access reader. Document n spans token offsets ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        trailer_offset = file.seek(0, 2) - _TRAILER_BYTES
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER_BYTES)
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, num_blocks, num_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_bytes = 8 * (2 * (num_blocks + 1) + 3 * num_documents)
        index_values = np.frombuffer(
            self._bytes(trailer_offset - index_bytes, index_bytes), "<i8"
        )
        block_index, document_index = np.split(index_values, [2 * (num_blocks + 1)])
        self._firsts, self._offsets = block_index.reshape(-1, 2).T.copy()
        self.doc_ids, is_null, end_offsets = document_index.reshape(-1, 3).T.copy()
        self.is_null = is_null > 0
        self.bounds = np.append(0, end_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the required bytes."""
        if not 0 <= start <= stop <= self._firsts[-1]:
            raise IndexError(f"ids {start} to {stop} are not among {self._firsts[-1]}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._firsts, start, side="right") - 1
            count = int(min(stop, self._firsts[block + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - self._firsts[block]) * self.bits, 8
            )
            size = (bit_offset + count * self.bits + 7) // 8
            data = self._bytes(int(self._offsets[block]) + byte_offset, size)
            chunks.append(unpack_ids(data, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the file."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def _bytes(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
