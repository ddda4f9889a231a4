"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. A file contains, in order:

- blocks of ``IDS_PER_BLOCK`` ids (the last may be shorter), each byte-aligned and packed least significant bit first;
- a block index with the byte offset, length and checksum of each block;
- a document index with each document's id, start position and token count;
- a footer with the bit width of an id and the sizes of the sections above.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from fibreledger.llm.arrays import from_list_array

MAGIC = b"TOKPACK1"
IDS_PER_BLOCK = 16_384
BLOCK_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("length", "<i4"), ("crc32", "<u4")])
DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8"), ("n_tokens", "<i8")]
)
# Magic bytes, bits per id, ids per block, block count, document count, token count.
FOOTER = struct.Struct("<8sIIQQQ")


def required_id_bits(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, end)``, extracting each from an 8-byte window at its byte offset."""
    windows = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, end * bits, bits)
    return ((windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**bits - 1)).astype(
        "<u4"
    )


def write_packed(
    sink: pa.NativeFile, batches: Iterable[tuple[pa.Array, pa.Array]], bits: int
) -> tuple[int, int]:
    """Write batches of document ids and their token lists, and return the document and token counts."""
    blocks = []
    documents = [np.empty(0, DOCUMENT_ENTRY_DTYPE)]
    buffer = np.empty(0, np.int32)
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), IDS_PER_BLOCK):
            packed = pack(ids[start : start + IDS_PER_BLOCK], bits)
            blocks.append((sink.tell(), len(packed), zlib.crc32(packed)))
            sink.write(packed)

    for doc_ids, id_lists in batches:
        ids, offsets = from_list_array(id_lists)
        fields = [
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            n_tokens + offsets[:-1],
            np.diff(offsets),
        ]
        documents.append(
            np.rec.fromarrays(
                [np.asarray(field) for field in fields], dtype=DOCUMENT_ENTRY_DTYPE
            )
        )
        n_tokens += len(ids)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    document_index = np.concatenate(documents)
    sink.write(np.array(blocks, BLOCK_ENTRY_DTYPE).tobytes() + document_index.tobytes())
    sink.write(
        FOOTER.pack(
            MAGIC, bits, IDS_PER_BLOCK, len(blocks), len(document_index), n_tokens
        )
    )
    return len(document_index), n_tokens


class PackedFileReader:
    """Random-access reader for an open packed file. Each read fetches and verifies only the blocks it needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = max(0, source.size() - FOOTER.size)
        footer = source.read_at(FOOTER.size, footer_offset)
        if len(footer) < FOOTER.size or not footer.startswith(MAGIC):
            raise ValueError("not a complete file of packed tokens")
        _, self.bits, self._block_ids, n_blocks, n_documents, self.n_tokens = (
            FOOTER.unpack(footer)
        )
        block_bytes = n_blocks * BLOCK_ENTRY_DTYPE.itemsize
        document_bytes = n_documents * DOCUMENT_ENTRY_DTYPE.itemsize
        index_data = source.read_at(
            block_bytes + document_bytes, footer_offset - document_bytes - block_bytes
        )
        self._blocks = np.frombuffer(index_data[:block_bytes], BLOCK_ENTRY_DTYPE)
        self.documents = np.frombuffer(index_data[block_bytes:], DOCUMENT_ENTRY_DTYPE)

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at token position ``start`` in this file."""
        end = start + count
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {end} lie outside a file of {self.n_tokens}"
            )
        chunks = [np.empty(0, "<u4")]
        for block_start in range(start - start % self._block_ids, end, self._block_ids):
            offset, length, checksum = self._blocks[
                block_start // self._block_ids
            ].tolist()
            packed = self._source.read_at(length, offset)
            if zlib.crc32(packed) != checksum:
                raise ValueError(f"the block at byte {offset} is damaged")
            chunks.append(
                unpack(
                    packed,
                    self.bits,
                    max(start - block_start, 0),
                    min(end - block_start, self._block_ids),
                )
            )
        return np.concatenate(chunks)
