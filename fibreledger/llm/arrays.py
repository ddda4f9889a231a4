"""Executor-side helpers for ragged arrays, stored as a flat values array and ``n_rows + 1`` row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHARD_BLOB_SCHEMA = "shard int, records binary"


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    values, inner_offsets = from_list_array(lists)
    return to_list_array(values, inner_offsets[offsets])


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array. Null strings are treated as empty."""
    raw = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(raw) + 1, raw.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def pack_shard_blobs(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary blob per shard to avoid per-row shuffle overhead for small records."""
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    blobs = to_binary_array(
        records[order].view(np.uint8), np.append(starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {"shard": shards[order[starts]].astype(np.int32), "records": blobs}
    )


def unpack_shard_blobs(blobs: pa.Table, dtype: np.dtype) -> np.ndarray:
    return from_string_array(blobs["records"].combine_chunks())[0].view(dtype)
