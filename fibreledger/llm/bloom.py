"""Distributed Bloom filters for approximate membership tests and duplicate detection over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_PROBES = 3
BITS_PER_HASH = 12
SEGMENT_BYTES = 2**16
MAX_FILTER_BYTES = 64 * 2**20

_SEGMENT_SCHEMA = "segment long, once binary, twice binary"


class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    def __init__(self, n_segments: int) -> None:
        self.segments = np.zeros((n_segments, SEGMENT_BYTES), np.uint8)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return self.has_bits(self.bits_of(hashes)).all(axis=1)

    def bits_of(self, hashes: np.ndarray) -> np.ndarray:
        probe_offsets = np.outer(
            (hashes >> 32) | 1, np.arange(NUM_PROBES, dtype=np.uint64)
        )
        return ((hashes[:, None] + probe_offsets) % (8 * self.segments.size)).astype(
            np.int64
        )

    def has_bits(self, bits: np.ndarray) -> np.ndarray:
        return (self.segments.reshape(-1)[bits >> 3] >> (bits & 7)) & 1 == 1

    def set_bits(self, bits: np.ndarray) -> None:
        np.bitwise_or.at(
            self.segments.reshape(-1), bits >> 3, (1 << (bits & 7)).astype(np.uint8)
        )


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_count: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur more than once in ``df``, sized for ``expected_count`` in total.

    Each task builds a seen-once and a seen-twice filter, setting a bit in the second if it is already set in the
    first. The partial filters are merged by the same rule, in parallel by segment. Only the merged seen-twice filter
    is collected to the driver. Its size is capped at ``max_bytes``, with a minimum of one segment.
    """
    return _build_merged_filter("twice", df, hash_fn, expected_count, max_bytes)


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep the rows whose 64-bit hash in ``column`` may occur in ``other_df``, without shuffling ``df``."""
    bloom = _broadcast_filter(other_df.select(column), max_bytes)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(bloom.value.contains(_to_uint64(batch[column])))

    return df.mapInArrow(filter_batches, df.schema)


def may_be_among(
    value: Column, other_df: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Check whether ``value`` occurs in ``column`` of ``other_df``, with rare false positives but no false negatives."""
    bloom = _broadcast_filter(other_df.select(F.xxhash64(column)), max_bytes)

    @F.arrow_udf("boolean")
    def contains(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.value.contains(_to_uint64(hashes)))

    return contains(F.xxhash64(value))


def _to_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _broadcast_filter(hashes: DataFrame, max_bytes: int) -> Broadcast[BloomFilter]:
    bloom = _build_merged_filter(
        "once", hashes, lambda batch: _to_uint64(batch[0]), hashes.count(), max_bytes
    )
    return hashes.sparkSession.sparkContext.broadcast(bloom)


def _build_merged_filter(
    bits_col: str,
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_count: int,
    max_bytes: int,
) -> BloomFilter:
    n_segments = max(
        1,
        min(expected_count * BITS_PER_HASH // 8 + SEGMENT_BYTES, max_bytes)
        // SEGMENT_BYTES,
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once = BloomFilter(n_segments)
        twice = BloomFilter(n_segments)
        for batch in batches:
            bits, counts = np.unique(once.bits_of(hash_fn(batch)), return_counts=True)
            twice.set_bits(bits[(counts > 1) | once.has_bits(bits)])
            once.set_bits(bits)
        for segment in np.flatnonzero(once.segments.any(axis=1)):
            yield _build_segment_batch(
                segment, once.segments[segment], twice.segments[segment]
            )

    partial = df.mapInArrow(build_partial_filters, _SEGMENT_SCHEMA)
    merged = partial.groupBy("segment").applyInArrow(_merge_segment, _SEGMENT_SCHEMA)
    bloom = BloomFilter(n_segments)
    for segment, bits in merged.select("segment", bits_col).collect():
        bloom.segments[segment] = _decompress_segment(bits)
    return bloom


def _merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, SEGMENT_BYTES), np.uint8)
    for batch in batches:
        for partial in batch.to_pylist():
            partial_once = _decompress_segment(partial["once"])
            twice |= _decompress_segment(partial["twice"]) | (once & partial_once)
            once |= partial_once
    yield _build_segment_batch(partial["segment"], once, twice)


def _build_segment_batch(
    segment: int, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    once, twice = (pa.compress(bits, "zstd", asbytes=True) for bits in (once, twice))
    return pa.record_batch({"segment": [segment], "once": [once], "twice": [twice]})


def _decompress_segment(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, SEGMENT_BYTES, "zstd"), np.uint8)
