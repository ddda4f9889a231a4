"""Compute word shingle sets and count the shingles that are exclusive to each text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.arrays import (
    SHARD_BLOB_SCHEMA,
    from_list_array,
    unpack_shard_blobs,
    hash_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    pack_shard_blobs,
)
from fibreledger.llm.runtime import get_shuffle_partitions

# The high and low 64 bits of a text's 128-bit hash.
TEXT_KEY_COLUMNS = ["high", "low"]
SHINGLES_PER_SHARD = 2_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCE_DTYPE = np.dtype([("high", "<i8"), ("low", "<i8"), ("shingle", "<u4")])
_COUNT_DTYPE = np.dtype([("high", "<i8"), ("low", "<i8"), ("n_private", "<i4")])


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, along with per-text offsets.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width`` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_hashes = hash_values(encoded.dictionary.cast(pa.binary()).to_pylist())[
        encoded.indices.to_numpy()
    ]
    sets = []
    for text_start, text_end in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        span = min(width, text_end - text_start)
        hashes = np.zeros(text_end - text_start - span + 1 if span else 0, np.uint64)
        for start in range(text_start, text_start + span):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[start : start + len(hashes)]
            )
        sorted_hashes = np.sort(hashes.view(np.int64))
        sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return np.concatenate([np.empty(0, np.int64), *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def count_exclusive_shingles(texts: DataFrame) -> DataFrame:
    """Count the ``shingles`` of each text key that occur under no other key, as ``n_private``. Zero counts are omitted.

    Shingles are compared on 32 bits within a shard, so hash collisions can cause a slight undercount but never an
    overcount. Each batch emits a shingle at most twice, regardless of how many texts contain it.
    """
    total_shingles = texts.agg(F.sum(F.size("shingles"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(texts.sparkSession), total_shingles // SHINGLES_PER_SHARD
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, unique_indices = np.unique(
                np.column_stack([batch["high"], batch["low"]]),
                axis=0,
                return_index=True,
            )
            shingles, offsets = from_list_array(batch["shingles"].take(unique_indices))
            order = np.argsort(shingles)
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[order[2:]] = shingles[order[2:]] != shingles[order[:-2]]
            shingles = shingles[keep_mask]
            row_indices = offsets_to_row_indices(offsets)[keep_mask]
            occurrences = np.rec.fromarrays(
                [*keys[row_indices].T, shingles.astype(np.uint32)],
                dtype=_OCCURRENCE_DTYPE,
            )
            yield pack_shard_blobs(occurrences, (shingles >> 32) % n_shards)

    def count_in_shard(blobs: pa.Table) -> pa.Table:
        occurrences = unpack_shard_blobs(blobs, _OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["shingle"])
        starts = find_run_starts(occurrences["shingle"][order])
        keys = np.stack([occurrences[name][order] for name in TEXT_KEY_COLUMNS])
        is_exclusive = (
            np.minimum.reduceat(keys, starts, axis=1)
            == np.maximum.reduceat(keys, starts, axis=1)
        ).all(axis=0)
        sums = _sum_by_key(
            *keys[:, starts[is_exclusive]], np.ones(is_exclusive.sum(), np.int32)
        )
        partial_counts = np.rec.fromarrays(
            [column.to_numpy() for column in sums.columns], dtype=_COUNT_DTYPE
        )
        return pa.table(
            pack_shard_blobs(partial_counts, partial_counts["high"] % n_shards)
        )

    def merge_counts(blobs: pa.Table) -> pa.Table:
        partial_counts = unpack_shard_blobs(blobs, _COUNT_DTYPE)
        return _sum_by_key(
            *(partial_counts[name].copy() for name in _COUNT_DTYPE.names)
        )

    occurrences = texts.select(*TEXT_KEY_COLUMNS, "shingles").mapInArrow(
        emit_occurrences, SHARD_BLOB_SCHEMA
    )
    partial_counts = (
        occurrences.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_in_shard, SHARD_BLOB_SCHEMA)
    )
    counts_by_shard = partial_counts.repartitionById(n_shards, "shard").groupBy("shard")
    return counts_by_shard.applyInArrow(
        merge_counts, "high long, low long, n_private long"
    )


def _sum_by_key(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> pa.Table:
    groups = pa.table({"high": high, "low": low, "count": counts}).group_by(
        TEXT_KEY_COLUMNS, use_threads=False
    )
    sums = groups.aggregate([("count", "sum")])
    return pa.table(
        {"high": sums["high"], "low": sums["low"], "n_private": sums["count_sum"]}
    )
