"""Deduplicate lines that recur across documents, such as menus, footers and notices.

Two Bloom filters identify candidate duplicate lines. Only these candidates are shuffled, as SHA-256 digests, to get
exact document counts and choose the document that keeps each line. A further filter on the documents with lines to
drop lets the other documents bypass the shuffle, regardless of how many candidate lines they contain.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.arrays import (
    from_list_array,
    hash_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from fibreledger.llm.bloom import MAX_FILTER_BYTES, may_be_among, build_duplicate_filter
from fibreledger.llm.columns import with_struct_fields, with_lookup_fields
from fibreledger.llm.runtime import prepare_workers, stored
from fibreledger.operators.joins import lookup_join


def deduplicate_lines(
    docs_df: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    expected_lines: int | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after ASCII whitespace trimming and ASCII lowercasing. A line of at least ``min_chars`` code
    points that appears in at least ``min_documents`` documents is kept only in the document with the smallest
    ``doc_id``, or the largest for ``keep="last"``. All occurrences within that document are kept.

    The Bloom filters are sized for ``expected_lines``, which is computed from the input if omitted.
    ``max_filter_bytes`` caps each broadcast; an undersized filter yields more false positives but the same result.

    A null text is replaced with an empty string, which counts as one line. Rows that share an id count as one document
    and are all returned. The same applies to rows with a null id, which are never chosen to keep a duplicate line.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    spark = docs_df.sparkSession
    prepare_workers(spark)
    text = F.coalesce("text", F.lit(""))
    n_lines = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")
    if expected_lines is None:
        expected_lines = docs_df.agg(F.sum(n_lines)).first()[0] or 0

    def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
        return hash_values(LineBatch(batch[0], min_chars).keys)

    duplicate_filter = spark.sparkContext.broadcast(
        build_duplicate_filter(
            docs_df.select(text), hash_lines, expected_lines, max_filter_bytes
        )
    )

    @F.arrow_udf("array<struct<line: int, digest: binary>>")
    def find_candidate_lines(texts: pa.Array) -> pa.Array:
        lines = LineBatch(texts, min_chars)
        return lines.numbered_digests(
            duplicate_filter.value.contains(hash_values(lines.keys))
        )

    def build_result(output_text: Column, n_dropped: Column) -> Column:
        return F.struct(
            output_text.alias("text"),
            n_lines.alias("n_lines"),
            n_dropped.cast("long").alias("n_dropped"),
        )

    def apply_removals(removals: Column) -> Column:
        output_text = F.arrow_udf(_remove_lines, "string")(text, removals["lines"])
        return build_result(
            output_text, F.coalesce(F.array_size(removals["lines"]), F.lit(0))
        )

    row_key = F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )
    candidates_df = stored(
        docs_df.select(row_key.alias("key"), F.inline_outer(find_candidate_lines(text)))
    )
    removals_df = stored(
        _find_lines_to_drop(
            candidates_df.filter("digest is not null"), min_documents, keep
        )
    )
    may_have_removals = may_be_among(row_key, removals_df, "key", max_filter_bytes)
    # Force a sort-merge join: line numbers compress so well that their on-disk size understates the broadcast size.
    deduplicated_df = with_lookup_fields(
        docs_df.filter(may_have_removals),
        row_key,
        removals_df.hint("merge"),
        apply_removals,
    )
    return deduplicated_df.union(
        with_struct_fields(
            docs_df.filter(~may_have_removals), build_result(text, F.lit(0))
        )
    )


def _find_lines_to_drop(
    candidates_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to drop (``lines``) for each row ``key``."""
    canonical_doc_id = F.min("key.doc_id") if keep == "first" else F.max("key.doc_id")
    duplicates_df = (
        candidates_df.groupBy("digest")
        .agg(
            F.count_distinct(F.struct("key.doc_id")).alias("documents"),
            canonical_doc_id.alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped_lines_df = lookup_join(
        candidates_df, duplicates_df, ["digest"], "inner"
    ).filter("not key.doc_id <=> keeper")
    return dropped_lines_df.groupBy("key").agg(F.collect_set("line").alias("lines"))


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
    return line_lists.flatten(), line_lists.offsets.to_numpy().astype(np.int64)


def _remove_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    """Remove the lines at the given zero-based positions from each text. A null list leaves the text unchanged."""
    (lines, offsets), (drop_indices, drop_offsets) = _split_lines(
        texts
    ), from_list_array(line_numbers)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[offsets[offsets_to_row_indices(drop_offsets)] + drop_indices] = False
    return pc.binary_join(
        to_list_array(lines.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]),
        "\n",
    )


class LineBatch:
    """The lines of a batch of texts. ``keys`` holds the normalised lines with at least ``min_chars`` code points."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        lines, self._offsets = _split_lines(texts)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        self._key_lines = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.keys = keys.take(self._key_lines).cast(pa.binary()).to_pylist()

    def numbered_digests(self, mask: np.ndarray) -> pa.ListArray:
        """Return the ``line`` number and ``digest`` of each key selected by ``mask``, as one list per text."""
        line_indices = self._key_lines[mask]
        offsets = np.searchsorted(line_indices, self._offsets)
        line_numbers = (
            line_indices - self._offsets[offsets_to_row_indices(offsets)]
        ).astype(np.int32)
        digests = pa.array(
            [sha256(key).digest() for key in compress(self.keys, mask)], pa.binary()
        )
        return to_list_array(
            pa.StructArray.from_arrays([line_numbers, digests], ["line", "digest"]),
            offsets,
        )
