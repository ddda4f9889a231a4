"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical texts.
2. Prune texts with too many exclusive shingles to be similar to any other text. Counting the shingles in one part of
   the hash range across all documents is enough to prune most texts, and never produces a false negative.
3. Join the remaining texts on their prefix signatures (``signatures``) and verify the candidate pairs (``set_links``).
4. Compute the connected components of the resulting similarity graph.

Each step is materialised in the shared checkpoint directory. Shingles are compared by 64-bit hashes and texts by
128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.functions.text import quoted
from fibreledger.llm.arrays import lengths_to_offsets, to_list_array
from fibreledger.llm.bloom import bloom_prefilter
from fibreledger.llm.columns import temp_column_name, with_struct_fields
from fibreledger.llm.runtime import prepare_workers, stored
from fibreledger.llm.set_links import find_similarity_edges
from fibreledger.llm.shingles import (
    TEXT_KEY_COLUMNS,
    count_exclusive_shingles,
    compute_shingle_sets,
)
from fibreledger.llm.signatures import PrefixScheme
from fibreledger.operators.graphs import connected_components
from fibreledger.operators.joins import lookup_join


def find_near_duplicate_groups(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two rows are connected if the Jaccard similarity of their distinct ``width``-word shingles is at least
    ``threshold``, using exact arithmetic. A text with fewer than ``width`` words is a single shingle. A text that is
    null or has no words has no shingles and matches nothing. Ids need not be unique: duplicate rows are all returned,
    sharing an id does not connect two rows, and ``component_id`` is null only if every id in the component is null.
    """
    members_df = _assign_groups(docs_df, width, threshold)
    return members_df.selectExpr(
        "doc_id", "size as n_shingles", "first.doc_id as component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken deterministically. Rows with no words are kept unless they duplicate both the id and the text of
    another row.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    row_key = F.struct("doc_id", *TEXT_KEY_COLUMNS)
    canonical_df = (
        _assign_groups(docs_df, width, threshold)
        .filter(row_key == F.col("first"))
        .select(row_key.alias(key_col))
    )
    retained_df = docs_df.withColumn(
        key_col, F.struct(F.col("doc_id").alias("doc_id"), *_build_text_key())
    ).join(canonical_df, key_col, "left_semi")
    tiebreaker = F.to_json(F.struct(*map(quoted, docs_df.drop("text").columns)))
    ranked_df = retained_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def _assign_groups(docs_df: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row's ``doc_id``, text key, ``size`` and ``first`` (the id and text key of its canonical row)."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(10**6))
    prepare_workers(docs_df.sparkSession)
    prefilter_df = stored(_build_prefilter_rows(docs_df, width, scheme))
    texts_df = (
        prefilter_df.filter("size > 0")
        .groupBy(*TEXT_KEY_COLUMNS, "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    texts_df = stored(
        texts_df.join(count_exclusive_shingles(prefilter_df), TEXT_KEY_COLUMNS, "left")
    )

    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    sets_df = stored(
        _build_full_shingle_sets(
            docs_df,
            texts_df.filter(scheme.is_enough(max_overlap, F.col("size"), max_overlap)),
            width,
        )
    )
    components_df = connected_components(find_similarity_edges(sets_df, scheme))

    row_key = F.struct("doc_id", *TEXT_KEY_COLUMNS)
    nodes_df = (
        sets_df.drop("tokens")
        .join(components_df, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    min_row_key = F.min(F.struct(F.isnull("doc_id"), row_key.alias("row")))["row"]
    members_df = lookup_join(
        nodes_df, nodes_df.groupBy("root").agg(min_row_key.alias("first")), ["root"]
    )
    canonical_key = F.coalesce("first", row_key).alias("first")
    canonical_df = texts_df.join(
        members_df.select(*TEXT_KEY_COLUMNS, "first"), TEXT_KEY_COLUMNS, "left"
    ).select(*TEXT_KEY_COLUMNS, canonical_key)
    return lookup_join(prefilter_df, canonical_df, TEXT_KEY_COLUMNS).select(
        "doc_id", *TEXT_KEY_COLUMNS, "size", canonical_key
    )


def _build_text_key() -> list[Column]:
    return [F.xxhash64(F.lit(name), "text").alias(name) for name in TEXT_KEY_COLUMNS]


def _build_prefilter_rows(
    docs_df: DataFrame, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Compute each row's shingle count (``size``) and a hash-based sample of its ``shingles``.

    The sampled fraction of the hash range is twice the fraction of shingles that a similar text may be missing.
    """
    max_hash = int(min(1, 2 * (1 - scheme.threshold)) * (2**64 - 1)) - 2**63

    @F.arrow_udf("struct<size: long, shingles: array<long>>")
    def sample_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, width)
        is_sampled = shingles <= max_hash
        sampled_shingles = to_list_array(
            shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), sampled_shingles], ["size", "shingles"]
        )

    keyed_df = docs_df.select(
        F.col("doc_id").alias("doc_id"), *_build_text_key(), "text"
    )
    return with_struct_fields(keyed_df, sample_shingles("text")).drop("text")


def _build_full_shingle_sets(
    docs_df: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Return each candidate with its full shingle set (``tokens``) and a ``node`` id, stable only once materialised."""

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(*compute_shingle_sets(texts, width))

    texts_df = bloom_prefilter(
        docs_df.select(*_build_text_key(), "text"), candidates_df, "high"
    )
    candidate_texts_df = lookup_join(
        texts_df, candidates_df, TEXT_KEY_COLUMNS, "inner"
    ).dropDuplicates(TEXT_KEY_COLUMNS)
    sets_df = candidate_texts_df.select(
        "doc_id", *TEXT_KEY_COLUMNS, "size", compute_shingles("text").alias("tokens")
    )
    return sets_df.withColumn("node", F.monotonically_increasing_id())
