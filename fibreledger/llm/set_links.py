"""Find verified edges that connect each group of similar sets without enumerating all of its pairs.

Sets that share a signature are first compared with the most central of them, their *leader*, which resolves groups
of near-duplicates in linear time. Sets that share a signature but are still disconnected are then compared in tiles
of bounded size, so no connection is missed and no task has to hold an entire group.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from fibreledger.llm.runtime import get_shuffle_partitions, stored
from fibreledger.llm.signatures import PrefixScheme
from fibreledger.operators.joins import lookup_join

# Minimum and maximum tokens per block. Within these bounds, a group gets about one tile per shuffle partition.
BLOCK_TOKENS = (2**14, 2**18)


def find_similarity_edges(
    sets: DataFrame, scheme: PrefixScheme, block_tokens: tuple[int, int] = BLOCK_TOKENS
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the full similarity graph.

    ``sets`` has a unique ``node`` id, its sorted ``tokens`` and their count, ``size``. It is scanned several times.
    """
    assignments = stored(_assign_leaders(stored(_build_postings(sets, scheme)), scheme))
    leader_edges = stored(_find_leader_edges(assignments, sets, scheme))
    tiles = _tiles(
        stored(_label_neighbourhoods(assignments, leader_edges)), sets, block_tokens
    )
    tile_edges = tiles.groupBy("slot", "hub", "left_block", "right_block").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, scheme), "node long, other long"
    )
    return leader_edges.select("node", F.col("leader.node").alias("other")).union(
        tile_edges
    )


def _build_postings(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return one row per set and signature. ``member`` sorts sets by centrality, their overlap with all other sets."""

    @F.arrow_udf("array<struct<signature: long, reach: long>>")
    def compute_signatures(
        sizes: pa.Array, token_lists: pa.Array, frequency_lists: pa.Array
    ) -> pa.Array:
        (tokens, offsets), (frequencies, _) = from_list_array(
            token_lists
        ), from_list_array(frequency_lists)
        signatures_per_set = [
            scheme.signatures(size, tokens[start:end], frequencies[start:end])
            for size, (start, end) in zip(sizes.to_pylist(), pairwise(offsets))
        ]
        entries = np.array(
            [entry for bounds in signatures_per_set for entry in bounds.items()],
            np.int64,
        ).reshape(-1, 2)
        records = pa.StructArray.from_arrays(
            list(entries.T.copy()), ["signature", "reach"]
        )
        return to_list_array(
            records, lengths_to_offsets([len(bounds) for bounds in signatures_per_set])
        )

    set_tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    frequencies = (
        set_tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_tokens = (
        lookup_join(set_tokens, frequencies, ["token"], "inner")
        .groupBy("node", "size")
        .agg(
            F.collect_list(F.struct("token", "frequency")).alias("shared"),
            F.sum("frequency").alias("overlaps"),
        )
    )
    member = F.struct(
        (F.col("overlaps") / F.sqrt("size")).alias("centrality"), "node", "size"
    )
    return shared_tokens.select(
        member.alias("member"),
        F.inline(compute_signatures("size", "shared.token", "shared.frequency")),
    )


def _assign_leaders(postings: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return one row per (set, leader) pair, for each other set that leads at least one of the set's signatures.

    A posting is pruned if its overlap upper bound, ``reach``, is too low even for the smallest set with that signature.
    """
    buckets = postings.groupBy("signature").agg(
        F.max("member").alias("leader"),
        F.min("member.size").alias("smallest"),
        F.count("*").alias("members"),
    )
    return (
        lookup_join(postings, buckets.filter("members > 1"), ["signature"], "inner")
        .filter("member.node != leader.node")
        .filter(
            scheme.is_enough(F.col("reach"), F.col("member.size"), F.col("smallest"))
        )
        .groupBy("member.node", "member.size", "leader")
        .agg(
            F.collect_list(F.struct("signature", "reach")).alias("entries"),
            F.max("reach").alias("reach"),
        )
    )


def _find_leader_edges(
    assignments: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    def meets_threshold(overlap: Column) -> Column:
        return scheme.is_enough(
            overlap.cast("long"), F.col("size"), F.col("leader.size")
        )

    pairs = assignments.filter(
        meets_threshold(F.least("reach", "leader.size"))
    ).withColumn("other", F.col("leader.node"))
    pairs = lookup_join(pairs, sets.select("node", "tokens"), ["node"], "inner")
    pairs = lookup_join(
        pairs,
        sets.selectExpr("node as other", "tokens as other_tokens"),
        ["other"],
        "inner",
    )
    return pairs.filter(
        meets_threshold(F.size(F.array_intersect("tokens", "other_tokens")))
    ).select("node", "leader")


def _label_neighbourhoods(assignments: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Group leader assignments by set and ``hub`` (the leader's label), and add each set's own ``label``.

    A set's label is the most central leader it is similar to, or its own id if there is none, so sets with the same
    label are connected. Two sets that share a signature led by neither of them have a hub in common.
    """
    labels = leader_edges.groupBy("node").agg(F.max("leader")["node"].alias("label"))
    labelled = lookup_join(assignments, labels, ["node"]).withColumn(
        "other", F.col("leader.node")
    )
    return (
        lookup_join(labelled, labels.toDF("other", "hub"), ["other"])
        .groupBy(
            F.coalesce("hub", "other").alias("hub"),
            F.coalesce("label", "node").alias("label"),
            "node",
            "size",
        )
        .agg(F.flatten(F.collect_list("entries")).alias("entries"))
    )


def _tiles(
    members: DataFrame, sets: DataFrame, block_tokens: tuple[int, int]
) -> DataFrame:
    """Hash the sets of each hub with multiple labels into blocks, and replicate them to the block pairs to compare.

    The hub's largest label is assigned the last blocks, which need not be compared with each other. A hub's tiles
    are placed in consecutive partitions, with the partition id in ``slot``.
    """
    n_partitions, (min_tokens, max_tokens) = get_shuffle_partitions(
        sets.sparkSession
    ), map(F.lit, block_tokens)
    tokens_per_block = F.least(
        F.greatest(F.col("volume") / math.sqrt(n_partitions), min_tokens), max_tokens
    )
    token_counts = members.groupBy("hub", "label").agg(F.sum("size").alias("volume"))
    hubs = (
        token_counts.groupBy("hub")
        .agg(
            F.max(F.struct("volume", "label")).alias("main"),
            F.sum("volume").alias("volume"),
        )
        .filter("volume > main.volume")
        .select(
            "hub",
            F.col("main.label").alias("main_label"),
            F.ceil(F.col("main.volume") / tokens_per_block).alias("main_blocks"),
            F.ceil(F.expr("volume - main.volume") / tokens_per_block).alias(
                "stray_blocks"
            ),
        )
    )
    unresolved = lookup_join(
        lookup_join(members, hubs, ["hub"], "inner"),
        sets.select("node", "tokens"),
        ["node"],
    )
    is_main = F.col("label") == F.col("main_label")
    n_minor_blocks = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_main, n_minor_blocks + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, n_minor_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        n_minor_blocks + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1,
    )
    left = F.least("block", "opposite")
    right = F.greatest("block", "opposite")
    tiles = unresolved.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("opposite")
    ).select(
        F.pmod(F.hash("hub") + right * n_minor_blocks + left, F.lit(n_partitions))
        .cast("int")
        .alias("slot"),
        *("hub", left.alias("left_block"), right.alias("right_block")),
        *("block", "node", "label", "tokens", "entries.signature", "entries.reach"),
    )
    return tiles.repartitionById(n_partitions, "slot")


def _find_edges_in_tile(tile: pa.Table, scheme: PrefixScheme) -> pa.Table:
    """Return verified edges between the sets of two blocks, skipping pairs that are already connected.

    Only pairs that share a signature with a high enough overlap upper bound are compared.
    """
    nodes, labels, blocks = (
        tile[name].to_numpy().copy() for name in ("node", "label", "block")
    )
    tokens, token_offsets = from_list_array(tile["tokens"].combine_chunks())
    signatures, entry_offsets = from_list_array(tile["signature"].combine_chunks())
    overlap_bounds, _ = from_list_array(tile["reach"].combine_chunks())
    sizes = np.diff(token_offsets)
    entry_rows = offsets_to_row_indices(entry_offsets)
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    right_entries = np.flatnonzero(blocks[entry_rows] == right_block)
    right_entries = right_entries[np.argsort(signatures[right_entries])]
    sorted_signatures = signatures[right_entries]

    def find_candidates(row: int) -> np.ndarray:
        row_entries = slice(entry_offsets[row], entry_offsets[row + 1])
        starts, ends = (
            np.searchsorted(sorted_signatures, signatures[row_entries], side)
            for side in ("left", "right")
        )
        hits = right_entries[concat_ranges(starts, ends)]
        max_overlaps = np.minimum(
            np.repeat(overlap_bounds[row_entries], ends - starts), overlap_bounds[hits]
        )
        candidates = entry_rows[hits]
        candidates = np.flatnonzero(
            np.bincount(
                candidates[
                    scheme.is_enough(max_overlaps, sizes[row], sizes[candidates])
                ]
            )
        )
        return candidates[
            (labels[candidates] != labels[row])
            & ((candidates > row) | (left_block != right_block))
        ]

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        row_tokens = tokens[token_offsets[row] : token_offsets[row + 1]]
        candidate_tokens = tokens[
            concat_ranges(token_offsets[candidates], token_offsets[candidates + 1])
        ]
        is_shared = (
            row_tokens.take(np.searchsorted(row_tokens, candidate_tokens), mode="clip")
            == candidate_tokens
        )
        overlaps = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        return candidates[scheme.is_enough(overlaps, sizes[row], sizes[candidates])]

    edges = []
    for row in np.flatnonzero(blocks == left_block):
        for other in verify_candidates(row, find_candidates(row)):
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                edges.append((nodes[row], nodes[other]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["node", "other"]
    )
