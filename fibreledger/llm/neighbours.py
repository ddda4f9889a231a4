"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to its most probable index partition. A query probes its most probable partitions, with the
number of probes calibrated against a brute-force search, and the candidates are ranked by exact distance. Neither
vectors nor queries are broadcast: they are cogrouped into tiles of bounded size, so a skewed partition is spread over
many tasks.

Both inputs have ``vec_id`` and ``embedding`` columns. Rows with a null id are ignored, as are vectors that are null,
empty or all zeros, contain a null or non-finite component, or do not match the index dimension. Rows are deduplicated
by id, keeping the lexicographically smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.arrays import lengths_to_offsets, to_list_array
from fibreledger.llm.learned_partitions import PartitionRouter, fit_partition_router
from fibreledger.llm.runtime import prepare_workers, stored
from fibreledger.operators.ranking import top_n_per_key

MIN_SAMPLES_PER_PARTITION = 32
TILE_VECTORS = (256, 8192)
TILE_QUERIES = 8192
QUERIES_PER_MATMUL = 256

_HIT_SCHEMA = "query_id long, vec_id long, part int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vectors`` with their partition id in ``part``, plus the router and the partition ``sizes``."""

    vectors: DataFrame
    router: PartitionRouter
    sizes: np.ndarray


def build_index(embeddings: DataFrame, sample_size: int = 16_384) -> VectorIndex:
    """Index all vectors of the most common dimension, learning the partitions from at most ``sample_size`` of them.

    The number of partitions is the square root of the vector count, capped by what the sample can support.
    """
    prepare_workers(embeddings.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimensions, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = _deduplicate_vectors(valid_df, dimensions)
    sample = np.unique(
        _to_matrix(
            _sample_vectors(vectors, count, sample_size)["embedding"], dimensions
        ),
        axis=0,
    )
    router = fit_partition_router(
        sample, max(1, min(math.isqrt(count), len(sample) // MIN_SAMPLES_PER_PARTITION))
    )

    @F.arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.best_parts(_to_matrix(batch, dimensions)), pa.int32())

    indexed_vectors = stored(vectors.withColumn("part", assign_partition("embedding")))
    return VectorIndex(
        indexed_vectors, router, _count_rows_per_partition(indexed_vectors, router)
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    trial_size: int = 256,
) -> DataFrame:
    """Return each query's approximate neighbours: ``query_id``, ``rank``, ``vec_id`` and exact distance as ``score``.

    Each query returns ``count`` rows, or all vectors if there are fewer. A query never matches its own id, and ties
    are broken by the smaller id. Up to ``trial_size`` queries are also searched by brute force to calibrate
    ``n_probes``, the number of partitions needed to reach the target ``recall``. ``trial_recall`` is the recall
    measured on those queries.
    """
    if count < 1 or not 0 < recall <= 1:
        raise ValueError("count must be positive, and recall above 0 and at most 1")
    router = index.router
    sizes = index.sizes
    dimensions = len(index.router.centre)
    queries = stored(
        _deduplicate_vectors(_filter_valid_embeddings(queries), dimensions)
    )
    required_probes = _count_required_probes(
        index, _sample_vectors(queries, queries.count(), trial_size), count
    )
    n_probes = int(np.quantile(required_probes, recall, method="higher"))

    @F.arrow_udf("array<int>")
    def select_partitions(batch: pa.Array) -> pa.Array:
        ranked = router.ranked_parts(_to_matrix(batch, dimensions))
        needs_more_candidates = (
            np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= count
        )
        probe_mask = (
            (np.arange(router.n_parts) < n_probes) | needs_more_candidates
        ) & (sizes[ranked] > 0)
        return to_list_array(
            ranked[probe_mask].astype(np.int32),
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )

    routed = stored(queries.withColumn("parts", select_partitions("embedding")))
    hits = _search_partitions(
        index,
        routed.select("vec_id", "embedding", F.explode("parts").alias("part")),
        count,
    )
    return top_n_per_key(hits, ["query_id"], ["score", "vec_id"], count, "rank").select(
        *("query_id", "rank", "vec_id", "score"),
        F.lit(n_probes).alias("n_probes"),
        F.lit(float(np.mean(required_probes <= n_probes))).alias("trial_recall"),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("bigint(vec_id) as vec_id", "embedding as embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        vectors.filter(F.size("embedding") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Deterministically sample at most ``size`` of the ``count`` vectors by hashing their ids."""
    uniform = F.xxhash64("vec_id") / 2.0**64 + 0.5
    return (
        vectors.filter(uniform * count <= 2 * size)
        .orderBy(uniform, "vec_id")
        .limit(size)
        .toArrow()
        .sort_by("vec_id")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _count_rows_per_partition(df: DataFrame, router: PartitionRouter) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(router.n_parts)])


def _count_required_probes(
    index: VectorIndex, trial_queries: pa.Table, count: int
) -> np.ndarray:
    """Return the number of partitions that must be probed to find each true neighbour of the trial queries."""
    dimensions = len(index.router.centre)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_tile(
                trial_queries, pa.table(batch), dimensions, count
            ).to_batches()

    ground_truth = top_n_per_key(
        index.vectors.mapInArrow(search_batches, _HIT_SCHEMA),
        ["query_id"],
        ["score", "vec_id"],
        count,
        "rank",
    )
    ranked = index.router.ranked_parts(
        _to_matrix(trial_queries["embedding"], dimensions)
    )
    partition_ranks = dict(
        zip(trial_queries["vec_id"].to_pylist(), np.argsort(ranked, axis=1) + 1)
    )
    return np.array(
        [partition_ranks[hit.query_id][hit.part] for hit in ground_truth.collect()]
        or [1]
    )


def _search_partitions(index: VectorIndex, probes: DataFrame, count: int) -> DataFrame:
    """Split each partition's vectors and queries into slices, and search every pair of slices independently."""

    def count_slices(rows_per_partition: np.ndarray, rows_per_slice: float) -> Column:
        return F.lit(np.ceil(rows_per_partition / rows_per_slice).astype(np.int32))[
            F.col("part")
        ]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.filter(n_slices[replica_col] > 0).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), n_slices[salt_col])
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_slices[replica_col] - 1))
        )

    n_slices = {
        "vector_slice": count_slices(
            index.sizes, np.clip(2 * index.sizes.mean(), *TILE_VECTORS)
        ),
        "query_slice": count_slices(
            _count_rows_per_partition(probes, index.router), TILE_QUERIES
        ),
    }
    queries = salt_and_replicate(probes, "query_slice", "vector_slice").groupBy(
        "part", *n_slices
    )
    vectors = salt_and_replicate(index.vectors, "vector_slice", "query_slice").groupBy(
        "part", *n_slices
    )
    dimensions = len(index.router.centre)
    return queries.cogroup(vectors).applyInArrow(
        lambda tile_queries, tile_vectors: _search_tile(
            tile_queries, tile_vectors, dimensions, count
        ),
        _HIT_SCHEMA,
    )


def _search_tile(
    queries: pa.Table, vectors: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return each query's nearest vectors in a tile.

    A matrix product shortlists candidates, allowing for rounding error, and they are then ranked by exact distance.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_points = _to_matrix(queries["embedding"], dimensions)
    ids = vectors["vec_id"].to_numpy()
    points = _to_matrix(vectors["embedding"], dimensions)
    sq_norms = (points**2).sum(axis=1)
    tolerance = 8 * dimensions * np.finfo(np.float64).eps
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(query_ids) if len(ids) else 0, QUERIES_PER_MATMUL):
        block = query_points[start : start + QUERIES_PER_MATMUL]
        estimates = sq_norms - 2 * block @ points.T
        # Keep one extra candidate, because the query's own row may be among them.
        kth = min(count, len(ids) - 1)
        thresholds = np.partition(estimates, kth, axis=1)[:, kth] + tolerance * (
            sq_norms.max() + (block**2).sum(axis=1)
        )
        for query_id, query, is_pruned in zip(
            query_ids[start:], block, estimates > thresholds[:, None]
        ):
            rows = np.flatnonzero(~is_pruned & (ids != query_id))
            distances = np.sqrt(((points[rows] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[rows], distances))[:count]
            hits.append((np.full(len(top_k), query_id), rows[top_k], distances[top_k]))
    hit_query_ids, rows, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": ids[rows],
            "part": vectors["part"].take(rows),
            "score": scores,
        }
    )
