from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fibreledger.llm import neighbours, queries
from fibreledger.llm.learned_partitions import (
    bisect_recursively,
    build_knn_graph,
    refine_partitions,
)
from fibreledger.llm.neighbours import build_index, find_nearest_neighbours
from tests.feed_rows import values
from tests.llm.corpus import table, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_points(n_points):
    rng = np.random.default_rng(1)
    return 4 * rng.normal(size=(20, 8))[rng.integers(20, size=n_points)] + rng.normal(
        size=(n_points, 8)
    )


def compute_recall(results, points, query_ids):
    """Validate the ranks and distances in the results, then return recall@10 against exact search."""
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[[row.vec_id for row in rows]]), abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def test_refinement_reduces_edge_cut_and_keeps_partitions_balanced():
    points = generate_clustered_points(1600)
    graph = build_knn_graph(points)
    initial_labels = bisect_recursively(points, 16)
    refined_labels = refine_partitions(graph, initial_labels, 16)
    assert (refined_labels[graph] != refined_labels[:, None]).sum() < 0.9 * (
        initial_labels[graph] != initial_labels[:, None]
    ).sum()
    assert (
        95
        <= np.bincount(refined_labels).min()
        <= np.bincount(refined_labels).max()
        <= 105
    )


def test_sample_embeddings_meet_recall_target(spark, large_sample_dir):
    vectors = (
        pq.read_table(f"{large_sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    results = queries.nearest_embeddings(spark, large_sample_dir).collect()
    assert (
        compute_recall(results, np.array(vectors), range(0, len(vectors), 100)) >= 0.9
    )


def test_clustered_vectors_need_few_probes_even_for_queries_outside_the_tuning_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 40)
    points = generate_clustered_points(3000)
    points[2000:] = points[0]
    embeddings_df = table(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, sample_size=2000)
    results = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id % 5 = 0"), trial_size=100
    ).collect()
    assert index.sizes.sum() == 3000 and results[0].n_probes <= index.router.n_parts / 4
    assert compute_recall(results, points, range(0, 3000, 5)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 2005] == [
        0,
        *range(2000, 2005),
        *range(2006, 2010),
    ]


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1e8, 1.0]),
        (1, [1e8, 2.0]),
        (1, [1e8, 2.0]),
        (2, [1e8, 0.0]),
        (3, [1e8, 1.5]),
        (3, [2e8, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1e8, 1.0])]
    embeddings_df = with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 3, 0.5),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).isEmpty()
