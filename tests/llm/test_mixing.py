from __future__ import annotations

import random
from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest

from fibreledger.llm import mixing, queries
from fibreledger.llm.mixing import mix_sources, repeat_rows, assign_round_robin_weights
from tests.feed_rows import values
from tests.llm.corpus import documents, table, with_clashing_columns


def compute_capped_allocation(sizes, weights, budget):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_weights_df(spark, weights):
    return table(spark, list(weights.items()), "source string, weight double")


def test_sample_sources_reach_target_size_within_half_a_document(
    spark, sample_dir, sample_documents
):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.size == len(sample_documents[row.doc_id]["text"].split())
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_capped_allocation(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), budget=1.5
    )
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        full_epochs = int(targets[source] / sizes[source])
        assert {row.copies for row in rows} <= {full_epochs, min(full_epochs + 1, 2)}


def test_sampling_is_size_weighted_and_independent_of_row_order_and_histogram_bins(
    spark, monkeypatch
):
    rows = [
        (doc_id, "w " * [1, 4, 16][doc_id % 3], None, "hot") for doc_id in range(6000)
    ]
    weights_df = make_weights_df(spark, {"hot": 1.0})
    mixed_rows = values(
        mix_sources(documents(spark, rows), weights_df, budget=1.5),
        "doc_id",
        "size",
        "copies",
    )
    probability_scale = 0.5 * (1 + 4 + 16) / (1 + 4 * 2 + 16 * 4)
    for size in (1, 4, 16):
        extra_copy_rate = np.mean(
            [copies - 1 for _, doc_size, copies in mixed_rows if doc_size == size]
        )
        assert extra_copy_rate == pytest.approx(probability_scale * size**0.5, abs=0.03)

    monkeypatch.setattr(mixing, "BINS_PER_UNIT", 1)
    random.Random(1).shuffle(rows)
    assert (
        values(
            mix_sources(documents(spark, rows), weights_df, budget=1.5),
            "doc_id",
            "size",
            "copies",
        )
        == mixed_rows
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "x", None, source) for source in ("b", None, "É", "B", "", "b")]
    )
    assert values(assign_round_robin_weights(docs_df, [5, 2, 1])) == [
        (None, 2),
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("É", 5),
    ]


def test_handles_nulls_duplicates_and_budget_exceeding_caps(spark):
    rows = [
        (None, "a\x0bb\xa0c", None, None),
        (1, None, None, "blank"),
        (2, " ", None, None),
    ]
    rows += [
        (3, "no weight", None, "unlisted"),
        (4, "w " * 200_000, None, "long"),
        *[(5, "twice", None, "long")] * 2,
    ]
    weights_df = make_weights_df(
        spark, {None: 1.0, "blank": 9.0, "long": 1.0, "absent": 4.0}
    )
    mixed_df = mix_sources(
        with_clashing_columns(documents(spark, rows)), weights_df, budget=5
    )
    assert values(mixed_df, "doc_id", "size", "source_size", "target", "copies") == [
        (None, 2, 2, 4.0, 2),
        (1, 0, 0, 0.0, 0),
        (2, 0, 2, 4.0, 0),
        (3, 2, 2, 0.0, 0),
        (4, 200_000, 200_002, 400_004.0, 2),
        *[(5, 1, 200_002, 400_004.0, 2)] * 2,
    ]
    assert values(repeat_rows(mixed_df), "doc_id", "weight") == [
        (doc_id, "mine") for doc_id in (None, None, 4, 4, 5, 5, 5, 5)
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()
