from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fibreledger.llm import queries, set_links
from fibreledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fibreledger.llm.runtime import prepare_workers
from fibreledger.llm.shingles import count_exclusive_shingles, compute_shingle_sets
from fibreledger.llm.signatures import PrefixScheme
from tests.feed_rows import values
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def find_similar_pairs(sets, threshold):
    return {
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def make_token_sets_df(spark, sets):
    prepare_workers(spark)
    rows = [(node, len(tokens), sorted(tokens)) for node, tokens in sets.items()]
    return table(spark, rows, "node long, size long, tokens array<long>")


def test_shingles_normalise_only_ascii_case_and_whitespace():
    texts = ["a b c a b c", "\tA  b\x0bC\na B c ", "a b", "É", "é", "a\xa0b", " ", None]
    hashes, offsets = compute_shingle_sets(pa.array(texts), width=3)
    sets = [tuple(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    assert [len(shingles) for shingles in sets] == [3, 3, 1, 1, 1, 1, 0, 0]
    assert sets[0] == sets[1] and len(set(sets[1:7])) == 6


@pytest.mark.parametrize("threshold", ["1/10", "1/2", "4/5", "17/20", "1"])
def test_sets_at_threshold_share_a_signature_that_passes_the_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    scheme = PrefixScheme(Fraction(threshold), class_limits=(3, 6))
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        overlap = math.ceil(union_size * scheme.threshold)
        tokens, frequencies = rng.integers(
            -(2**63), 2**63, union_size
        ), rng.integers(rng.integers(2, 8), 9, union_size)
        # Worst case for prefix filtering: the tokens that are not shared sort first.
        order = (
            np.lexsort((tokens, frequencies))
            if rng.random() < 0.5
            else np.arange(union_size)
        )
        membership = np.append(
            rng.random(union_size - overlap) < rng.random(), np.full(overlap, 2)
        )
        a, b = order[membership != 0], order[membership != 1]
        signatures_a, signatures_b = (
            scheme.signatures(len(indices), tokens[indices], frequencies[indices])
            for indices in (a, b)
        )
        assert any(
            scheme.is_enough(min(signatures_a[key], signatures_b[key]), len(a), len(b))
            for key in signatures_a.keys() & signatures_b.keys()
        )


def test_frequent_tokens_use_composite_signatures_and_signature_count_is_linear():
    scheme = PrefixScheme(Fraction(4, 5))
    tokens = np.random.default_rng(2).integers(2**62, size=20_000)
    rare_signatures = scheme.signatures(len(tokens), tokens, np.full(len(tokens), 2))
    frequent_signatures = scheme.signatures(
        len(tokens), tokens, np.full(len(tokens), 10**6)
    )
    assert len(rare_signatures) == 4001 and set(rare_signatures) <= set(tokens)
    assert set(frequent_signatures).isdisjoint(tokens) and len(
        frequent_signatures
    ) < 2 * len(tokens)


def test_counts_exclusive_shingles_across_partitions(spark):
    prepare_workers(spark)
    rng = random.Random(3)
    universe = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    sets = {key: [universe[0], *rng.sample(universe[1:], 20)] for key in range(100)}
    doc_frequencies = Counter(
        shingle for shingles in sets.values() for shingle in shingles
    )
    rows = [(key % 7, key, shingles) for key, shingles in sets.items()] * 3
    counts_df = count_exclusive_shingles(
        table(spark, rows, "high long, low long, shingles array<long>")
    )
    assert values(counts_df, "low", "n_private") == [
        (key, sum(doc_frequencies[s] == 1 for s in sets[key])) for key in sets
    ]


def test_components_match_brute_force_when_groups_span_many_tiles(spark):
    rng, threshold = random.Random(4), Fraction(4, 5)
    universe = [rng.getrandbits(63) for _ in range(400)]
    bases = [rng.sample(universe, size) for size in (12, 60, 70, 130)]
    sets = {}
    for node in range(400):
        base = rng.choice(bases)
        sets[node] = {
            *rng.sample(base, round(len(base) * rng.uniform(0.8, 0.91))),
            *rng.sample(universe, node % 3),
        }
    similar_pairs = find_similar_pairs(sets, threshold)
    edges = values(
        set_links.find_similarity_edges(
            make_token_sets_df(spark, sets),
            PrefixScheme(threshold, (4, 90)),
            (99, 3000),
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert connected_components(sets, edges) == connected_components(
        sets, similar_pairs
    )
    assert 20 < len(set(connected_components(sets, similar_pairs).values())) < 380


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    rng = random.Random(5)
    base = [rng.getrandbits(63) for _ in range(100)]
    near_duplicates = [
        [*rng.sample(base, 92), *(rng.getrandbits(63) for _ in range(8))]
        for _ in range(1500)
    ]
    sets = dict(enumerate([base, *near_duplicates]))
    original_tiles, tile_dfs = set_links._tiles, []
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    edges = values(
        set_links.find_similarity_edges(
            make_token_sets_df(spark, sets), PrefixScheme(Fraction(4, 5))
        )
    )
    assert set(connected_components(sets, edges).values()) == {0}
    assert len(edges) < 2 * len(sets) and tile_dfs[0].isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("similar_documents", sample_dir)
    assert values(queries.similar_documents(spark, sample_dir)) == expected
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50


@pytest.fixture(scope="module")
def odd_documents(spark):
    def make_numbered_words(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    long_text = generate_text(random.Random(6), 100_000)
    chain_rows = [
        (3, make_numbered_words(0, 24)),
        (2, make_numbered_words(0, 20)),
        (1, make_numbered_words(2, 20)),
        (4, make_numbered_words(0, 30)),
    ]
    duplicate_rows = [
        (None, "two words"),
        (7, "Two  Words"),
        (7, "Two  Words"),
        (7, "unrelated"),
        (None, "alone"),
    ]
    rows = [
        *chain_rows,
        *duplicate_rows,
        (8, None),
        (9, ""),
        (10, ""),
        (11, f"{long_text} more"),
        (12, long_text),
    ]
    return with_clashing_columns(documents(spark, rows))


def test_grouping_handles_threshold_transitive_matches_nulls_and_duplicates(
    odd_documents,
):
    assert values(
        find_near_duplicate_groups(odd_documents), "doc_id", "component_id"
    ) == [
        *[
            (None, None),
            (None, 7),
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 4),
            (7, 7),
            (7, 7),
            (7, 7),
        ],
        *[(8, 8), (9, 9), (10, 10), (11, 11), (12, 11)],
    ]


def test_keeps_one_row_per_group_with_all_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert values(deduplicated_df, "doc_id", "high") == [
        (doc_id, "mine") for doc_id in (None, 1, 4, 7, 7, 8, 9, 10, 11)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
