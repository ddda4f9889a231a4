from __future__ import annotations

import random
from itertools import pairwise

import pytest
import xxhash

from fibreledger.llm.syncmers import (
    format_fingerprint,
    compute_fingerprint,
    jaccard_similarity,
    find_matching_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

K, S = 8, 2


def hash_ngram(words):
    """Reproduce Spark's xxhash64 of a word n-gram: each step rehashes a word's hash and seeds the next step."""
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), seed
        )
    return seed - 2**64 * (seed >= 2**63)


def closed_syncmers(words):
    for start in range(len(words) - K + 1):
        smer_hashes = [
            hash_ngram(words[i : i + S]) for i in range(start, start + K - S + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield start << 32 | hash_ngram(words[start : start + K]) % 2**32


def compared(spark, pairs):
    fingerprints_df = table(spark, pairs, "a string, b string").select(
        compute_fingerprint("a").alias("a"), compute_fingerprint("b").alias("b")
    )
    return fingerprints_df.select(
        jaccard_similarity("a", "b"),
        find_matching_positions("a", "b"),
        format_fingerprint("a") == format_fingerprint("b"),
    ).collect()


def test_anchors_match_closed_syncmers_and_have_bounded_gaps(spark):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, rng.randint(2 * K - S - 1, 300)) for _ in range(30)),
        "the " * 20,
        generate_text(rng, 30_000),
    ]
    docs_df = with_clashing_columns(documents(spark, list(enumerate(texts))))
    for text, anchors in docs_df.select("text", compute_fingerprint("text")).collect():
        assert anchors == list(closed_syncmers(text.split()))
        assert all(
            (current >> 32) - (previous >> 32) <= K - S
            for previous, current in pairwise(anchors)
        )


def test_moved_passage_matches_at_constant_offset(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 200)
    pairs = [
        (
            f"{passage} {generate_text(rng, 200)}",
            f"{generate_text(rng, 200)} {passage}",
        ),
        (passage, generate_text(rng, 200)),
    ]
    (similarity, matches, _), unrelated_row = compared(spark, pairs)
    assert 0.25 < similarity < 0.4 and tuple(unrelated_row) == (0.0, [], False)
    assert matches == [
        (anchor >> 32, (anchor >> 32) + 200)
        for anchor in closed_syncmers(passage.split())
    ]


def test_equivalent_texts_have_identical_fingerprints(spark):
    pairs = [
        *((text, text) for text in EDGE_CASE_TEXTS),
        (None, ""),
        ("Two  Words", "two words"),
    ]
    assert {
        (similarity, is_equal) for similarity, _, is_equal in compared(spark, pairs)
    } == {(1.0, True)}
    assert compared(spark, []) == []


def test_short_texts_differ_unsegmented_scripts_overlap_and_repeated_anchors_have_no_position(
    spark,
):
    chinese_text = "".join(chr(0x4E00 + i) for i in range(200))
    short_row, unsegmented_row, repeated_row = compared(
        spark,
        [("one", "two"), (chinese_text, chinese_text[:150]), ("la " * 30, "la " * 9)],
    )
    assert (
        short_row[0] == 0
        and 0.6 < unsegmented_row[0] < 0.9
        and tuple(repeated_row) == (1.0, [], False)
    )


def test_query_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    fingerprints_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        compute_fingerprint("text").alias("a")
    )
    fingerprints_df.select(
        jaccard_similarity("a", "a"), find_matching_positions("a", "a")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    with pytest.raises(ValueError, match="less than k"):
        compute_fingerprint("text", k=2, s=2)
