from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibreledger.llm import line_dedup, queries
from fibreledger.llm.bloom import SEGMENT_BYTES, may_be_among, build_duplicate_filter
from fibreledger.llm.line_dedup import deduplicate_lines
from fibreledger.llm.runtime import prepare_workers
from tests.feed_rows import values
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    generate_text,
    with_clashing_columns,
)

FOOTER = "twenty characters ok"


def run_line_dedup(docs_df, **options):
    return values(
        deduplicate_lines(docs_df, **options), "doc_id", "text", "n_lines", "n_dropped"
    )


def test_bloom_filter_contains_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    prepare_workers(spark)
    hashes_df = spark.range(0, 110_000, numPartitions=4).select(
        F.xxhash64(F.col("id") % 100_000)
    )
    hashes = hashes_df.toArrow()[0].to_numpy().view(np.uint64)
    duplicate_filter = build_duplicate_filter(
        hashes_df,
        lambda batch: batch[0].to_numpy().view(np.uint64),
        110_000,
        max_bytes=2**20,
    )
    assert len(duplicate_filter.segments) > 1
    assert (
        duplicate_filter.contains(hashes[:10_000]).all()
        and duplicate_filter.contains(hashes[10_000:100_000]).mean() < 0.02
    )


def test_membership_check_has_no_false_negatives_and_few_false_positives(spark):
    prepare_workers(spark)
    keys_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "struct(nullif(id, 0)) as key", "id % 3 = 0 as known"
    )
    match_counts = dict(
        keys_df.filter(may_be_among(F.col("key"), keys_df.filter("known"), "key"))
        .groupBy("known")
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000 and match_counts.get(False, 0) < 400


def test_bloom_filter_false_positives_leave_documents_unchanged(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "may_be_among", lambda *_: F.lit(True))
    rows = [
        (1, FOOTER),
        (2, f"a\n{FOOTER}\nb"),
        (3, FOOTER),
        (4, "\nits own\n"),
        (5, None),
    ]
    expected = [
        (1, FOOTER, 1, 0),
        (2, "a\nb", 3, 1),
        (3, "", 1, 1),
        (4, "\nits own\n", 3, 0),
        (5, "", 1, 0),
    ]
    assert run_line_dedup(documents(spark, rows)) == expected


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql("deduplicated_lines", sample_dir)
    assert values(queries.deduplicated_lines(spark, sample_dir)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_line_length_case_folding_and_document_count_boundaries(spark):
    short_line, accented_line = "é" * 19, "É" * 20
    rows = [
        (
            1,
            f"{FOOTER}\n{short_line}\n{FOOTER}\n{accented_line}\nonly in two documents",
        ),
        (
            2,
            f"\t {FOOTER.upper()}\x0b\r\n{short_line}\n{accented_line}\nonly in two documents\nonly in two documents\n",
        ),
        (3, f"{short_line}\n{accented_line.lower()}\n{FOOTER}\n\xa0{FOOTER}"),
        (4, FOOTER),
    ]
    assert run_line_dedup(documents(spark, rows)) == [
        (*rows[0], 5, 0),
        (2, rows[1][1].partition("\n")[2], 6, 1),
        (3, f"{short_line}\n{accented_line.lower()}\n\xa0{FOOTER}", 4, 1),
        (4, "", 1, 1),
    ]


def test_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (1, f"x\n{FOOTER}"),
        (2, FOOTER),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "the same id three times is one document")] * 3
    result_df = deduplicate_lines(
        with_clashing_columns(documents(spark, rows)), keep="last"
    )
    assert values(result_df, "doc_id", "text", "n_lines", "n_dropped", "key") == [
        (*row, "mine")
        for row in [
            (None, "", 1, 1),
            *[(1, "", 1, 1)] * 2,
            (1, "x", 2, 1),
            (2, FOOTER, 1, 0),
            (3, "", 1, 0),
            (4, "", 1, 0),
            *[(*rows[-1], 1, 0)] * 3,
        ]
    ]


def test_result_is_exact_with_saturated_bloom_filter_and_very_long_texts(spark):
    long_line = generate_text(random.Random(1), 50_000)
    unique_texts = {
        doc_id: "\n".join(
            f"line {line_no:012d} of document {doc_id}"
            for line_no in range(SEGMENT_BYTES)
        )
        for doc_id in range(3)
    }
    docs_df = documents(
        spark,
        [(doc_id, f"{text}\n{long_line}") for doc_id, text in unique_texts.items()],
    )
    actual = run_line_dedup(docs_df, max_filter_bytes=1)
    assert [text for _, text, _, _ in actual] == [
        f"{unique_texts[0]}\n{long_line}",
        unique_texts[1],
        unique_texts[2],
    ]


def test_accepts_empty_input_and_rejects_invalid_min_documents(spark):
    assert run_line_dedup(documents(spark, [])) == []
    with pytest.raises(ValueError, match="at least 2"):
        run_line_dedup(documents(spark, []), min_documents=1)
