"""Tests for licence detection. All notices and copyright holders are synthetic."""

from __future__ import annotations

import random
import textwrap
from itertools import pairwise

import pytest

from fibreledger.llm import queries
from fibreledger.llm.licence_templates import (
    LICENCE_TEXTS,
    LicenceTemplate,
    build_standard_templates,
)
from fibreledger.llm.licences import (
    TemplateMatcher,
    tokenize_and_normalise,
    scan_licences,
)
from tests.feed_rows import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

MATCHER = TemplateMatcher(build_standard_templates(), threshold=0.8)
NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def dice_coefficient(text_a, text_b):
    bigrams_a, bigrams_b = (
        set(pairwise(tokenize_and_normalise(text))) for text in (text_a, text_b)
    )
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


def test_size_filtering_finds_the_same_matches_as_brute_force():
    rng = random.Random(1)
    templates = build_standard_templates()
    n_matched = 0
    for template in templates:
        words = [
            word
            for word in tokenize_and_normalise(template.text)
            if rng.random() > 0.07
        ]
        text = " ".join([*words, generate_text(rng, rng.randint(0, len(words) // 2))])
        best_score = max(
            dice_coefficient(text, candidate.text) for candidate in templates
        )
        assert [match.score for match in MATCHER.matches(text)] == (
            [best_score] if best_score >= 0.8 else []
        )
        n_matched += best_score >= 0.8
    assert 0.2 < n_matched / len(templates) < 0.9


@pytest.mark.parametrize("licence", LICENCE_TEXTS)
def test_detects_rewrapped_licence_text_inside_a_document(licence):
    rng = random.Random(2)
    comment = textwrap.indent(textwrap.fill(LICENCE_TEXTS[licence].upper(), 60), "# ")
    text = f"{generate_text(rng, 300)}\nCopyright 2001 Nobody\n{comment}\n{generate_text(rng, 300)}"
    (match,) = MATCHER.matches(text)
    assert (match.licence, match.score, text[match.start : match.end]) == (
        licence,
        1.0,
        comment,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This software is distributed under the GNU General Public Licence version 2.0",
            ["GPL-2.0"],
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        (
            "(c) Nobody. All rights reserved. Released under the MIT License.",
            ["All-Rights-Reserved", "MIT"],
        ),
        ("Licensed under the Nobody License, Version 2.0.", []),
        ("She studied at MIT and lost her license under the bed.", []),
    ],
)
def test_distinguishes_similar_notices(text, expected):
    assert [match.licence for match in MATCHER.matches(text)] == expected


def test_detects_all_sample_notices_without_false_positives(
    spark, sample_dir, sample_documents
):
    expected = [
        (
            row["doc_id"],
            ",".join(
                licence for notice, licence in NOTICES.items() if notice in row["text"]
            ),
        )
        for row in sample_documents
    ]
    assert (
        values(queries.document_licences(spark, sample_dir), "doc_id", "all_licences")
        == expected
    )
    assert {licences for _, licences in expected} >= set(NOTICES.values())


def test_handles_edge_case_rows_and_notice_at_end_of_very_long_text(spark):
    long_text = generate_text(random.Random(3), 100_000) + "\nFree for all."
    docs_df = with_clashing_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
        )
    )
    tied_templates = [
        LicenceTemplate("first", "open", "Free for all"),
        LicenceTemplate("second", "open", "free, for all!"),
    ]
    actual = values(
        scan_licences(docs_df, tied_templates).selectExpr(
            "licence", "score", "size(matches)", "key"
        )
    )
    assert (
        actual
        == [(None, 0.0, 0, "mine")] * len(EDGE_CASE_TEXTS)
        + [("first", 1.0, 1, "mine")] * 2
    )
    assert scan_licences(documents(spark, [])).isEmpty()
