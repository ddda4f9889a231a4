from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from fibreledger.llm import queries
from fibreledger.llm.language_id import fit_language_centroids, identify_languages
from tests.feed_rows import values
from tests.llm.corpus import documents, generate_text, with_clashing_columns


@pytest.fixture(scope="module")
def labelled():
    """Return training rows in which the language ``two`` is written in two scripts."""
    rng = random.Random(1)
    style_labels = [("aa", "one"), ("bb", "two"), ("cc", "two")] * 60
    rows = [
        (doc_id, generate_text(rng, rng.randint(5, 200), style), lang)
        for doc_id, (style, lang) in enumerate(style_labels)
    ]
    return [
        *rows,
        *rows[:5],
        (None, None, "empty"),
        (None, "123", "digits"),
        (None, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_centroids(with_clashing_columns(documents(spark, labelled)))


def test_held_out_sample_has_high_accuracy_and_low_rejection_rate(
    spark, sample_dir, sample_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.03
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)


def test_fits_one_centroid_per_script_of_a_language(model):
    assert set(model.languages) == {"one", "two"}
    for style in ("bb", "cc"):
        language, score, rejected = model.predict(
            generate_text(random.Random(2), 300, style), min_closeness=0.5
        )
        assert (language, rejected) == ("two", False) and score > 0.95


def test_rejects_unknown_language_but_accepts_short_and_very_long_text(spark, model):
    rng = random.Random(3)
    mixed_language_text = (
        generate_text(rng, 5_000, "bb") + " " + generate_text(rng, 100_000)
    )
    texts = [
        None,
        "",
        "12 + 3",
        "xyzzy qwv jjx " * 50,
        "Kanishi mora!",
        mixed_language_text,
        mixed_language_text,
    ]
    docs_df = with_clashing_columns(
        documents(
            spark, [(doc_id, text, "misleading") for doc_id, text in enumerate(texts)]
        )
    )
    rows = sorted(identify_languages(docs_df, model).collect())
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row.rejected for row in rows] == [True] * 4 + [False] * 3
    assert [(row.lang_pred, row.key) for row in rows[4:]] == [("one", "mine")] * 3


def test_sampling_is_independent_of_row_order_and_keeps_rare_languages(spark, labelled):
    rows = [*labelled, (999, "αβγ δεζ ηθι", "rare")]
    forward_model, reversed_model = (
        fit_language_centroids(documents(spark, ordered_rows), sample_size=30)
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_model.languages == ("one", "rare", "two") and np.array_equal(
        forward_model.centroids, reversed_model.centroids
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_centroids(
        documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert tied_model.predict("same", min_closeness=0.5)[0] == "a"
    empty_model = fit_language_centroids(documents(spark, []))
    assert values(
        identify_languages(documents(spark, [(1, "abc")]), empty_model),
        "lang_pred",
        "rejected",
    ) == [("und", True)]
    assert identify_languages(documents(spark, []), tied_model).isEmpty()
