from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from fibreledger.session import materialize
from tests.llm.corpus import documents, generate_text, with_clashing_columns

FOOTER = "kanishi morata kiko nanimo"


@pytest.fixture(scope="module")
def after(spark):
    """Return the output rows by stage for 60 regular documents plus edge cases that target individual stages."""
    rng = random.Random(1)
    languages = ["aa", "bb"] * 30
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang, f"s{doc_id % 2}")
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (100, None, "aa", "s0"),
        (101, "", None, None),
        (102, generate_text(rng, 150, "cc"), None, "s0"),
    ]
    rows += [
        (110 + i, f"{generate_text(rng, 50)}\n{FOOTER}", "aa", "s0") for i in range(3)
    ]
    rows += [
        (120, f"{rows[0][1]} kaki", "aa", "s1"),
        rows[2],
        (None, generate_text(rng, 20_000), None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    stage_outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_id_rejects_only_unknown_languages(after):
    assert ids(after["language_id"]) == Counter(
        [*range(60), 2, 110, 111, 112, 120, None]
    )


def test_line_dedup_keeps_one_occurrence_and_updates_n_chars(after):
    rows = after["line_dedup"]
    assert ids(rows) == ids(after["language_id"]) and [
        row.doc_id for row in rows if FOOTER in row.text
    ] == [112]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_jaccard_join_removes_near_and_exact_duplicates(after):
    assert ids(after["line_dedup"]) - ids(after["jaccard_join"]) == Counter([2, 120])


def test_source_mix_upsamples_highest_weight_source_and_preserves_other_columns(after):
    copies = ids(after["source_mix"])
    assert {copies[doc_id] for doc_id in range(0, 60, 2)} == {2} and max(
        copies.values()
    ) == 2
    assert {
        (row.size, row.score, row.n_lines, row.copies) for row in after["source_mix"]
    } == {("mine",) * 4}


def test_bpe_tokenizes_every_copy(after, library):
    texts = {row.doc_id: row.text for row in after["source_mix"]}
    assert ids(after["bpe"]) == ids(after["source_mix"])
    assert all(
        row.round_trip and row.ids == library.encode(texts[row.doc_id]).ids
        for row in after["bpe"]
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(
        result_df.columns
    )


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/results")

    documents(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline(lambda _, docs_df, __: docs_df.filter("doc_id > 1"), failing_stage)
    assert ids(
        run_pipeline(
            failing_stage, lambda _, docs_df, __: docs_df.filter("doc_id < 3")
        ).collect()
    ) == {2: 1}

    documents(spark, [(4, "d")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(FileExistsError, match="holds first of"):
        run_pipeline(failing_stage, failing_stage)
