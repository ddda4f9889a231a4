from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fibreledger.llm import queries
from fibreledger.llm.bpe import SpeculativeEncoder, decode_ids, encode_texts
from fibreledger.llm.pieces import ID_LIST_TYPE, CachingPieceEncoder
from tests.feed_rows import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_clashing_columns

FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from([" ", "\n", "\xa0", "'s", "aaa", "the", "<|endoftext|>"]),
)


@pytest.fixture(scope="module")
def encoder():
    return SpeculativeEncoder(
        json.loads(Path(queries.default_tokenizer()).read_bytes())
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=5))
def test_encoding_matches_reference_tokenizer_on_arbitrary_text(
    encoder, library, texts
):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_token_pairs_are_compatible_iff_they_round_trip(encoder, library):
    rng = np.random.default_rng(3)
    repeated_char_ids = [
        token_id
        for token, token_id in library.get_vocab().items()
        if len(set(token)) == 1
    ]
    pairs = np.vstack(
        [
            *(rng.integers(limit, size=(5000, 2)) for limit in (900, 50_256)),
            np.c_[repeated_char_ids, repeated_char_ids],
        ]
    )
    expected = [
        [
            token.id
            for token in library.model.tokenize("".join(map(library.id_to_token, pair)))
        ]
        == pair
        for pair in pairs.tolist()
    ]
    assert encoder.merges.compatible(*pairs.T).tolist() == expected
    assert 0.05 < np.mean(expected) < 0.95


def test_falls_back_to_bpe_merge_only_when_speculation_fails(
    encoder, library, monkeypatch
):
    merged_words, original_merge = [], encoder.merge
    monkeypatch.setattr(
        encoder,
        "merge",
        lambda words: merged_words.extend(words.to_pylist()) or original_merge(words),
    )
    text = "Ordinary words and tokenization, then thhahean"
    assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]
    assert merged_words == [b" thhahean"]


def test_full_cache_stops_growing_and_still_encodes_correctly():
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.append("".join(pieces))
        return pa.array([list(piece.encode()) for piece in pieces], ID_LIST_TYPE)

    caching_encoder = CachingPieceEncoder(
        encode_as_bytes, np.ones(256, int), capacity=60
    )
    long_piece = " " + "c" * 99
    for text in ("a bb", f"a bb{long_piece}", f"a{long_piece} bb{long_piece}"):
        assert caching_encoder.encode(pa.array([text])).to_pylist() == [
            list(text.encode())
        ]
    assert cache_misses == ["a bb", long_piece, long_piece]


def test_sample_documents_match_reference_tokenizer(
    spark, sample_dir, sample_documents, library
):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    encoded = [(row, library.encode(row["text"]).ids) for row in sample_documents]
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row, ids in encoded
    ]
    assert values(queries.token_round_trip(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip(spark, library):
    long_word = "".join(random.Random(2).choices("etaoinshr", k=100_000))
    texts = [*EDGE_CASE_TEXTS, long_word, "twice", "twice"]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    decoded_df = decode_ids(
        encode_texts(docs_df, queries.default_tokenizer()), queries.default_tokenizer()
    )
    rows = decoded_df.collect()
    assert len(rows) == len(texts) and {row["odd.name"] for row in rows} == {"mine"}
    assert all(
        row.ids == library.encode(row.text or "").ids
        and row.decoded == (row.text or "")
        for row in rows
    )


def test_decoding_invalid_sequences_matches_reference_tokenizer(spark, library):
    rng = random.Random(4)
    sequences = [rng.choices([*range(256), 50_256, 99_999], k=40) for _ in range(200)]
    ids_df = table(
        spark,
        [(ids,) for ids in [*sequences, None, [], [64, None, -1, 65]]],
        "ids array<int>",
    )
    expected = [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "",
        "ab",
    ]
    assert values(decode_ids(ids_df, queries.default_tokenizer()), "decoded") == sorted(
        expected
    )


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert encode_texts(documents(spark, []), queries.default_tokenizer()).isEmpty()
    with pytest.raises(ValueError, match="not a plain byte-level"):
        encode_texts(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
