from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fibreledger.llm import queries
from fibreledger.llm.packed_file import (
    IDS_PER_BLOCK,
    PackedFileReader,
    required_id_bits,
    pack,
    unpack,
    write_packed,
)
from fibreledger.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    read_tokens,
    write_token_files,
)
from tests.feed_rows import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def serialize_token_ids(id_lists, bits):
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([doc_id]), pa.array([ids], pa.list_(pa.int32())))
        for doc_id, ids in enumerate(id_lists)
    ]
    write_packed(sink, batches, bits)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_uses_exact_width_and_supports_random_access(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=100), [0, 2**bits - 1]
    )
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert unpack(packed, bits, 13, len(ids)).tolist() == ids[13:].tolist()


def test_bit_width_is_the_minimum_that_fits_the_vocabulary():
    assert [
        required_id_bits(max_id) for max_id in (0, 1, 31_999, 50_256, 65_535, 65_536)
    ] == [1, 1, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_reads_span_blocks_and_detect_corruption_only_in_accessed_blocks():
    ids = np.random.default_rng(0).integers(2**17, size=3 * IDS_PER_BLOCK + 5)
    content = serialize_token_ids([ids[:10], ids[10:]], bits=17)
    corrupt_reader = PackedFileReader(
        pa.BufferReader(bytes([content[0] ^ 1]) + content[1:])
    )
    assert (
        corrupt_reader.read(2 * IDS_PER_BLOCK - 3, IDS_PER_BLOCK + 8).tolist()
        == ids[2 * IDS_PER_BLOCK - 3 :].tolist()
    )
    with pytest.raises(ValueError, match="damaged"):
        corrupt_reader.read(5, 1)
    with pytest.raises(IndexError):
        corrupt_reader.read(len(ids), 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedFileReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_with_and_without_text_splitting(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    encoder = LibraryEncoder(path, end_id=7)
    for _ in range(2):
        assert encoder.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [
            [*encoding.ids, 7] for encoding in encodings
        ]


def test_sample_documents_round_trip_in_order(
    spark, sample_dir, sample_documents, library
):
    id_lists = [[*library.encode(row["text"]).ids, 0] for row in sample_documents]
    offsets = accumulate(map(len, id_lists), initial=0)
    assert values(queries.packed_tokens(spark, sample_dir)) == [
        (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, offset in zip(sample_documents, id_lists, offsets)
    ]


def test_edge_case_rows_round_trip_across_files_and_orphan_files_are_ignored(
    spark, tmp_path, library
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (-5, generate_text(random.Random(1), 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    output_dir = tmp_path / "a corpus"
    docs_df = with_clashing_columns(documents(session, rows[::-1]))
    write_token_files(docs_df, str(output_dir), queries.default_tokenizer(), end_id=0)
    assert len(list(output_dir.glob("*.bin"))) > 1
    (output_dir / "tokens-00000000-lost.bin").write_bytes(
        b"what a lost executor left behind"
    )

    expected = [[*library.encode(text or "").ids, 0] for _, text in rows]
    stored_rows = sorted(
        read_token_files(session, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    token_stream = [token for ids in expected for token in ids]
    assert (
        read_tokens(str(output_dir), stored_rows[1].start - 3, 10**9).tolist()
        == token_stream[stored_rows[1].start - 3 :]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), queries.default_tokenizer(), end_id=0
        )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), queries.default_tokenizer(), end_id=0
    )
    assert (
        read_token_files(spark, str(tmp_path)).isEmpty()
        and len(read_tokens(str(tmp_path), 0, 5)) == 0
    )
