"""Write and read a tokenised corpus as bit-packed files sorted by document id.

Each task writes one file for one range of ids, under a name unique to the task attempt. The manifest is written last
and lists only the files of attempts that Spark accepted, so failed or retried tasks cannot corrupt the output.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fibreledger.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    find_run_starts,
    to_binary_array,
    to_list_array,
)
from fibreledger.llm.packed_file import PackedFileReader, required_id_bits, write_packed
from fibreledger.llm.pieces import (
    ID_LIST_TYPE,
    CachingPieceEncoder,
    supports_piecewise_encoding,
    get_token_byte_lengths,
)
from fibreledger.llm.runtime import BATCH_BYTES, prepare_workers
from fibreledger.sources.files import Folder

MANIFEST_FILE = "manifest.json"
STRINGS_PER_CALL = 32


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenise each ``text`` without truncation, append ``end_id`` and write the token ids sorted by ``doc_id``.

    ``folder`` must be accessible to all executors and must not already contain a corpus. A null or empty text is
    written as just the end id. Rows are not deduplicated: those with the same id are ordered deterministically, and
    null ids sort last. An empty DataFrame produces a manifest with no files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    prepare_workers(spark)
    encoder = LibraryEncoder(tokenizer_file, end_id)
    encoder_bc = spark.sparkContext.broadcast(encoder)
    bits = required_id_bits(encoder.largest_id)
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        encoded = (
            (batch["doc_id"], encoder_bc.value.encode(batch["text"]))
            for batch in chain([first_batch], batches)
        )
        with fs.open_output_stream(f"{path}/{name}") as sink:
            n_documents, n_tokens = write_packed(sink, encoded, bits)
        yield pa.record_batch(
            {"name": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    sort_keys = [F.asc_nulls_last("doc_id"), "tiebreak"]
    rows = docs.selectExpr(
        "bigint(doc_id) as doc_id",
        "make_valid_utf8(text) as text",
        "xxhash64(text) as tiebreak",
    )
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = sorted(
        sorted_df.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        ).collect()
    )
    starts = accumulate((file.n_tokens for file in file_stats), initial=0)
    file_entries = [
        {**file.asDict(), "start": start} for file, start in zip(file_stats, starts)
    ]
    target.create_json(
        MANIFEST_FILE, {"bits": bits, "end_id": end_id, "files": file_entries}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. Each file is read by one task.
    """
    prepare_workers(spark)
    source = Folder(spark, folder)
    uri = source.uri()
    file_entries = source.read_json(MANIFEST_FILE)["files"]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with _open_input_file(uri, file_entries[file_index]["name"]) as file:
                yield from _iter_document_batches(
                    PackedFileReader(file), file_entries[file_index]["start"]
                )

    file_indices = spark.range(
        0, len(file_entries), numPartitions=max(1, len(file_entries))
    )
    return file_indices.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens(folder: str, start: int, count: int) -> np.ndarray:
    """Read up to ``count`` token ids from offset ``start`` without Spark, for use in a training data loader."""
    with _open_input_file(folder, MANIFEST_FILE) as manifest:
        file_entries = json.load(manifest)["files"]
    chunks = [np.empty(0, "<u4")]
    for entry in file_entries:
        local_start = max(start - entry["start"], 0)
        local_end = min(start + count - entry["start"], entry["n_tokens"])
        if local_start < local_end:
            with _open_input_file(folder, entry["name"]) as file:
                chunks.append(
                    PackedFileReader(file).read(local_start, local_end - local_start)
                )
    return np.concatenate(chunks)


class LibraryEncoder:
    """Wrapper for any ``tokenizers`` tokenizer that caches each piece's ids when piecewise encoding is exact."""

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._memo = (
            CachingPieceEncoder(self._encode_strings, get_token_byte_lengths(config))
            if supports_piecewise_encoding(config)
            else None
        )
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, with the end id appended."""
        id_lists = (
            self._memo.encode(texts)
            if self._memo
            else self._encode_strings(texts.fill_null("").to_pylist())
        )
        ids, offsets = from_list_array(id_lists)
        return to_list_array(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _encode_strings(self, strings: list[str]) -> pa.ListArray:
        batches = (
            strings[start : start + STRINGS_PER_CALL]
            for start in range(0, len(strings), STRINGS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encoded)], ID_LIST_TYPE
        )


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


def _iter_document_batches(
    reader: PackedFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    for entries in np.split(
        reader.documents,
        find_run_starts(reader.documents["start"] * 4 // BATCH_BYTES)[1:],
    ):
        offsets = lengths_to_offsets(entries["n_tokens"])
        ids = reader.read(int(entries["start"][0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": entries["start"] + token_offset,
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.view(np.uint8), offsets * 4),
            }
        )
