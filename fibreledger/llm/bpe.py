"""Speculative byte-pair encoding (BPE) and decoding.

A token sequence is a word's BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two
tokens. The encoder therefore runs a greedy longest match on all words in a batch, validates each adjacent pair, and
falls back to step-by-step merging only for words with an invalid pair. The operators are map-only and never shuffle.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from fibreledger.llm.arrays import (
    from_list_array,
    from_string_array,
    concat_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    to_binary_array,
    to_list_array,
)
from fibreledger.llm.columns import with_struct_fields
from fibreledger.llm.pieces import (
    ID_LIST_TYPE,
    CachingPieceEncoder,
    supports_piecewise_encoding,
    get_token_byte_lengths,
)
from fibreledger.llm.runtime import prepare_workers

NO_MERGE_RANK = np.iinfo(np.int32).max
LONG_WORD_BYTES = 64

# Byte-level pre-tokenization pattern; L, N and S are placeholders for Unicode letters, numbers and whitespace.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Bytes that map to their own code point in a vocabulary file; the rest map to code points from 256 upwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a byte-level BPE file from the ``tokenizers`` library.

    Each row is encoded independently, without truncation or padding. Null or empty text produces an empty list.
    Special tokens that appear literally in the text are encoded as their own ids.
    """
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        SpeculativeEncoder(_read_tokenizer_config(tokenizer_file))
    )

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    return docs.withColumn("ids", encode(F.make_valid_utf8("text")))


def decode_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(docs.sparkSession)
    decoder = docs.sparkSession.sparkContext.broadcast(
        Decoder(_read_tokenizer_config(tokenizer_file))
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode(id_lists)

    return docs.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF. Chaining them would make Spark encode each text twice."""
    prepare_workers(docs.sparkSession)
    config = _read_tokenizer_config(tokenizer_file)
    codec = docs.sparkSession.sparkContext.broadcast(
        (SpeculativeEncoder(config), Decoder(config))
    )

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(docs, round_trip(F.make_valid_utf8("text")))


class MergeTable:
    """The BPE merge rules of a vocabulary, as rows of (left id, right id, merged id) in rank order."""

    def __init__(self, merges: np.ndarray, size: int) -> None:
        self._size = size
        self._lefts, self._rights, self._merged = merges.T
        self._pairs = pd.Index(self._lefts * size + self._rights)
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs)}
        self._births = np.full(size, -1)
        self._births[self._merged] = ranks = np.arange(len(merges))
        inputs_defined = (
            np.maximum(self._births[self._lefts], self._births[self._rights]) < ranks
        )
        if not (inputs_defined & (self._births[self._merged] == ranks)).all():
            raise ValueError("every token must come from one merge of earlier tokens")

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Check whether each token pair is unchanged when its concatenated bytes are encoded.

        The merges that produced the tokens are undone in reverse rank order. A pair is incompatible if, at any step,
        the two tokens at the boundary would merge with each other before either merges within its own side. For
        equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        lefts, rights, rank_limits = (
            lefts.astype(np.int64),
            rights.astype(np.int64),
            np.full(len(lefts), NO_MERGE_RANK),
        )
        while len(pending):
            crosses_boundary = self._ranks_of(lefts, rights) < rank_limits
            is_compatible[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(self._births[lefts], self._births[rights]) >= 0
            )
            pending = pending[unresolved]
            lefts = lefts[unresolved]
            rights = rights[unresolved]
            left_ranks = self._births[lefts]
            right_ranks = self._births[rights]
            undo_left = left_ranks > right_ranks
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)
            lefts = np.where(undo_left, self._rights[left_ranks], lefts)
            rights = np.where(undo_left, rights, self._lefts[right_ranks])
        return is_compatible

    def merge(self, words: pa.ListArray) -> pa.ListArray:
        """Apply the merges in rank order to each word's single-byte token ids."""
        is_long = pc.list_value_length(words).to_numpy() > LONG_WORD_BYTES
        merged_long = pa.array(
            [self._merge_alone(word) for word in words.filter(is_long).to_pylist()],
            ID_LIST_TYPE,
        )
        return _interleave_by_mask(
            is_long, merged_long, self._merge_together(words.filter(~is_long))
        )

    def _ranks_of(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(lefts * self._size + rights)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _merge_together(self, words: pa.ListArray) -> pa.ListArray:
        """Merge a batch of words in vectorised passes, applying one merge per unfinished word in each pass."""
        ids, offsets = from_list_array(words)
        ids, word_indices, active = (
            ids.astype(np.int64),
            offsets_to_row_indices(offsets),
            np.arange(len(ids)),
        )
        while len(active):
            starts = find_run_starts(word_indices[active])
            ranks = np.append(
                self._ranks_of(ids[active[:-1]], ids[active[1:]]), NO_MERGE_RANK
            )
            ranks[starts - 1] = NO_MERGE_RANK
            min_ranks, pos = np.divmod(
                np.minimum.reduceat(
                    ranks * len(active) + np.arange(len(active)), starts
                ),
                len(active),
            )
            can_merge = min_ranks < NO_MERGE_RANK
            ids[active[pos[can_merge]]], ids[active[pos[can_merge] + 1]] = (
                self._merged[min_ranks[can_merge]],
                -1,
            )
            active = active[
                np.repeat(can_merge, np.diff(starts, append=len(active)))
                & (ids[active] >= 0)
            ]
        return to_list_array(
            ids[ids >= 0].astype(np.int32), lengths_to_offsets(ids >= 0)[offsets]
        )

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Merge a single long word using a min-heap, since it would need too many vectorised passes."""
        size = self._size
        get_rank = self._ranks.get
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        pair_ranks = [
            *(get_rank(left * size + right) for left, right in zip(ids, ids[1:])),
            None,
        ]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], pair_ranks[pos], pair_ranks[removed] = (
                self._merged.item(rank),
                -1,
                None,
                None,
            )
            next_pos[pos] = next_pos[removed]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair_ranks[left] = get_rank(ids[left] * size + ids[next_pos[left]])
                    if pair_ranks[left] is not None:
                        heapq.heappush(heap, (pair_ranks[left], left))
        return [token for token in ids if token >= 0]


class TokenTrie:
    """A byte trie of tokens with vectorised traversal from many start positions. Every single byte must be a token."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in ids for end in range(1, len(token) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._ids = np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32)

    def greedy(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words by greedy longest match and return the token ids and offsets."""
        data, offsets = from_string_array(words)
        word_ends = offsets[1:][offsets_to_row_indices(offsets)]
        longest_ids = np.empty(len(data), np.int32)
        token_ends = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + depth])
            depth += 1
            is_token = (nodes >= 0) & (self._ids[nodes] >= 0)
            matched = starts[is_token]
            longest_ids[matched], token_ends[matched] = (
                self._ids[nodes[is_token]],
                matched + depth,
            )
            can_extend = (nodes >= 0) & (starts + depth < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        is_token_start = np.zeros(len(data), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = token_ends[starts][token_ends[starts] < word_ends[starts]]
        return longest_ids[is_token_start], np.searchsorted(
            np.flatnonzero(is_token_start), offsets
        )


class SpeculativeEncoder:
    """Encodes batches of texts. Memory use is proportional to the vocabulary size, plus a bounded cache."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        vocabulary = config["model"]["vocab"]
        tokens = _tokens(config)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3), len(tokens))
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in _build_byte_alphabet()], np.int32
        )
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        # A token whose bytes do not encode back to it is unreachable, so exclude it from the trie.
        token_encodings = self.merge(pa.array(tokens)).to_pylist()
        reachable = {
            tokens[token]: token
            for token in vocabulary.values()
            if token_encodings[token] == [token]
        }
        self._trie = TokenTrie(
            reachable
            | {content.encode(): token for content, token in added_tokens.items()}
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._word = _compile_word_pattern()
        self._memo = CachingPieceEncoder(
            self._encode_strings, get_token_byte_lengths(config)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(texts)

    def merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = from_string_array(words)
        return self.merges.merge(to_list_array(self._byte_ids[data], offsets))

    def _encode_strings(self, strings: list[str]) -> pa.ListArray:
        words = pa.array(
            [self._split(string) for string in strings], pa.list_(pa.string())
        )
        return concat_lists(
            self._encode_words(words.flatten().cast(pa.binary())),
            words.offsets.to_numpy(),
        )

    def _split(self, string: str) -> list[str]:
        first, *rest = self._added.split(string)
        words = self._word.findall(first)
        for added_token, plain_text in zip(rest[::2], rest[1::2]):
            words += [added_token, *self._word.findall(plain_text)]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = self._trie.greedy(words)
        word_indices = offsets_to_row_indices(offsets)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        invalid = np.zeros(len(words), bool)
        invalid[
            word_indices[
                pair_starts[
                    ~self.merges.compatible(ids[pair_starts], ids[pair_starts + 1])
                ]
            ]
        ] = True
        return _interleave_by_mask(
            invalid,
            self.merge(words.filter(invalid)),
            to_list_array(ids, offsets).filter(~invalid),
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        self._tokens = pa.array([*_tokens(config), b""])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = from_string_array(self._tokens.take(lookup_ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _interleave_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by a boolean mask, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(where_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_true, where_false]).take(indices)


def _read_tokenizer_config(tokenizer_file: str) -> dict[str, Any]:
    config = json.loads(Path(tokenizer_file).read_bytes())
    model = config["model"]
    if (
        model["type"] != "BPE"
        or model.get("ignore_merges")
        or not supports_piecewise_encoding(config)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return config


def _build_byte_alphabet() -> list[str]:
    extra_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _tokens(config: Mapping[str, Any]) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    symbol_to_byte = {
        symbol: byte for byte, symbol in enumerate(_build_byte_alphabet())
    }
    tokens = {
        token["id"]: token["content"].encode()
        for token in config.get("added_tokens", [])
    }
    for symbols, token in config["model"]["vocab"].items():
        if token not in tokens:
            tokens[token] = bytes(map(symbol_to_byte.get, symbols))
    return [tokens.get(token, b"") for token in range(max(tokens) + 1)]


@cache
def _compile_word_pattern() -> re.Pattern[str]:
    """Compile ``WORD_PATTERN`` using the ``tokenizers`` Unicode tables, whose version may differ from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))

    def expand_class(character_class: str) -> str:
        matching_chars = normalizers.Replace(
            Regex(f"[^{character_class}]+"), ""
        ).normalize_str(all_chars)
        code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)
        runs = np.split(
            code_points, find_run_starts(code_points - np.arange(len(code_points)))[1:]
        )
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return re.compile(
        WORD_PATTERN.format(
            L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
        )
    )
