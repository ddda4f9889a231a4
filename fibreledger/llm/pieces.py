"""Cached tokenization that encodes each distinct piece of text once.

A byte-level tokenizer never merges whitespace with the preceding non-whitespace character. Texts can therefore be
split at those boundaries into pieces, most of which repeat, and encoded by concatenating the pieces' token ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from fibreledger.llm.arrays import (
    from_list_array,
    from_string_array,
    concat_lists,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)

ID_LIST_TYPE = pa.list_(pa.int32())
MAX_CACHE_BYTES = 32 * 2**20
PIECES_PER_STRING = 64


def supports_piecewise_encoding(config: Mapping[str, Any]) -> bool:
    """Return whether a tokenizer, given as its parsed JSON file, yields the same ids piecewise as for a whole text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in config["model"]["vocab"] for symbol in ByteLevel.alphabet())
        and added_tokens_supported
    )


def get_token_byte_lengths(config: Mapping[str, Any]) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens", [])
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes, with one extra entry for the end position.

    A position is marked only if it holds a space or newline that definitely follows a non-whitespace character.
    """
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data[np.maximum(separators - lag, 0)] for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_unicode_space = (last >= 0x80) & (
        (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[separators[(last > ord(" ")) & ~may_follow_unicode_space]] = True
    return is_split_point


class CachingPieceEncoder:
    """Encodes texts piece by piece, caching encoded pieces up to ``capacity`` bytes."""

    def __init__(
        self,
        encode_strings: Callable[[list[str]], pa.ListArray],
        token_lengths: np.ndarray,
        capacity: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_strings = encode_strings
        self._lengths = token_lengths
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = from_string_array(texts)
        is_split_point = find_split_points(data)
        is_split_point[offsets] = True
        piece_offsets = np.flatnonzero(is_split_point)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, pieces.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        cache_misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._encode_pieces(cache_misses)])
        if self._pieces.nbytes + cache_misses.nbytes + ids.nbytes <= self._capacity:
            self._pieces, self._ids = (
                pa.concat_arrays([self._pieces, cache_misses]),
                ids,
            )
        return concat_lists(
            ids.take(cache_indices[pieces.indices.to_numpy()]),
            np.searchsorted(piece_offsets, offsets),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate pieces at safe split points, encode them, and map the ids back to pieces by byte offset."""
        data, offsets = from_string_array(pieces)
        is_break = ~find_split_points(data)[offsets] | (
            np.arange(len(offsets)) % PIECES_PER_STRING == 0
        )
        ids, _ = from_list_array(
            self._encode_strings(
                to_binary_array(data, offsets[is_break]).cast(pa.string()).to_pylist()
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )
