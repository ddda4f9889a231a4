"""Document fingerprinting with closed syncmers (Edgar, 2021), using only Spark built-in functions.

A *k-mer* is a sequence of ``k`` consecutive words. It is a closed syncmer if its first or last *s-mer* (``s``
consecutive words) has the smallest hash of all its s-mers. Selection is context-independent, so a passage yields the
same anchors wherever it appears, and every passage of ``2 * k - s - 1`` words yields at least one.

A fingerprint is an array of anchors in text order. An anchor is a long with the position of the k-mer's first word in
the high 32 bits and its hash in the low 32 bits. All functions return column expressions that are evaluated per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai, kana and Chinese characters. These scripts are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"

_HASH_MASK = 2**32 - 1
_SIDE_BIT = 2**31


def compute_fingerprint(text: Column | str, k: int = 8, s: int = 2) -> Column:
    """Return the anchors of a text, about two per ``k - s + 1`` words. Case and whitespace are ignored.

    A text that is null, empty or too short to contain a syncmer gets a single anchor that hashes all its words.
    """
    if not 0 < s < k:
        raise ValueError("the inner length s must be positive and less than k")

    def hash_ngram(word_hashes: Column, start: Column, length: int) -> Column:
        return F.xxhash64(
            *(F.get(word_hashes, start + offset) for offset in range(length))
        )

    def select_anchors(word_hashes: Column, smer_hashes: Column) -> Column:
        def build_anchor(first: Column, start: Column) -> Column:
            *middle, last = (
                F.get(smer_hashes, start + offset) for offset in range(1, k - s + 1)
            )
            is_closed = start + k <= F.size(word_hashes)
            for smer_hash in middle:
                is_closed &= F.least(first, last) <= smer_hash
            position = F.shiftleft(start.cast("long"), 32)
            return F.when(
                is_closed,
                position + hash_ngram(word_hashes, start, k).bitwiseAND(_HASH_MASK),
            )

        return F.array_compact(F.transform(smer_hashes, build_anchor))

    def build_fingerprint(word_hashes: Column) -> Column:
        smer_hashes = F.transform(
            word_hashes, lambda _, start: hash_ngram(word_hashes, start, s)
        )
        syncmer_anchors = _let(
            smer_hashes, lambda hashes: select_anchors(word_hashes, hashes)
        )
        fallback = F.array(F.xxhash64(word_hashes).bitwiseAND(_HASH_MASK))
        return _let(
            syncmer_anchors,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return _let(F.transform(words, lambda word: F.xxhash64(word)), build_fingerprint)


def format_fingerprint(anchors: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal anchors."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def jaccard_similarity(anchors: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' k-mers, ignoring positions. Identical texts score 1."""
    left, right = (
        F.transform(side, lambda anchor: anchor.bitwiseAND(_HASH_MASK))
        for side in (anchors, other)
    )
    return _let(
        left,
        lambda a: _let(
            right,
            lambda b: F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)),
        ),
    )


def find_matching_positions(anchors: Column | str, other: Column | str) -> Column:
    """Return sorted (``position``, ``other_position``) pairs for k-mers that occur exactly once in each fingerprint.

    Positions are word indices. The offset between the two is constant throughout a copied passage.
    """

    def to_sort_keys(side: Column | str, side_flag: int) -> Column:
        return F.transform(
            side,
            lambda anchor: F.shiftleft(anchor, 32)
            + F.shiftright(anchor, 32)
            + side_flag,
        )

    def find_matches(sorted_keys: Column) -> Column:
        def match_at(key: Column, index: Column) -> Column:
            def same_hash(offset: int) -> Column:
                return F.shiftright(F.get(sorted_keys, index + offset), 32).eqNullSafe(
                    F.shiftright(key, 32)
                )

            position = key.bitwiseAND(_HASH_MASK)
            next_position = F.get(sorted_keys, index + 1).bitwiseAND(_HASH_MASK)
            is_unique_match = (
                same_hash(1)
                & (position < _SIDE_BIT)
                & (next_position >= _SIDE_BIT)
                & ~same_hash(-1)
                & ~same_hash(2)
            )
            positions = F.struct(
                position.alias("position"),
                (next_position - _SIDE_BIT).alias("other_position"),
            )
            return F.when(is_unique_match, positions)

        return F.sort_array(F.array_compact(F.transform(sorted_keys, match_at)))

    return _let(
        F.sort_array(
            F.concat(to_sort_keys(anchors, 0), to_sort_keys(other, _SIDE_BIT))
        ),
        find_matches,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
