"""Detect licence texts and notices using the Dice coefficient of word bigrams.

Any contiguous span of lines and sentences can match, so detection does not depend on document length. Templates are
pruned by size in two stages: a document must contain enough of a template's bigrams for any passage to match it, and
a passage is only compared with templates of similar size. Rows are scanned independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.licence_templates import LicenceTemplate, build_standard_templates
from fibreledger.llm.runtime import prepare_workers

# Canonical forms for spellings and words that notices use interchangeably.
SYNONYMS = {
    **dict.fromkeys(("licence", "licences", "licenses"), "license"),
    **dict.fromkeys(
        ("licenced", "released", "distributed", "published", "available"), "licensed"
    ),
    **dict.fromkeys(
        (
            "software",
            "program",
            "library",
            "project",
            "file",
            "code",
            "content",
            "article",
        ),
        "work",
    ),
    **{
        f"{prefix}{major}{minor}": major
        for major in "1234"
        for prefix in ("", "v")
        for minor in ("", ".0")
    },
    "v": "version",
    "https": "http",
}

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_SEGMENT_BOUNDARY_PATTERN = re.compile(r"(?<=[.!?])\s+|\n\s*")
_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "category": pa.string(),
        "score": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan ``text`` and add ``matches``, plus the ``licence``, ``category`` and ``score`` of the best match.

    A match is a passage whose Dice coefficient with a template is at least ``threshold``. Its ``start`` and ``end`` are
    zero-based code point offsets. Case, punctuation and line wrapping are ignored. When matches overlap, the one with
    the highest count of shared minus differing bigrams is kept. Matches are sorted by descending score, then position;
    ties between templates are broken by template order.

    Texts with no match, including null and empty texts, get an empty list, a null licence and a score of 0. Each row
    is scanned independently, including duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepare_workers(docs_df.sparkSession)
    matcher = TemplateMatcher(
        build_standard_templates() if templates is None else templates, threshold
    )

    @F.arrow_udf(
        "array<struct<licence: string, category: string, score: double, start: long, end: long>>"
    )
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.matches(text or "") for text in texts.to_pylist()],
            pa.list_(_MATCH_TYPE),
        )

    best_match = F.get("matches", 0)
    return docs_df.withColumn(
        "matches", find_matches(F.make_valid_utf8("text"))
    ).withColumns(
        {
            "licence": best_match["licence"],
            "category": best_match["category"],
            "score": F.coalesce(best_match["score"], F.lit(0.0)),
        }
    )


def tokenize_and_normalise(text: str) -> list[str]:
    words = _WORD_PATTERN.findall(text.lower())
    return list(map(SYNONYMS.get, words, words))


class Match(NamedTuple):
    licence: str
    category: str
    score: float
    start: int
    end: int


class Segment(NamedTuple):
    """A line or sentence."""

    start: int
    end: int
    words: list[str]


class TemplateMatcher:
    """Matches text against licence templates using an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenceTemplate], threshold: float) -> None:
        self._templates = list(templates)
        self._threshold = threshold - _EPSILON
        # Two sets can only reach the threshold if the smaller is at least this fraction of the larger's size.
        self._least_share = self._threshold / (2 - self._threshold)
        self._bigrams = [
            set(pairwise(tokenize_and_normalise(template.text)))
            for template in templates
        ]
        self._sizes = np.array([len(bigrams) for bigrams in self._bigrams])
        if not self._sizes.all():
            raise ValueError("a template needs at least two words")
        self._holders: dict[tuple[str, str], list[int]] = {}
        for template_id, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders.setdefault(bigram, []).append(template_id)

    def candidates(self, text: str) -> list[int]:
        """Return the indices of the templates that share enough bigrams with the text for a match to be possible."""
        shared_bigrams = self._holders.keys() & pairwise(tokenize_and_normalise(text))
        template_ids = np.array(
            [
                template_id
                for bigram in shared_bigrams
                for template_id in self._holders[bigram]
            ],
            np.int64,
        )
        overlap_counts = np.bincount(template_ids, minlength=len(self._sizes))
        return np.flatnonzero(
            overlap_counts >= self._least_share * self._sizes
        ).tolist()

    def matches(self, text: str) -> list[Match]:
        candidates = self.candidates(text)
        if not candidates:
            return []
        segments = _split_segments(text)
        candidate_bigrams = set().union(
            *(self._bigrams[template_id] for template_id in candidates)
        )
        weighted_matches = []
        for start_index, segment in enumerate(segments):
            next_word = [
                next_segment.words[0]
                for next_segment in segments[start_index + 1 : start_index + 2]
            ]
            if not candidate_bigrams.isdisjoint(pairwise(segment.words + next_word)):
                weighted_matches += self._matches_from(
                    segments, start_index, candidates
                )
        is_covered = np.zeros(len(text), bool)
        selected_matches = []
        for _, match in sorted(
            weighted_matches,
            key=lambda entry: (-entry[0], -entry[1].score, -entry[1].end),
        ):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected_matches.append(match)
        return sorted(selected_matches, key=lambda match: (-match.score, match.start))

    def _matches_from(
        self, segments: list[Segment], start_index: int, candidates: list[int]
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(weight, match)`` for each match that starts at the given segment.

        The weight is the number of shared bigrams minus the number of differing bigrams. A passage ends before any
        repeat of its first segment, since the repeat starts a new passage.
        """
        max_passage_size = self._sizes[candidates].max() / self._least_share
        passage_bigrams, last_word = set(), []
        for end_index in range(start_index, len(segments)):
            if (
                end_index > start_index
                and segments[end_index].words == segments[start_index].words
            ):
                return
            passage_bigrams.update(pairwise(last_word + segments[end_index].words))
            last_word = segments[end_index].words[-1:]
            if len(passage_bigrams) > max_passage_size:
                return
            for template_id in candidates:
                template_bigrams, (licence, category, _) = (
                    self._bigrams[template_id],
                    self._templates[template_id],
                )
                if min(
                    len(passage_bigrams), len(template_bigrams)
                ) >= self._least_share * max(
                    len(passage_bigrams), len(template_bigrams)
                ):
                    overlap = len(passage_bigrams & template_bigrams)
                    total_size = len(passage_bigrams) + len(template_bigrams)
                    if 2 * overlap >= self._threshold * total_size:
                        match = Match(
                            licence,
                            category,
                            2 * overlap / total_size,
                            segments[start_index].start,
                            segments[end_index].end,
                        )
                        yield overlap - (total_size - 2 * overlap), match


def _split_segments(text: str) -> list[Segment]:
    boundaries = [
        0,
        *(
            offset
            for separator in _SEGMENT_BOUNDARY_PATTERN.finditer(text)
            for offset in separator.span()
        ),
        len(text),
    ]
    spans = zip(boundaries[::2], boundaries[1::2])
    return [
        Segment(start, end, words)
        for start, end in spans
        if (words := tokenize_and_normalise(text[start:end]))
    ]
