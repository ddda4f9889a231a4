"""Segment concatenated strings such as ``bestcasinobonus`` into words, using a unigram model fitted to a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fibreledger.llm.runtime import stored

MAX_WORD_LENGTH = 24
# Minimum relative frequency assigned to caller-supplied known words.
KNOWN_WORD_SHARE = 1e-5
# Matches script and style elements with their content, any other tag, and character references.
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"


class Segmenter:
    """Unigram word segmenter.

    A word's cost is its negative log-probability. The probability of an out-of-vocabulary word drops tenfold with each
    letter.
    """

    def __init__(self, counts: Mapping[str, float], total: float) -> None:
        self._unknown_cost = math.log(max(total, 10))
        self._costs = {
            word: self._unknown_cost - math.log(count) for word, count in counts.items()
        }

    def cost(self, word: str) -> float:
        known_cost = self._costs.get(word)
        return (
            self._unknown_cost + len(word) * math.log(10)
            if known_cost is None
            else known_cost
        )

    def split(self, text: str) -> list[str]:
        """Return the lowest-cost segmentation of ``text``, using the Viterbi algorithm."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + self.cost(text[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(text)
        while end:
            start = best[end][1]
            words.append(text[start:end])
            end = start
        return words[::-1]


def strip_markup(html: Column | str) -> Column:
    return F.regexp_replace(html, MARKUP_PATTERN, " ")


def fit_segmenter(
    docs: DataFrame, known_words: Iterable[str] = (), vocabulary_size: int = 100_000
) -> Segmenter:
    """Fit a segmenter on the word counts of non-null ``text``, keeping ``known_words`` and the most frequent words.

    ``vocabulary_size`` bounds the model size. Rarer words can still appear in a segmentation, but are scored as
    out-of-vocabulary.
    """
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias(
            "word"
        )
    )
    counts = stored(
        words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    top_counts = dict(get_most_frequent_words(counts, vocabulary_size))
    known_counts = {
        word: max(top_counts.get(word, 1), total * KNOWN_WORD_SHARE)
        for word in known_words
    }
    return Segmenter(top_counts | known_counts, total + len(known_counts))


def get_most_frequent_words(counts: DataFrame, limit: int) -> list[Row]:
    """Return the top ``limit`` rows by ``count``, breaking ties by ``word``.

    The cutoff count is first computed from a histogram, so that tasks do not each send ``limit`` rows to the driver.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    n_more_frequent = F.sum("words").over(Window.orderBy(F.desc("count"))) - F.col(
        "words"
    )
    min_count = (
        histogram.withColumn("above", n_more_frequent)
        .filter(F.col("above") < limit)
        .agg(F.min("count"))
        .first()[0]
    )
    return (
        counts.filter(F.col("count") >= (min_count or 0))
        .orderBy(F.desc("count"), "word")
        .head(limit)
    )
