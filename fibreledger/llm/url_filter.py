"""Allow or block URLs using explicit rules, falling back to a naive Bayes classifier over the URL's words.

The model size is bounded by its two vocabularies, so classification is map-only and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.llm.columns import with_struct_fields
from fibreledger.llm.runtime import prepare_workers, stored
from fibreledger.llm.word_segments import Segmenter, get_most_frequent_words

# Words that indicate gambling, adult, pill-selling, advertising and abusive sites.
BLOCKLIST_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "jackpot", "roulette", "slots"),
    *("adult", "porn", "porno", "xxx", "escort", "escorts"),
    *("pills", "viagra", "cialis", "steroids"),
    *("ads", "adserver", "popunder", "clickbait"),
    *("spam", "malware", "phishing", "warez", "keygen"),
)
# Captures the host and path after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks; it cannot {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes model. The log-odds of blocking are the prior plus the sum of the word weights."""

    segmenter: Segmenter
    prior: float
    weights: Mapping[str, float]

    def probability(self, words: Sequence[str]) -> float:
        log_odds = self.prior + sum(self.weights.get(word, 0.0) for word in words)
        return (1 + math.tanh(log_odds / 2)) / 2


def with_url_words(pages: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Add a ``words`` column by tokenising the host and then the path of ``url``, dropping digits and punctuation."""
    prepare_workers(pages.sparkSession)
    segmenter_bc = pages.sparkSession.sparkContext.broadcast(segmenter)

    @F.arrow_udf("array<string>")
    def extract_words(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            _tokenize_urls(hosts, paths, segmenter_bc.value), pa.list_(pa.string())
        )

    return pages.withColumn("words", extract_words(*_parse_host_and_path()))


def fit_url_classifier(
    pages: DataFrame,
    segmenter: Segmenter,
    blocked: Column | None = None,
    vocabulary_size: int = 100_000,
) -> UrlClassifier:
    """Fit a classifier on the words of each ``url`` and the ``blocked`` label, keeping the most frequent words.

    If no label is given, URLs containing any of the ``BLOCKLIST_WORDS`` are labelled as blocked, and the model learns
    which other words co-occur with them. Rows with a null label or no words are ignored. The model has no word weights
    unless both classes are present.
    """
    if blocked is None:
        blocked = F.arrays_overlap("words", F.lit(list(BLOCKLIST_WORDS)))
    examples = with_url_words(pages, segmenter).select(
        "words", blocked.cast("int").alias("blocked")
    )
    label = F.col("blocked")
    first_word_label = F.when(F.col("position") == 0, label)
    counts = stored(
        examples.select("blocked", F.posexplode("words").alias("position", "word"))
        .groupBy("word")
        .agg(
            F.count(label).alias("count"),
            F.sum(label).alias("blocked"),
            F.count(first_word_label).alias("urls"),
            F.sum(first_word_label).alias("blocked_urls"),
        )
        .filter("count > 0")
    )
    totals = counts.agg(
        *map(F.sum, ("count", "blocked", "urls", "blocked_urls"))
    ).first()
    n_words, n_blocked_words, n_urls, n_blocked_urls = (total or 0 for total in totals)
    prior = math.log((n_blocked_urls + 0.5) / (n_urls - n_blocked_urls + 0.5))
    if n_blocked_words in (0, n_words):
        return UrlClassifier(segmenter, prior, {})

    def compute_weight(n_blocked: int, n_allowed: int) -> float:
        # Smooth in proportion to class size so that rare words are not biased towards the minority class.
        smoothing = 0.5 / n_words
        return math.log(
            (n_blocked / n_blocked_words + smoothing)
            / (n_allowed / (n_words - n_blocked_words) + smoothing)
        )

    top_words = get_most_frequent_words(
        counts.select("word", "count", "blocked"), vocabulary_size
    )
    return UrlClassifier(
        segmenter,
        prior,
        {
            word: compute_weight(n_blocked, count - n_blocked)
            for word, count, n_blocked in top_words
        },
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``words``, ``block_probability``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first one listed. If no rule matches, ``rule`` is
    null and the verdict is ``block`` when the probability exceeds ``block_threshold``. The host is lowercased (A-Z
    only) and keeps any port or user info. A null URL, or one without ``://``, has an empty host and path and is scored
    by the prior alone. Rows are classified independently and are not deduplicated.
    """
    prepare_workers(pages.sparkSession)
    classifier_bc = pages.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("struct<words: array<string>, block_probability: double>")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        words = _tokenize_urls(hosts, paths, classifier_bc.value.segmenter)
        fields = [
            pa.array(words, pa.list_(pa.string())),
            pa.array(map(classifier_bc.value.probability, words), pa.float64()),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "block_probability"])

    scored = with_struct_fields(
        pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path()))),
        score("host", "path"),
    )
    rule_verdicts = [
        F.when(
            _matches_rule(rule),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, "block"
    ).otherwise("allow")
    fallback = F.struct(
        F.lit(None).cast("string").alias("rule"), model_verdict.alias("verdict")
    )
    return with_struct_fields(scored, F.coalesce(*rule_verdicts, fallback))


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _matches_rule(rule: UrlRule) -> Column:
    host, rule_host = F.col("host"), rule.host.lower()
    return ((host == rule_host) | host.endswith(f".{rule_host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _tokenize_urls(
    hosts: pa.Array, paths: pa.Array, segmenter: Segmenter
) -> list[list[str]]:
    cached_split = cache(segmenter.split)
    return [
        [
            word
            for token in _LETTERS_PATTERN.findall(f"{host} {unquote(path)}".lower())
            for word in cached_split(token)
        ]
        for host, path in zip(hosts.to_pylist(), paths.to_pylist())
    ]
