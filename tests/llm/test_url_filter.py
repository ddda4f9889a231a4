"""All hosts and URLs in these tests are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from fibreledger.llm import queries
from fibreledger.llm.url_filter import (
    UrlRule,
    UrlClassifier,
    fit_url_classifier,
    classify_urls,
)
from fibreledger.llm.word_segments import Segmenter, fit_segmenter, strip_markup
from tests.feed_rows import values
from tests.llm.corpus import run_reference_sql, table, with_clashing_columns

SUSPICIOUS_WORDS = ["casino", "bonus", "spins", "jackpot", "sex"]
BENIGN_WORDS = ["garden", "essex", "library", "news", "recipes"]
NEUTRAL_WORDS = ["best", "my", "online", "daily"]


def pages(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 50)
        for _ in range(12)
    }
    segmenter = Segmenter(counts, sum(counts.values()))
    for _ in range(40):
        text = "".join(rng.choices("aaabbbc", k=9))
        splits = (
            offsets
            for count in range(9)
            for offsets in combinations(range(1, 9), count)
        )
        min_cost = min(
            sum(segmenter.cost(text[a:b]) for a, b in pairwise([0, *offsets, 9]))
            for offsets in splits
        )
        words = segmenter.split(text)
        assert "".join(words) == text and math.isclose(
            sum(map(segmenter.cost, words)), min_cost
        )


def test_vocabulary_uses_visible_text_and_respects_size_limit(spark):
    markup = [
        "<p class='hidden'>Best news, best garden&amp;news</p><script>hidden()</script> rare",
        None,
    ]
    docs_df = table(spark, [(html,) for html in markup], "html string").select(
        strip_markup("html").alias("text")
    )
    segmenter = fit_segmenter(docs_df, known_words=["casino"], vocabulary_size=3)
    assert segmenter.split("bestcasinoxqgardennews") == [
        "best",
        "casino",
        "xq",
        "garden",
        "news",
    ]
    assert segmenter.cost("hidden") == segmenter.cost("zzzzzz") and segmenter.cost(
        "rare"
    ) == segmenter.cost("zzzz")


def test_classifies_held_out_hosts_by_segmented_words(spark):
    rng = random.Random(2)
    vocabulary = [*SUSPICIOUS_WORDS, *BENIGN_WORDS, *NEUTRAL_WORDS, "example"]
    segmenter = Segmenter(dict.fromkeys(vocabulary, 10), 10 * len(vocabulary))
    host_labels = {
        "".join([rng.choice(NEUTRAL_WORDS), *rng.sample(words, 2)]): words
        is SUSPICIOUS_WORDS
        for words in [SUSPICIOUS_WORDS, BENIGN_WORDS, BENIGN_WORDS] * 50
    }
    rows = [
        (f"https://{host}.example/{rng.choice(NEUTRAL_WORDS)}", label)
        for host, label in host_labels.items()
    ]
    train_df = table(
        spark,
        [*rows[30:], (None, True), ("https://essex.example/", None)],
        "url string, shady boolean",
    )
    classifier = fit_url_classifier(
        with_clashing_columns(train_df), segmenter, F.col("shady")
    )
    test_df = table(
        spark,
        [*rows[:30], ("https://my.example/casino%20bonus", True)],
        "url string, shady boolean",
    )
    assert set(values(classify_urls(test_df, classifier), "shady", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_sample_pages_use_rules_and_fall_back_to_classifier(spark, large_sample_dir):
    results = values(
        queries.url_verdicts(spark, large_sample_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    rule_verdicts = [(*row, verdict if row[-1] else None) for *row, verdict in results]
    assert rule_verdicts == run_reference_sql("url_rules", large_sample_dir)
    classifier_verdicts = {
        ("-" in host, verdict) for _, host, _, rule, verdict in results if rule is None
    }
    assert classifier_verdicts == {(True, "block"), (False, "allow")}


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/x?q=/#y": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
        "://com/de/" + "z" * 20_000: ("com", "/de/" + "z" * 20_000, "com/de/", "block"),
    }
    rules = [*queries.URL_RULES, UrlRule("allow", "com", "/de/")]
    neutral_classifier = UrlClassifier(Segmenter({}, 0), prior=0.0, weights={})
    result_df = classify_urls(
        with_clashing_columns(pages(spark, [*cases, *cases])), neutral_classifier, rules
    )
    assert [
        row[1:]
        for row in values(result_df, "page_id", "host", "path", "rule", "verdict")
    ] == [*cases.values()] * 2


def test_empty_input_yields_neutral_classifier_and_no_verdicts(spark):
    empty_df = pages(spark, [])
    classifier = fit_url_classifier(
        empty_df, fit_segmenter(empty_df.selectExpr("url as text"))
    )
    assert (
        classifier.probability(["casino"]) == 0.5
        and classify_urls(empty_df, classifier).isEmpty()
    )
