"""Tests for the URL models against a Witten-Bell reference and on hosts that match no rule. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cartcast.llm.url_filter import (
    MarkovSettings,
    UrlRule,
    host_has_word,
    classify_urls,
    compute_log_ratios,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import make_df, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


def log_likelihood(training_urls, url, settings):
    def iter_transitions(text):
        padded = "\x02" * settings.max_order + text + "\x03"
        for end in range(settings.max_order, len(padded)):
            yield [
                padded[end - order : end] for order in range(settings.max_order + 1)
            ], padded[end]

    transition_counts = defaultdict(Counter)
    for text in training_urls:
        for contexts, character in iter_transitions(text):
            for context in contexts:
                transition_counts[context][character] += 1
    log_probs = []
    for contexts, character in iter_transitions(url):
        probability = 1 / 256
        for counts in map(transition_counts.__getitem__, contexts):
            if counts.total() >= settings.min_count:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(probability))
    return fmean(log_probs)


@pytest.mark.usefixtures("as_if_large")
def test_log_ratios_match_reference_model(spark):
    settings = MarkovSettings(max_order=3)
    allowed = ["news.example/a", "news.example/b🙂", "wiki.example"]
    blocked = ["win-big.example", "big-win.test/0"]
    rows = [(text, "allow", False) for text in allowed] + [
        (text, "block", False) for text in blocked
    ]
    rows += [
        ("held.example", "block", True),
        ("", None, False),
        ("win🙂\nnews", None, False),
    ]
    urls = spark.createDataFrame(
        rows, "spelling string, example string, held_out boolean"
    )
    ratios = compute_log_ratios(urls.withColumn("url_key", urls.spelling), settings)
    expected = {
        t: log_likelihood(blocked, t, settings) - log_likelihood(allowed, t, settings)
        for t, _, _ in rows
    }
    assert dict(collect_rows(ratios.select("url_key", "log_ratio"))) == pytest.approx(
        expected, abs=1e-8
    )


def test_hosts_without_matching_rule_are_classified_by_model(spark):
    rng = random.Random(0)
    words = {
        "allow": ("news", "science", "library", "history", "city"),
        "block": ("casino", "pills", "jackpot", "bet"),
    }

    def make_url(verdict, domain):
        first, second, third = rng.choices(words[verdict], k=3)
        return f"https://{first}-{second}.{domain}/{third}/{rng.randrange(999)}"

    rows = [
        (verdict, make_url(verdict, f"{verdict}.test"))
        for verdict in ["allow"] * 300 + ["block"] * 60
    ]
    rows += [
        (verdict, make_url(verdict, "example")) for verdict in ["allow", "block"] * 40
    ]
    rows += [("allow", make_url("block", "allow.test"))]
    rules = [
        UrlRule("allow", "test"),
        UrlRule("allow", "block.test"),
        UrlRule("block", "block.test"),
    ]
    classified_df = classify_urls(
        make_df(spark, rows, "expected string, url string"), rules
    )
    assert dict(
        collect_rows(
            classified_df.groupBy(
                classified_df.verdict == classified_df.expected
            ).count()
        )
    ) == {True: len(rows)}


def test_model_generalises_from_labelled_examples_not_language_block_rules(spark):
    rng = random.Random(0)
    words = {
        "allow": ("news", "science", "library", "history", "city"),
        "block": ("pills", "jackpot", "bet"),
    }

    def make_url(verdict, domain, language):
        return f"https://{'-'.join(rng.choices(words[verdict], k=3))}.{domain}/{language}/{rng.randrange(9999)}"

    rows = [("allow", make_url("allow", "test", "de")) for _ in range(200)]
    rows += [("block", make_url("allow", "test", "en")) for _ in range(200)]
    rows += [("allow", make_url("block", "casino.test", "de")) for _ in range(60)]
    rows += [
        (verdict, make_url(verdict, "web", "en")) for verdict in ["allow", "block"] * 40
    ]
    rules = [UrlRule("allow", "test"), UrlRule("block", "test", "/en/")]
    is_rejected = F.when(F.col("url").contains(".test/"), host_has_word(["casino"]))
    classified_df = classify_urls(
        make_df(spark, rows, "expected string, url string"),
        rules,
        is_rejected=is_rejected,
    )
    assert collect_rows(classified_df.filter("verdict != expected")) == []


def test_host_has_word_matches_only_whole_words_in_host(spark):
    expected = {
        "x://my-CASINO7.test": True,
        "x://casinos.test": False,
        "x://a.test/casino": False,
        None: False,
    }
    pages = make_df(spark, list(enumerate(expected)), PAGES_SCHEMA)
    assert (
        dict(collect_rows(pages.select("url", host_has_word(["casino"])))) == expected
    )


def test_edge_case_urls_are_allowed_without_blocked_examples(spark):
    long_host = "a." * 20_000 + "test"
    pages = [
        (None, None),
        (1, "no scheme"),
        (2, "x://A.test/P?q"),
        (2, "x://A.test/P?q"),
        (3, f"x://{long_host}"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA), "host", "rule"),
        [UrlRule("allow", "test")],
    )
    expected = [
        (None, "", "", None),
        (1, "", "", None),
        *[(2, "a.test", "/P", "test/")] * 2,
        (3, long_host, "", None),
    ]
    actual = classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "original"
    )
    assert_same_rows(
        collect_rows(actual), [(*row, "allow", "extra") for row in expected]
    )


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(make_df(spark, [], PAGES_SCHEMA), [UrlRule("deny", "test")])
