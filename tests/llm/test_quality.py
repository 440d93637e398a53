"""Tests for document quality metrics against a Python reference, and for host filtering on synthetic hosts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartcast.llm.quality import (
    QUALITY_METRICS,
    compute_host_failure_rates,
    evaluate_quality,
)
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


def test_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice("ab") + rng.choice("   \n") for _ in range(n % 40))
        for n in range(200)
    ]
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [*EDGE_CASE_TEXTS, text_at_threshold, generate_text(0, 60_000) * 2]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            make_df(spark, enumerate(texts), DOCS_SCHEMA), "n_words", "host"
        )
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            collect_rows(quality_df.select("doc_id", *QUALITY_METRICS, "base_failed"))
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_valid_documents_from_large_but_not_small_low_quality_hosts(spark):
    host_counts = {
        **{f"good{n}": (19, 1) for n in range(30)},
        None: (10, 0),
        "farm": (20, 40),
        "unlucky": (1, 2),
    }
    rows = [
        (None, text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [generate_text(1, 50)] * n_passed + ["$"] * n_failed
    ]
    quality_df = evaluate_quality(make_df(spark, rows, DOCS_SCHEMA), keep=["source"])
    retained_counts = dict(
        collect_rows(quality_df.groupBy("source").agg(F.count_if("kept")))
    )
    assert retained_counts == {
        host: 0 if host == "farm" else n_passed
        for host, (n_passed, _) in host_counts.items()
    }


def test_smoothed_rates_have_lower_squared_error_than_raw_rates(spark):
    rng = random.Random(0)
    true_rates = [rng.betavariate(2, 8) for _ in range(400)]
    rows = [
        (host, rng.random() < rate)
        for host, rate in enumerate(true_rates)
        for _ in range(rng.randint(1, 12))
    ]
    rates = compute_host_failure_rates(
        spark.createDataFrame(rows, "host int, any_failed boolean")
    ).collect()
    smoothed_error = sum((row.host_rate - true_rates[row.host]) ** 2 for row in rates)
    assert smoothed_error < 0.5 * sum(
        (row.n_failed / row.n_docs - true_rates[row.host]) ** 2 for row in rates
    )
