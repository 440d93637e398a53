"""Document quality rules and host-level filtering based on failure rates.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to the
data (empirical Bayes). This prevents a few bad documents from rejecting a small host, while a large
host stays close to its observed rate. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    null_safe_key,
    unpack_rows,
    sanitize_text,
    split_words,
)
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.sources.scratch import checkpoint, stage

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate for a host.

    A document is rejected if it fails either of the first two (base) rules. The remaining rules are
    too noisy at the document level, so they only contribute to the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_chars: tuple[float, float] = (2.0, 12.0)
    max_host_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on ``QUALITY_METRICS`` that is true if a document is too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return a predicate on ``QUALITY_METRICS`` that is true if a document fails any rule."""
        n_words, (min_mean_chars, max_mean_chars) = (
            F.col("n_words"),
            self.mean_word_chars,
        )
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(
                min_mean_chars * n_words, max_mean_chars * n_words
            )
        )


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute metrics for ``text`` and evaluate the quality rules per document and per ``host_col`` value.

    Returns the ``keep`` columns, the ``QUALITY_METRICS``, ``base_failed``, ``any_failed``, the smoothed
    ``host_rate``, ``host_kept``, and ``kept`` (true if the row passes the base rules and its host passes).

    Null text has no words. Null hosts are grouped together, and duplicate rows are counted separately.
    A rate equal to the threshold passes. Output columns overwrite ``keep`` columns of the same name.
    """
    metrics = docs.select(
        F.struct(*keep).alias("original"),
        null_safe_key(host_col).alias("host"),
        F.inline(F.array(compute_text_metrics(sanitize_text()))),
    )
    # Both the host aggregation and the output rows need the metrics, so materialize them to scan the text only once.
    metrics = stage(
        metrics.withColumns(
            {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
        )
    )
    hosts = compute_host_failure_rates(metrics).withColumn(
        "host_kept", F.col("host_rate") <= rules.max_host_rate
    )
    evaluated = join_lookup(
        metrics,
        Lookup.of(hosts, weight="n_docs"),
        ["host"],
        ["to_json(original)", "word_chars"],
    )
    evaluated = evaluated.withColumn("kept", F.expr("host_kept AND NOT base_failed"))
    return unpack_rows(
        evaluated,
        *QUALITY_METRICS,
        "base_failed",
        "any_failed",
        "host_rate",
        "host_kept",
        "kept"
    )


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of ``QUALITY_METRICS`` for a non-null text column.

    ``word_chars`` counts the code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any repeated 5-gram, including its first occurrence.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(
                F.size(words) > _WINDOW_WORDS,
                evaluate_once(_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(QUALITY_METRICS, values, strict=True)
            )
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def compute_host_failure_rates(doc_results: DataFrame) -> DataFrame:
    """Aggregate ``any_failed`` by ``host`` into ``n_docs``, ``n_failed`` and the smoothed ``host_rate``."""
    hosts = checkpoint(
        doc_results.groupBy("host").agg(
            F.count("*").alias("n_docs"), F.count_if("any_failed").alias("n_failed")
        )
    )
    mean, strength = _fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_rate",
        (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength),
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments, weighting all hosts equally.

    Observed variance combines sampling noise and between-host variance. The larger the latter, the weaker the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    # Round so that Spark's floating-point summation order cannot change whether a host passes.
    mean, variance, mean_inverse_n = (round(moment or 0.0, 12) for moment in moments)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_n
    if excess_variance <= 0:
        return mean, max_strength
    return mean, min(
        max(
            mean * (1 - mean) * (1 - mean_inverse_n) / excess_variance - 1, min_strength
        ),
        max_strength,
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, so n-grams are sorted only when a hash-based check finds duplicates.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == F.get(sorted_ngrams, i - 1).window) | (
                ngram.window == F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    indexed_ngrams = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
