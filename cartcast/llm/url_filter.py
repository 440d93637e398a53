"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

Accepted and rejected examples each train a variable-order Markov model with Witten-Bell smoothing.
A URL's ``log_ratio`` is its per-character log likelihood under the rejected model minus that under
the accepted model. URLs are blocked above a threshold that is calibrated on held-out examples.
Only built-in Spark functions are used.
"""

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.literals import nested_literal
from cartcast.llm.columns import sha256_digest, pack_rows, unpack_rows, sanitize_text
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.sources.scratch import checkpoint

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_THRESHOLD_STEP = 0.01
# Log ratios are summed as fixed-point integers, so that summation order can't change a verdict.
_FIXED_POINT_SCALE = 10**9


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovSettings:
    """Contexts have up to ``max_order`` characters; those seen under ``min_count`` times back off to shorter ones."""

    max_order: int = 4
    min_count: int = 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: MarkovSettings = MarkovSettings(),
    is_rejected: Column | None = None,
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule``, ``log_ratio`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``. The
    longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null
    and the models decide; they allow everything unless they were trained on both classes.

    By default, the rules' verdicts are the training labels. Rules that block harmless sections, such
    as a language, would teach the models to block these everywhere. In that case pass ``is_rejected``, a
    condition on ``pages`` that is true for rejected examples, false for accepted ones and otherwise null.
    If a URL's rows disagree, true takes precedence. The condition only affects training and never overrides a rule.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. URLs are deduplicated for
    training, but every row is classified. Input columns with the same name as an output column are overwritten.
    """
    url = sanitize_text("url")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    rejected = F.lit(False) if is_rejected is None else is_rejected
    df = pack_rows(
        pages,
        url_key=sha256_digest(url),
        url=url,
        host=host,
        path=path,
        rejected=rejected,
    )
    df = df.withColumn("fit", _match_longest_rule(rules)).selectExpr(
        "*", "fit.rule", "fit.verdict AS ruled"
    )

    explicit_label = F.expr(
        "CASE bool_or(rejected) WHEN true THEN 'block' WHEN false THEN 'allow' END"
    )
    label = (F.max("ruled") if is_rejected is None else explicit_label).alias("example")
    urls = df.groupBy("url_key", _normalize_url(F.col("url")).alias("spelling")).agg(
        label
    )
    urls = checkpoint(
        urls.withColumn(
            "held_out", F.pmod(F.xxhash64("url_key"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
    )
    ratios = Lookup.of(compute_log_ratios(urls, settings))
    model_verdict = F.when(
        F.col("log_ratio") > _select_threshold(ratios.table), "block"
    ).otherwise("allow")

    ratios = Lookup(ratios.table.select("url_key", "log_ratio"), ratios.size)
    classified = join_lookup(df, ratios, ["url_key"], ["to_json(original)"])
    classified = classified.withColumn("verdict", F.coalesce("ruled", model_verdict))
    return unpack_rows(classified, "host", "path", "rule", "log_ratio", "verdict")


def host_has_word(words: Sequence[str]) -> Column:
    """Check whether the host of ``url``, split on non-letters, contains any of the lower-case ``words``."""
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 1))
    return F.exists(F.split(host, r"\P{L}+"), lambda word: word.isin(*words))


def compute_log_ratios(urls: DataFrame, settings: MarkovSettings) -> DataFrame:
    """Score all rows (``url_key``, ``spelling``, ``example``, ``held_out``), training only on those not held out."""
    padded = F.concat(F.lit(_START * settings.max_order), "spelling", F.lit(_END))
    ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{settings.max_order + 1}}}))."), 1
    )
    occurrences = urls.select(
        "url_key", "example", "held_out", F.explode(ngrams).alias("gram")
    )
    train_counts = [
        F.expr(f"count_if(example = '{verdict}' AND NOT held_out) AS {verdict}")
        for verdict in VERDICTS
    ]
    ngram_counts = checkpoint(
        occurrences.groupBy("gram").agg(F.count("*").alias("uses"), *train_counts)
    )
    scored = join_lookup(
        occurrences,
        Lookup.of(_compute_ngram_log_ratios(ngram_counts, settings), weight="uses"),
        ["gram"],
        ["url_key"],
    )
    mean_log_ratio = F.sum("parts") / F.count("*") / _FIXED_POINT_SCALE
    return scored.groupBy("url_key", "example", "held_out").agg(
        mean_log_ratio.alias("log_ratio")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching a row's host and path, and its ``verdict``, via parent domain lookups."""
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        if verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict must be one of {VERDICTS}, not {verdict!r}"
            )
        rules_by_host[host].append(
            {
                "length": len(host + path),
                "verdict": verdict,
                "rule": host + path,
                "path": path,
            }
        )
    rule_type = (
        "array<struct<length: int, verdict: string, rule: string, path: string>>"
    )
    rule_map = nested_literal(rules_by_host, f"map<string, {rule_type}>")
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)
    domains = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    candidates = F.flatten(
        F.array_compact(
            F.array(*(F.try_element_at(rule_map, domain) for domain in domains))
        )
    )
    return F.array_max(
        F.filter(candidates, lambda rule: F.col("path").startswith(rule.path))
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL for the models: strip the scheme, lower-case the rest and replace every digit with 0."""
    return F.translate(
        F.lower(F.regexp_replace(url, r"^[A-Za-z0-9+.-]*://", "")), "123456789", "0" * 9
    )


def _compute_ngram_log_ratios(
    ngram_counts: DataFrame, settings: MarkovSettings
) -> DataFrame:
    """Compute ``parts``, the fixed-point block/allow log likelihood ratio of each n-gram's last character."""
    suffixes = ngram_counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(settings.max_order))).alias("depth")
    )
    suffixes = suffixes.withColumn("ending", F.expr("right(gram, depth + 1)"))
    suffixes = suffixes.withColumn("context", F.expr("left(ending, depth)"))

    observed = suffixes.filter("allow + block > 0").groupBy("context", "ending")
    suffix_counts = Lookup.of(
        observed.agg(
            *(F.sum(verdict).alias(f"{verdict}_count") for verdict in VERDICTS)
        )
    )
    totals = [
        F.sum(f"{verdict}_count").alias(f"{verdict}_total") for verdict in VERDICTS
    ]
    distinct_counts = [
        F.count_if(F.col(f"{verdict}_count") > 0).alias(f"{verdict}_kinds")
        for verdict in VERDICTS
    ]
    context_stats = Lookup.of(
        suffix_counts.table.groupBy("context").agg(*totals, *distinct_counts)
    )

    suffixes = join_lookup(
        join_lookup(suffixes, suffix_counts, ["context", "ending"], ["gram"]),
        context_stats,
        ["context"],
        ["gram"],
    )
    stat_cols = [
        f"{verdict}_{stat}"
        for verdict in VERDICTS
        for stat in ("count", "total", "kinds")
    ]
    backoff_chains = suffixes.groupBy("gram", "uses").agg(
        F.sort_array(F.collect_list(F.struct("depth", *stat_cols))).alias("chain")
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            count, total, num_distinct = (
                stats[f"{verdict}_{stat}"] for stat in ("count", "total", "kinds")
            )
            interpolated = (
                F.coalesce(count, F.lit(0)) + num_distinct * lower_order_prob
            ) / (total + num_distinct)
            return F.when(total >= max(settings.min_count, 1), interpolated).otherwise(
                lower_order_prob
            )

        return F.aggregate("chain", F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)

    scaled_log_ratio = F.round(
        F.log(smoothed_probability("block") / smoothed_probability("allow"))
        * _FIXED_POINT_SCALE
    ).cast("bigint")
    return backoff_chains.select("gram", "uses", scaled_log_ratio.alias("parts"))


def _select_threshold(ratios: DataFrame) -> float:
    """Return the log ratio threshold that minimizes balanced error on held-out URLs, or 0 if they are all one class.

    Only a histogram is collected to the driver. Smoothing bounds the ratios, and therefore the number of bins.
    """
    bin_col = F.when(
        F.col("held_out"), F.ceil(F.col("log_ratio") / _THRESHOLD_STEP)
    ).alias("step")
    count_exprs = [F.count_if(F.col("example") == verdict) for verdict in VERDICTS]
    bins = {
        bin_id: counts
        for bin_id, *counts in ratios.filter("example IS NOT NULL")
        .groupBy(bin_col)
        .agg(*count_exprs)
        .collect()
    }
    if not all(bins.pop(None, [0])):
        return math.inf
    num_allowed, num_blocked = (
        sum(counts[label] for counts in bins.values()) for label in (0, 1)
    )
    bin_ids = sorted(bins)
    best_gain, gain, threshold = 0, 0, 0.0
    for bin_id, next_bin_id in zip(bin_ids, bin_ids[1:], strict=False):
        gain += bins[bin_id][0] * num_blocked - bins[bin_id][1] * num_allowed
        if gain > best_gain:
            best_gain = gain
            threshold = (bin_id + next_bin_id - 1) / 2 * _THRESHOLD_STEP
    return threshold
