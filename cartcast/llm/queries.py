"""Predefined queries over the text tables in a data directory. Each takes ``(spark, data_dir)``.

Where result columns can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the query
provides a DuckDB reference implementation that the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import (
    bpe,
    mixing,
    personal_data,
    quality,
    token_counts,
    toxicity,
    url_filter,
)
from cartcast.llm.columns import sanitize_text
from cartcast.llm.jaccard_join import jaccard_join
from cartcast.llm.personal_patterns import PATTERN_KINDS
from cartcast.llm.shingles import SimilaritySettings
from cartcast.llm.tables import read_table
from cartcast.llm.tokenizer import load_tokenizer
from cartcast.llm.url_filter import UrlRule

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Hostname keywords for adult, advertising, gambling and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def masked_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after regex PII masking, along with the characters re-encoded."""
    tokenizer = load_tokenizer(ranks_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    masks = personal_data.pattern_mask_edits(sanitize_text())
    counted = token_counts.count_tokens(docs.withColumn("masks", masks), tokenizer)
    masked = token_counts.apply_edits(
        counted.withColumnRenamed("n_tokens", "before"), F.col("masks"), tokenizer
    )
    return masked.selectExpr(
        "doc_id",
        "before AS n_tokens",
        "size(masks) AS n_edits",
        "n_tokens AS n_tokens_masked",
        "n_chars_encoded",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded bytes."""
    tokenizer = load_tokenizer(ranks_path)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    encoded = encoded.selectExpr(
        "*",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_toxic_windows",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a URL classifier when no rule matches.

    The rules block languages rather than site categories, so training labels come from ``BLOCKED_HOST_WORDS``.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, URL_RULES, is_rejected=url_filter.host_has_word(BLOCKED_HOST_WORDS)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "log_ratio")


URL_RULE_MATCHES_SQL = f"""
WITH parts AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (domain, start) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, (
    SELECT arg_max(domain || start, length(domain || start)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, start)
) AS rule
FROM parts"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.9 on three-word shingles) and count each document's matches."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(width=3, threshold=0.9),
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_LOWER_SQL.format("text")} AS text FROM documents)
), held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda place: array_to_string(words[place:place + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM held
), links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    WHERE one.doc_id != other.doc_id GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached (doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM held WHERE held.doc_id = reached.doc_id) AS n_shingles,
       min(partner) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether both the document and its source pass the rules."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    metric_cols = [name for name in quality.QUALITY_METRICS if name != "n_lines"]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "any_failed", "host_rate"
    )


QUALITY_MEASURES_SQL = rf"""
WITH parts AS (
    SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(
               string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda place: words[place:place + 4])) AS five
    FROM parts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 5))
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = parts.doc_id) AS n_repeat_words
    FROM parts
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM measured"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a mix of 1.5x the corpus size, using ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest covering only the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    tagged = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return tagged.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")
