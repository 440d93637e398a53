"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. A text is split into
windows, and each window is compressed with both. A window is flagged if the toxic dictionary saves
at least a calibrated number of bytes. One logistic regression scores the whole text from its flagged windows
and its largest saving. Another scores only the most toxic window, so that a strongly toxic passage is not
diluted by the clean text around it. The final score is the higher of the two.

Toxic text consists mostly of ordinary words, so two design choices improve the signal-to-noise ratio:

* Each word is encoded as two fixed-width hash codes, one for its stem and one for the full word. The
  compressor then matches whole stems and words, never substrings that two words happen to share.
* Each dictionary contains only codes that are discriminative for its class. Zstandard's built-in
  trainer would fill both with the most frequent words, which the classes share.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartcast.llm.hashing import hash_ngrams, hash_words
from cartcast.llm.samples import sample_texts
from cartcast.llm.tasks import row_udf, slice_udf, materialize_and_clean_shuffle
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.sources.scratch import scratch_space

_WORD = re.compile(r"\w+")
_STEM_LETTERS = 4
_CODE_BYTES = 7
_CODE_MASK = np.uint64(2 ** (8 * _CODE_BYTES) - 1)
_STEM_SALT = np.uint64(0x5BD1E995)

# A window with no matches would be stored uncompressed, hiding small savings. This padding always compresses.
_PADDING = bytes(32)
_MIN_CONTRAST = 8
_CANDIDATE_MARGINS = range(1, 2 * _CODE_BYTES)
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.02
_NEWTON_STEPS = 30
# Long texts have many windows that may match by chance, so a single window needs these odds to score 0.5.
_PASSAGE_ODDS = 9


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of both compression dictionaries, and the calibration parameters.

    A window is flagged if it saves at least ``margin`` bytes. ``weights`` holds the log-odds intercept
    and the coefficients for log(1 + flagged windows), log(1 + windows) and the largest saving, in codes.
    ``passage_weights`` holds the intercept and the coefficient for the largest saving alone.
    """

    toxic: bytes
    ordinary: bytes
    window_words: int
    margin: int = 1
    weights: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)
    passage_weights: tuple[float, float] = (0.0, 0.0)

    def savings(self, text: str) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
        encoded = _serialize_codes(_codes(text))
        stride = 2 * _CODE_BYTES * self.window_words
        toxic, ordinary = self._compressors
        windows = (
            encoded[start : start + stride] + _PADDING
            for start in range(0, len(encoded), stride)
        )
        return np.array(
            [
                len(ordinary.compress(window)) - len(toxic.compress(window))
                for window in windows
            ],
            int,
        )

    def judge(self, text: str) -> tuple[int, int, float]:
        """Return the window count, flagged window count and toxicity score of a text."""
        savings = self.savings(text)
        flagged = int((savings >= self.margin).sum())
        features = _build_features(flagged, len(savings), savings.max(initial=0))
        passage_log_odds = np.dot(
            self.passage_weights, (features[0], features[-1])
        ) - math.log(_PASSAGE_ODDS)
        return (
            len(savings),
            flagged,
            float(_sigmoid(max(np.dot(self.weights, features), passage_log_odds))),
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressors"
        }

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_build_compressor(content) for content in (self.toxic, self.ordinary)]


@scratch_space()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_chars: int = 16_000_000,
    window_words: int = 16,
    dictionary_bytes: int = 2**16,
) -> ToxicityModel:
    """Train on the ``docs`` whose ``toxic`` label is 0 or 1. ``labels`` must have one row per ``doc_id``.

    At most ``max_rows`` distinct texts and ``max_chars`` characters are sampled per class.
    Calibration scores each sampled text with out-of-fold dictionaries, weighted to match the class
    distribution of all labelled rows. If there are no toxic rows, every text scores below 0.5.
    """
    labels = Lookup.of(labels.select("doc_id", "toxic"))
    labelled = join_lookup(docs.select("doc_id", "text"), labels, ["doc_id"], ["text"])
    totals = dict(labelled.where("toxic IN (0, 1)").groupBy("toxic").count().collect())
    ordinary, toxic = (
        sample_texts(
            labelled.where(F.col("toxic") == label), max_rows, max_chars
        ).withColumn("toxic", F.lit(label))
        for label in (0, 1)
    )
    sample = materialize_and_clean_shuffle(
        ordinary.union(toxic).withColumn("fold", F.pmod("key", F.lit(_NUM_FOLDS)))
    )
    dictionaries = _build_dictionaries(
        materialize_and_clean_shuffle(_count_distinct_contexts(sample)),
        dictionary_bytes // _CODE_BYTES,
    )
    *fold_models, full_model = (
        ToxicityModel(*pair, window_words) for pair in dictionaries
    )

    def compute_window_stats(text: str, fold: int) -> list[int]:
        savings = fold_models[fold].savings(text)
        return [
            len(savings),
            int(savings.max(initial=0)),
            *(int((savings >= margin).sum()) for margin in _CANDIDATE_MARGINS),
        ]

    rows = sorted(
        sample.select(
            "toxic", row_udf(compute_window_stats, "array<bigint>")("text", "fold")
        ).collect()
    )
    sample_counts = Counter(label for label, _ in rows)
    class_weights = {
        label: totals[label] / sum(totals.values()) * len(rows) / count
        for label, count in sample_counts.items()
    }
    return _calibrate_model(
        full_model, [(label, class_weights[label], *stats) for label, stats in rows]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_windows``, ``n_toxic_windows`` and ``score`` (0 to 1), using all words of ``text`` and no other input.

    Rows are scored independently, without a shuffle. Null, empty and wordless texts have no windows
    and all get the same low score. Input columns with the same name as an output column are overwritten.
    """
    score_udf = row_udf(
        model.judge, "n_windows bigint, n_toxic_windows bigint, score double"
    )
    scored = pack_rows(docs, verdict=score_udf(sanitize_text())).select(
        "original", "verdict.*"
    )
    return unpack_rows(scored, "n_windows", "n_toxic_windows", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged."""
    scored = score_toxicity(pack_rows(docs, text=F.col("text")), model)
    return unpack_rows(scored.where(F.col("score") < threshold))


def _codes(text: str) -> np.ndarray:
    """Return one row of case-insensitive hash codes per word: (stem code, word code)."""
    words = _WORD.findall(text.lower())
    stem_hashes = hash_words([word[:_STEM_LETTERS] for word in words]) ^ _STEM_SALT
    return np.stack([stem_hashes, hash_words(words)], axis=1) & _CODE_MASK


def _serialize_codes(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").reshape(-1, 1).view(np.uint8)[:, :_CODE_BYTES].tobytes()


def _encode_with_context(texts: pa.Array) -> pa.Array:
    """Encode each word of each text as its stem code, its word code and a hash of the trigram centred on it."""
    codes_by_text = [_codes(text) for text in texts.to_pylist()]
    contexts = np.concatenate(
        [hash_ngrams(np.pad(codes[:, 1], 1), 3) for codes in codes_by_text]
    )
    columns = [
        column.astype(np.int64)
        for column in (*np.concatenate(codes_by_text).T, contexts)
    ]
    offsets = np.cumulative_sum(list(map(len, codes_by_text)), include_initial=True)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["stem", "word", "context"])
    )


def _count_distinct_contexts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``code`` per class, for each ``left_out`` fold.

    The last value of ``left_out`` excludes no fold. Counting contexts rather than occurrences means
    that a duplicated passage counts only once.
    """
    encode_udf = slice_udf(
        _encode_with_context,
        "array<struct<stem: bigint, word: bigint, context: bigint>>",
    )
    contexts = sample.select("toxic", "fold", F.inline(encode_udf("text"))).groupBy(
        "toxic", "stem", "word", "context"
    )
    contexts = contexts.agg(
        F.expr("if(min(fold) = max(fold), min(fold), -1) AS only_fold")
    )
    counts_sql = ", ".join(
        f"struct({fold} AS left_out, count_if(toxic = 1 AND only_fold != {fold}) AS in_toxic, "
        f"count_if(toxic = 0 AND only_fold != {fold}) AS in_ordinary)"
        for fold in range(_NUM_FOLDS + 1)
    )
    by_code = contexts.withColumn("code", F.explode(F.array("stem", "word"))).groupBy(
        "code"
    )
    context_counts = by_code.agg(F.expr(f"array({counts_sql}) AS counts")).select(
        "code", F.inline("counts")
    )
    return context_counts.where("in_toxic + in_ordinary > 0")


def _build_dictionaries(counts: DataFrame, max_codes: int) -> list[tuple[bytes, ...]]:
    """Build both dictionaries for each ``left_out`` fold from discriminative codes, with the strongest evidence last.

    Both are sized to the larger per-class count of significant codes, corrected for multiple comparisons.
    """
    totals = counts.groupBy("left_out").agg(
        F.expr("(sum(in_toxic) + 1) / (sum(in_toxic + in_ordinary) + 2) AS share"),
        F.expr("ln(count(*) + 2) AS chance"),
    )
    toxic_rate = "(in_toxic / share)"
    ordinary_rate = "(in_ordinary / (1 - share))"
    log_likelihood_ratio = " + ".join(
        f"if({count} = 0, 0, {count} * ln({rate} / (in_toxic + in_ordinary)))"
        for count, rate in (("in_toxic", toxic_rate), ("in_ordinary", ordinary_rate))
    )
    rank_window = Window.partitionBy("left_out", "is_toxic").orderBy(
        F.desc("evidence"), "code"
    )
    ranked = (
        counts.join(F.broadcast(totals), "left_out")
        .where(
            f"greatest({toxic_rate}, {ordinary_rate}) >= {_MIN_CONTRAST} * least({toxic_rate}, {ordinary_rate})"
        )
        .selectExpr(
            "*",
            f"{toxic_rate} > {ordinary_rate} AS is_toxic",
            f"{log_likelihood_ratio} AS evidence",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_codes)
        .toArrow()
        .to_pandas()
        .sort_values("rank", ascending=False)
    )
    dictionaries = []
    for left_out in range(_NUM_FOLDS + 1):
        by_class = [
            ranked[(ranked.left_out == left_out) & (ranked.is_toxic == label)]
            for label in (True, False)
        ]
        size = max((codes.evidence > codes.chance).sum() for codes in by_class)
        dictionaries.append(
            tuple(
                _serialize_codes(codes.code.tail(size).to_numpy()) for codes in by_class
            )
        )
    return dictionaries


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    # Zstandard doesn't index the last bytes of a dictionary, and ignores very short dictionaries.
    padding = b"\xff" * 16
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _calibrate_model(model: ToxicityModel, texts: list[tuple]) -> ToxicityModel:
    """Select the margin and logistic regression with the lowest log loss, then fit the passage-level regression.

    Each entry of ``texts`` holds a label, a sample weight, the window count, the largest saving and the
    flagged window count at each margin. One empty text is added as an ordinary example.
    """
    labels, sample_weights, windows, largest_savings, *flagged_by_margin = np.array(
        [*texts, (0, 1.0, 0, 0, *[0] * len(_CANDIDATE_MARGINS))]
    ).T
    trials = []
    for margin, flagged in zip(_CANDIDATE_MARGINS, flagged_by_margin, strict=True):
        features = np.array(
            list(map(_build_features, flagged, windows, largest_savings))
        )
        coefs = _fit_logistic_regression(features, labels, sample_weights)
        log_odds = features @ coefs
        loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        trials.append((round(loss, 6), margin, coefs))
    _, margin, coefs = min(trials)
    passage_coefs = _fit_logistic_regression(
        features[:, [0, -1]], labels, sample_weights
    )
    return replace(model, margin=margin, weights=coefs, passage_weights=passage_coefs)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    coefs = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefs)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max() / 2)
    return tuple(coefs.round(9).tolist())


def _build_features(
    flagged: int, windows: int, largest_saving: int
) -> tuple[float, float, float, float]:
    return 1.0, math.log1p(flagged), math.log1p(windows), largest_saving / _CODE_BYTES


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
