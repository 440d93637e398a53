"""Word shingling, and a prefilter that prunes most texts from a similarity join with no false negatives."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import sanitize_text
from cartcast.llm.hashing import hash_ngrams, hash_words
from cartcast.llm.tasks import map_slices

_CHUNK_BYTES = 5_000_000
_TEXT_BYTES_PER_BUCKET = 2**24
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a UTF-8 text's distinct shingles, after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        word_hashes = hash_words(text.lower().split())
        sorted_hashes = np.sort(
            hash_ngrams(word_hashes, max(1, min(self.width, len(word_hashes))))
        )
        return sorted_hashes[_differs_from_previous(sorted_hashes)]

    def can_reach(self, max_overlap: Column, size: Column) -> Column:
        """Check whether a set of ``size`` shingles can meet the threshold if it shares at most ``max_overlap``."""
        numerator, denominator = self.ratio
        return denominator * max_overlap.cast("bigint") >= numerator * size.cast(
            "bigint"
        )


def text_key() -> Column:
    """Return the hash key that identifies a row's text in ``find_candidate_texts``."""
    return F.xxhash64(sanitize_text())


def find_candidate_texts(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the ``text_key`` of each text whose overlap with all other texts combined is large enough for a match.

    This is the only step of the join that shuffles every shingle, so each is sent as a 32-bit fingerprint
    and bucketed by its remaining bits. Fingerprint collisions can only cause false positives.
    """
    texts = docs.select(
        text_key().alias("text_key"), sanitize_text().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(_MIN_BUCKETS, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))
    partition_fn = partial(_partition_shingles, similarity, buckets)
    bucketed = map_slices(
        texts,
        partition_fn,
        "bucket bigint, text_key bigint, size bigint, marks array<int>",
        _CHUNK_BYTES,
    )
    unshared = bucketed.groupBy("bucket").applyInArrow(
        _count_unshared, "text_key bigint, size bigint, unshared bigint"
    )
    totals = unshared.groupBy("text_key", "size").agg(
        F.sum("unshared").alias("unshared")
    )
    return totals.filter(
        similarity.can_reach(F.expr("size - unshared"), F.col("size"))
    ).select("text_key")


def _partition_shingles(
    similarity: SimilaritySettings, buckets: int, text_keys: pa.Array, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingle fingerprints, yielding one row per text and bucket.

    A shingle shared by several texts in a chunk is emitted once, under a placeholder text of size 0,
    so a passage common to every document doesn't skew its bucket. Each text also gets a row with no
    fingerprints, in case it has no other rows.
    """
    key_by_text = dict(zip(texts.to_pylist(), text_keys.to_pylist(), strict=True))
    shingle_sets = [similarity.shingles(text) for text in key_by_text]
    keys = np.array([*key_by_text.values(), 0])
    sizes = np.array([*map(len, shingle_sets), 0])
    shingles, first_indices, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    text_indices = np.where(
        doc_freqs == 1,
        np.repeat(np.arange(len(keys)), sizes)[first_indices],
        len(shingle_sets),
    )

    group_ids = ((shingles >> 32) * buckets >> 32).astype(np.int64) * len(
        keys
    ) + text_indices
    order = np.argsort(group_ids)
    starts = np.flatnonzero(_differs_from_previous(group_ids[order]))
    bucket, text_index = np.divmod(group_ids[order[starts]], len(keys))
    fingerprints = pa.ListArray.from_arrays(
        np.append(starts, len(order)), shingles[order].astype(np.int32)
    )
    names = ["bucket", "text_key", "size", "marks"]
    yield pa.record_batch(
        [bucket, keys[text_index], sizes[text_index], fingerprints], names=names
    )
    yield pa.record_batch(
        [keys % buckets, keys, sizes, pa.array([[]] * len(keys), fingerprints.type)],
        names=names,
    )


def _count_unshared(bucket: pa.Table) -> pa.Table:
    fingerprints = bucket["marks"].combine_chunks()
    row_indices = np.repeat(
        np.arange(len(fingerprints)), fingerprints.value_lengths().to_numpy()
    )
    sorted_pairs = np.sort(
        fingerprints.flatten().to_numpy().astype(np.int64) << 32 | row_indices
    )
    is_first = _differs_from_previous(sorted_pairs >> 32)
    unshared_rows = sorted_pairs[is_first & np.roll(is_first, -1)].astype(np.uint32)
    counts = bucket.select(["text_key", "size"]).append_column(
        "unshared", [np.bincount(unshared_rows, minlength=len(fingerprints))]
    )
    return counts.filter(counts["size"].to_numpy() > 0)


def _differs_from_previous(sorted_values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(sorted_values), bool)
    differs[1:] = sorted_values[1:] != sorted_values[:-1]
    return differs
