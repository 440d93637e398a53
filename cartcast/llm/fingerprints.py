"""Order MinHash: fingerprints that estimate edit similarity (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer is tagged with its occurrence number so that repeats are distinct. For each permutation,
the smallest few tagged k-mers are sorted by text position and hashed as a tuple to fill one slot.
Two texts match on a slot only if they share those k-mers in the same order, so unlike plain MinHash,
this distinguishes a text from a reordering of its passages.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import sanitize_text
from cartcast.llm.hashing import hash_ngrams, hash_tuples, mix64
from cartcast.llm.tasks import row_udf

_BOUNDARY_CODE_POINT = 0x110000
_MAX_RANKS_PER_BATCH = 2**17
_MAX_RANK = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash scheme with ``slots`` tuples of ``tuple_size`` k-mers, each ``k`` code points long."""

    k: int = 8
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.tuple_size < self.k or self.slots < 1:
            raise ValueError(
                "a fingerprint needs at least one slot, and 1 <= tuple_size < k"
            )

    def of(self, text: Column) -> Column:
        """Return the fingerprint of a non-null text column as an array of ``slots`` integers."""
        return row_udf(self.signature, "array<int>")(text)

    def signature(self, text: str) -> np.ndarray:
        """Compute the fingerprint of a single text."""
        kmers = self.kmers(text)
        positions = np.arange(len(kmers), dtype=np.uint64)
        sorted_keys = np.sort(kmers << 32 | positions)
        sorted_kmers = sorted_keys >> 32
        is_first = np.concatenate([[True], sorted_kmers[1:] != sorted_kmers[:-1]])
        occurrence = positions - np.maximum.accumulate(positions * is_first)
        occurrence_hashes = mix64(sorted_kmers << 32 | occurrence).astype(np.uint32)
        selected_positions = np.sort(
            sorted_keys[self._smallest(occurrence_hashes)].astype(np.uint32), axis=0
        )
        return hash_tuples(kmers[selected_positions]).astype(np.uint32).view(np.int32)

    def kmers(self, text: str) -> np.ndarray:
        """Return 32-bit k-mer hashes. Both ends are padded, so even an empty string yields enough for a tuple."""
        padding = np.full(self.k - 1, _BOUNDARY_CODE_POINT, np.uint64)
        code_points = np.concatenate(
            [padding, np.frombuffer(text.encode("utf-32-le"), "<u4"), padding]
        )
        return hash_ngrams(code_points, self.k) >> 32

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per slot, each defining a permutation of the 32-bit integers."""
        slot_indices = np.arange(self.slots, dtype=np.uint64)
        return (
            hash_tuples([np.full_like(slot_indices, self.seed), slot_indices]).astype(
                np.uint32
            )
            | 1
        )

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``tuple_size`` smallest hashes (rows) under each permutation (columns)."""
        indices = np.empty((self.tuple_size, self.slots), np.intp)
        batch_size = max(1, _MAX_RANKS_PER_BATCH // len(hashes))
        for start in range(0, self.slots, batch_size):
            ranks = self.multipliers[start : start + batch_size, None] * hashes
            for min_indices in indices[:, start : start + batch_size]:
                min_indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_indices] = _MAX_RANK
        return indices


def with_fingerprints(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from the full ``text`` without a shuffle.

    Identical texts have identical fingerprints. Null is treated as an empty string.
    """
    return docs.withColumn("fingerprint", hasher.of(sanitize_text()))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        fingerprint, lambda slot: F.right(F.lpad(F.hex(slot), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(hex_slots, ""))
