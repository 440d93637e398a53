"""Tests that Order MinHash matches its definition and is sensitive to edits, ordering and repetition."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm.fingerprints import (
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprints,
)
from cartcast.llm.hashing import hash_tuples, mix64
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_df,
    generate_text,
    with_conflicting_columns,
)

HIGH_PRECISION_MINHASH = OrderMinHash(slots=1024)


def signature_similarity(left, right, minhash=HIGH_PRECISION_MINHASH):
    return np.mean(minhash.signature(left) == minhash.signature(right))


@pytest.mark.parametrize(
    "text", ["", "a", "abababababababababab", generate_text(0, 600)]
)
def test_signature_matches_reference_implementation(text):
    minhash = OrderMinHash(k=4, tuple_size=3)
    kmers = minhash.kmers(text)
    occurrences = Counter()
    hashes = []
    for kmer in kmers.tolist():
        hashes.append(
            int(mix64(np.array([kmer << 32 | occurrences[kmer]], np.uint64))[0])
        )
        occurrences[kmer] += 1
    for multiplier, slot in zip(
        minhash.multipliers.tolist(), minhash.signature(text).tolist(), strict=True
    ):
        min_indices = sorted(
            range(len(hashes)), key=lambda i: hashes[i] * multiplier % 2**32
        )[:3]
        assert (
            int(hash_tuples(kmers[sorted(min_indices), None])[0]) % 2**32
            == slot % 2**32
        )


def test_similarity_decreases_with_edit_count():
    text = generate_text(0, 500)
    scores = [
        signature_similarity(text, mutate_text(text, 1, n_edits))
        for n_edits in (0, 5, 40, 200)
    ]
    assert scores[0] == 1
    assert all(
        prev > curr
        for prev, curr in pairwise(
            [*scores, signature_similarity(text, generate_text(1, 500))]
        )
    )


def test_order_and_repetition_affect_similarity_for_same_kmer_set():
    passages = [generate_text(seed, 200) for seed in range(8)]
    forward = " ".join(passages)
    backward = " ".join(reversed(passages))
    assert (
        signature_similarity(forward, backward)
        < 0.25
        < 0.9
        < signature_similarity(forward, backward, OrderMinHash(tuple_size=1))
    )
    assert signature_similarity(passages[0] * 2, passages[0] * 8) < 0.2


def test_edge_case_rows_get_full_length_fingerprints(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(
            make_df(spark, [(None, text) for text in texts]), "fingerprint"
        )
    )
    fingerprint = F.col("fingerprint")
    empty_fingerprint = F.lit(OrderMinHash().signature("").tolist())
    for text, hex_digest, similarity_to_empty in collect_rows(
        fingerprints_df.select(
            "text",
            fingerprint_to_hex(fingerprint),
            fingerprint_similarity(fingerprint, empty_fingerprint),
        )
    ):
        assert (
            hex_digest
            == OrderMinHash().signature(text or "").astype(">i4").tobytes().hex()
        )
        assert similarity_to_empty == (0 if text else 1)
