"""Tests that incremental token counts match full retokenization while encoding only a fraction of the text."""

import random

import pytest
from pyspark.sql import functions as F

from cartcast.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# Fragments whose pre-token boundaries depend on the adjacent text.
TEXT_FRAGMENTS = (" ", " ", "\n", "'", "s", "l", "re", "the", "1", ".", "é", "語", "🙂")


def make_edited_df(spark, tokenizer, rows, leaf_words=2):
    docs = spark.createDataFrame(rows, f"text string, edits {EDITS_TYPE}")
    return apply_edits(
        count_tokens(docs, tokenizer, leaf_words), F.col("edits"), tokenizer, leaf_words
    )


def test_edge_case_token_counts_match_tiktoken(spark, tokenizer, whole_text_encoder):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    docs = with_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    unedited_df = apply_edits(count_tokens(docs, tokenizer), F.lit(None), tokenizer)
    expected = [
        (text, len(whole_text_encoder.encode_ordinary(text or "")), 0, "extra")
        for text in texts
    ]
    assert (
        collect_rows(
            unedited_df.select("text", "n_tokens", "n_chars_encoded", "original")
        )
        == expected
    )


@pytest.mark.parametrize("leaf_words", [1, 4])
def test_counts_and_tree_sums_are_exact_after_two_random_edit_passes(
    spark, tokenizer, whole_text_encoder, leaf_words
):
    rng = random.Random(leaf_words)

    def make_random_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    def apply_random_edits(text):
        offsets = sorted(
            rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3))
        )
        edits = [
            (start, end, make_random_text(rng.choice((1, 40))))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        return edits, text

    rows = []
    for _ in range(1500):
        text = make_random_text(60)
        first_edits, intermediate_text = apply_random_edits(text)
        rows.append((text, first_edits, *apply_random_edits(intermediate_text)))
    docs = spark.createDataFrame(
        rows, f"text string, first {EDITS_TYPE}, second {EDITS_TYPE}, expected string"
    )
    docs = count_tokens(docs.coalesce(2), tokenizer, leaf_words)
    for edits_col in ("first", "second"):
        docs = apply_edits(docs, F.col(edits_col), tokenizer, leaf_words)
    for row in docs.collect():
        assert (row.text, row.n_tokens) == (
            row.expected,
            len(whole_text_encoder.encode_ordinary(row.expected)),
        )
        for sums in row.token_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_edit_in_long_text_reencodes_only_local_context(
    spark, tokenizer, whole_text_encoder
):
    row = make_edited_df(
        spark,
        tokenizer,
        [(generate_text(0, 50_000), [(99_000, 99_005, "changed")])],
        64,
    ).first()
    assert row.n_tokens == len(whole_text_encoder.encode_ordinary(row.text))
    assert 0 < row.n_chars_encoded < 700


def test_handles_overlapping_out_of_range_and_null_edits(spark, tokenizer):
    cases = {
        "aXYf": ("abcdef", [(3, 5, "Y"), (1, 4, "X")]),
        "<abc>": ("abc", [(-5, -1, "<"), (9, 2, ">")]),
        "a12b": ("ab", [(1, 1, "1"), (1, 1, "2")]),
        "c": ("abc", [None, (None, 3, "lost"), (0, 2, None)]),
        "new": (None, [(0, 0, "new")]),
    }
    assert [
        row.text
        for row in make_edited_df(spark, tokenizer, list(cases.values())).collect()
    ] == list(cases)


def test_stale_token_tree_is_rebuilt(spark, tokenizer):
    stale_df = count_tokens(make_df(spark, [(1, "old")]), tokenizer).withColumn(
        "text", F.lit("a new text")
    )
    assert collect_rows(
        apply_edits(stale_df, F.lit(None), tokenizer).select(
            "n_tokens", "n_chars_encoded"
        )
    ) == [(3, 10)]
