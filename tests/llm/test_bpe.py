"""Tests that BPE encoding by distinct words matches tiktoken and that decoding restores the original text."""

import struct
from itertools import product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import bpe
from tests.compare import physical_plan, collect_rows
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

TEXTS = (
    *EDGE_CASE_TEXTS,
    generate_text(1, 40_000),
    "=" * 20_000,
    *(generate_text(seed, 80) for seed in range(20)),
)
# The last fragment is classified as a letter only in some Unicode versions.
TEXT_FRAGMENTS = (
    " ",
    "\n",
    "\xa0",
    "'",
    "s",
    "l",
    "re",
    "1",
    ".",
    "\x1c",
    "語",
    "\u0558",
)


def encode_texts(tokenizer, texts):
    split = tokenizer.split(pa.array(texts))
    words = pa.ListArray.from_arrays(split.firsts, split.words).to_pylist()
    return [
        [token for word in text_words for token in tokenizer.encode_word(word)]
        for text_words in words
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.characters(codec="utf-8") | st.sampled_from(TEXT_FRAGMENTS), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_tiktoken(tokenizer, whole_text_encoder, texts):
    assert encode_texts(tokenizer, texts) == list(
        map(whole_text_encoder.encode_ordinary, texts)
    )


def test_split_matches_regex_for_all_short_fragment_sequences(tokenizer):
    texts = [
        "".join(fragments)
        for length in range(5)
        for fragments in product(TEXT_FRAGMENTS[:-1], repeat=length)
    ]
    split = tokenizer.split(pa.array(texts))
    words = pa.ListArray.from_arrays(split.firsts, split.words).to_pylist()
    assert words == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 2000, bpe.DEFAULT_BROADCAST_BYTES],
    ids=["none", "some", "all"],
)
def test_round_trip_is_independent_of_broadcast_size(
    spark, tokenizer, whole_text_encoder, broadcast_bytes
):
    rows = [
        *enumerate(TEXTS),
        (3, "one"),
        (3, "same id, other text"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "packed_ids")
    encoded_df = bpe.encode(
        docs, tokenizer, ["doc_id", "text", "packed_ids"], broadcast_bytes
    )
    results = bpe.decode(
        encoded_df.withColumn("ids", bpe.unpack_token_ids(encoded_df.packed_ids)),
        tokenizer,
    ).collect()
    assert sorted(repr((row.doc_id, row.text)) for row in results) == sorted(
        map(repr, rows)
    )
    for row in results:
        assert row.ids == whole_text_encoder.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encode_distinct_words_returns_one_row_per_word(spark, tokenizer):
    words_df = bpe.encode_distinct_words(
        make_df(spark, enumerate(["to be or not to be"] * 6)), tokenizer
    )
    assert sorted(collect_rows(words_df.drop("word_ids"))) == [
        (" be", 12),
        (" not", 6),
        (" or", 6),
        (" to", 6),
        ("to", 6),
    ]


def test_decode_replaces_unknown_ids_and_does_not_shuffle(spark, tokenizer):
    token_id = tokenizer.ranks[b"a"]
    packed_ids = [None, b"", struct.pack("<3I", token_id, 2**32 - 1, token_id)]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip(packed_ids), "packed_ids binary"), tokenizer
    )
    assert collect_rows(decoded_df) == [
        (b"",),
        (b"",),
        ("a\N{REPLACEMENT CHARACTER}a".encode(),),
    ]
    assert "Exchange" not in physical_plan(decoded_df)


def test_encodes_whitespace_run_too_long_for_tiktoken_to_split(tokenizer):
    assert len(encode_texts(tokenizer, [" " * 2_000_000 + "x"])[0]) == 2_000_000


def test_decode_with_ids_uses_single_python_udf_pass(
    spark, tokenizer, whole_text_encoder
):
    encoded_df = bpe.encode(make_df(spark, enumerate(TEXTS)), tokenizer, ["text"])
    decoded_df = bpe.decode(encoded_df, tokenizer, with_ids=True)
    post_join_plan = physical_plan(decoded_df, "simple").partition("SortMergeJoin")[0]
    assert post_join_plan.count("ArrowEvalPython") == 1
    expected = [
        (text, whole_text_encoder.encode_ordinary(text or ""), (text or "").encode())
        for text in TEXTS
    ]
    assert sorted(collect_rows(decoded_df), key=repr) == sorted(expected, key=repr)
