"""Byte-level BPE tokenization using a global shuffle of distinct words.

Every distinct pre-token ("word") in the corpus is encoded exactly once, and its token ids are joined
back to the positions where it occurs. Word frequencies are heavily skewed, so the join is split in two:

* The most frequent words, up to a fixed byte budget, are broadcast. They are dictionary-encoded in
  each text as one small integer code per position.
* All other words are exploded with their positions and shuffle-joined. This side has no hot keys.

Each text is then reassembled from both parts by position. The split does not affect the output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import unpack_rows, sanitize_text
from cartcast.llm.tasks import (
    BATCH_BYTES,
    map_slices,
    row_udf,
    slice_udf,
    materialize_and_clean_shuffle,
    iter_slices,
    streaming_slice_udf,
)
from cartcast.llm.tokenizer import SPLIT_BYTES, PreTokenBatch, PreTokenizer, Tokenizer
from cartcast.schema import to_ddl
from cartcast.sources.scratch import scratch_space

DEFAULT_BROADCAST_BYTES = 12 * 2**20

_ID_DTYPE = np.dtype("<u4")
_CODE_DTYPE = np.dtype("<i4")
_RARE_WORD_CODE = -1
_OUTLINE_BYTES = 2**19
_MAX_FREQUENT_WORD_BYTES = 4096
_ENTRY_OVERHEAD_BYTES = 8
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize the ``text`` column without adding special tokens.

    Returns the ``keep`` columns and ``packed_ids``: token ids as little-endian unsigned 32-bit integers,
    matching the training shard format. Use ``unpack_token_ids`` to unpack them. Null or empty text yields
    no ids, duplicate rows are preserved, and a ``keep`` column named ``packed_ids`` is overwritten.
    """
    # Include the passthrough columns in the join key so duplicate texts don't all land in one task.
    original = F.struct(*keep)
    row_key = F.struct(
        F.xxhash64(F.to_json(original)).alias("kept"),
        F.xxhash64(sanitize_text()).alias("text"),
    )
    keyed_docs = docs.select(
        original.alias("original"),
        row_key.alias("row_key"),
        sanitize_text().alias("text"),
    )

    with scratch_space():
        words = materialize_and_clean_shuffle(
            encode_distinct_words(keyed_docs, tokenizer)
        )
        is_frequent = _frequent_word_filter(words, broadcast_bytes)
        frequent_table = (
            words.filter(is_frequent)
            .toArrow()
            .sort_by([("occurrences", "descending"), ("word", "ascending")])
        )
        broadcast_table = docs.sparkSession.sparkContext.broadcast(
            frequent_table.drop_columns("occurrences").combine_chunks()
        )
        frequent_words = _FrequentWords(
            tokenizer.split, tokenizer.id_type, broadcast_table
        )
        rare_ids = materialize_and_clean_shuffle(
            _lookup_rare_word_ids(
                keyed_docs, words.filter(~is_frequent), frequent_words
            ),
            is_result=True,
        )

    outline_udf = slice_udf(frequent_words.outlines, "binary", SPLIT_BYTES)
    assemble_udf = streaming_slice_udf(
        frequent_words.assemble, "binary", _OUTLINE_BYTES
    )
    encoded_docs = (
        keyed_docs.select("original", "row_key", outline_udf("text").alias("outline"))
        .join(rare_ids.hint("merge"), "row_key", "left")
        .withColumn("packed_ids", assemble_udf("outline", "position", "word_ids"))
    )
    return unpack_rows(encoded_docs, "packed_ids")


def unpack_token_ids(packed_ids: Column) -> Column:
    """Unpack binary token ids into an integer array. Null yields an empty array."""
    return slice_udf(_unpack_id_batch, "array<int>", SPLIT_BYTES)(packed_ids)


def encode_distinct_words(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``occurrences`` and packed ``word_ids``."""
    count_words = partial(_count_words, tokenizer.split)
    partial_counts = map_slices(
        docs.select(sanitize_text()),
        count_words,
        "word string, occurrences bigint",
        2 * BATCH_BYTES,
    )
    encode_word_udf = row_udf(
        lambda word: np.array(tokenizer.encode_word(word), tokenizer.id_type).tobytes(),
        "binary",
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts.withColumn("word_ids", encode_word_udf("word"))


def decode(
    encoded_docs: DataFrame, tokenizer: Tokenizer, with_ids: bool = False
) -> DataFrame:
    """Decode ``packed_ids`` and replace it with the binary column ``decoded``.

    The id-to-bytes table is bounded by the vocabulary size, so it is broadcast and hash-joined to each
    batch's flattened ids. This preserves token order and avoids a shuffle. Null or empty ids decode to
    empty bytes, and an unknown id decodes to U+FFFD.

    If ``with_ids`` is set, the same pass also adds the unpacked ``ids`` (see ``unpack_token_ids``).
    """
    ranks = tokenizer.ranks
    vocab = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": pa.array(list(ranks))}
    )
    broadcast_vocab = encoded_docs.sparkSession.sparkContext.broadcast(vocab)
    output_types = (
        {"ids": "array<int>", "decoded": "binary"}
        if with_ids
        else {"decoded": "binary"}
    )

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        ids = _unpack_id_batch(packed_ids)
        vocab_indices = pc.index_in(
            ids.flatten(), value_set=broadcast_vocab.value["id"]
        )
        token_bytes = (
            broadcast_vocab.value["token"].take(vocab_indices).fill_null(_UNKNOWN_TOKEN)
        )
        outputs = {
            "ids": ids,
            "decoded": _concat_groups(token_bytes, ids.value_lengths().to_numpy()),
        }
        return pa.StructArray.from_arrays(
            [outputs[name] for name in output_types], list(output_types)
        )

    result = streaming_slice_udf(decode_batch, to_ddl(output_types), SPLIT_BYTES)(
        "packed_ids"
    )
    return encoded_docs.withColumns({name: result[name] for name in output_types}).drop(
        "packed_ids"
    )


@dataclass(frozen=True)
class _FrequentWords:
    """Broadcast side of the join. A word's dictionary code is its row index in the frequency-sorted table."""

    split: PreTokenizer
    id_type: np.dtype
    table: Broadcast

    def rare_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words that are not in the broadcast table, with their positions."""
        pre_tokens = self.split(texts)
        rare_indices = np.flatnonzero(self._codes(pre_tokens) == _RARE_WORD_CODE)
        offsets = np.searchsorted(rare_indices, pre_tokens.firsts)
        positions = (
            rare_indices - np.repeat(pre_tokens.firsts[:-1], np.diff(offsets))
        ).astype(np.int32)
        occurrences = pa.StructArray.from_arrays(
            [pa.array(positions), pre_tokens.words.take(rare_indices)],
            ["position", "word"],
        )
        return pa.ListArray.from_arrays(offsets, occurrences)

    def outlines(self, texts: pa.Array) -> list[bytes]:
        """Return each text's outline: its compressed sequence of dictionary codes.

        Grouped by byte plane, the codes compress to about a third of the text size.
        """
        pre_tokens = self.split(texts)
        compressor = zstandard.ZstdCompressor(level=1)
        byte_planes = (
            self._codes(pre_tokens).view(np.uint8).reshape(-1, _CODE_DTYPE.itemsize).T
        )
        return [
            compressor.compress(byte_planes[:, start:end].tobytes())
            for start, end in pairwise(pre_tokens.firsts.tolist())
        ]

    def assemble(
        self, outlines: pa.Array, positions: pa.Array, rare_ids: pa.Array
    ) -> list[bytes]:
        """Build each text's packed token ids from its outline and the positions and ids of its rare words."""
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, outlines.to_pylist()
        )
        byte_planes = [
            np.frombuffer(outline, np.uint8).reshape(_CODE_DTYPE.itemsize, -1)
            for outline in decompressed
        ]
        n_words = np.array([planes.shape[1] for planes in byte_planes])
        codes = (
            np.stack(np.concatenate(byte_planes, axis=1), axis=1)
            .view(_CODE_DTYPE)
            .ravel()
        )

        frequent_ids = self.table.value["word_ids"]
        text_offsets = np.repeat(
            np.cumsum(n_words) - n_words,
            positions.value_lengths().fill_null(0).to_numpy(),
        )
        codes[text_offsets + positions.flatten().to_numpy()] = len(
            frequent_ids
        ) + np.arange(len(text_offsets))
        compact_ids = _concat_groups(
            pa.concat_arrays([*frequent_ids.chunks, rare_ids.flatten()]).take(codes),
            n_words,
        )
        return [
            np.frombuffer(ids, self.id_type).astype(_ID_DTYPE).tobytes()
            for ids in compact_ids.to_pylist()
        ]

    def _codes(self, split: PreTokenBatch) -> np.ndarray:
        return (
            pc.index_in(split.words, value_set=self.table.value["word"])
            .fill_null(_RARE_WORD_CODE)
            .to_numpy()
        )


def _count_words(split: PreTokenizer, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    words = pa.chunked_array(
        [split(text_slice).words for (text_slice,) in iter_slices([texts], SPLIT_BYTES)]
    )
    yield pa.record_batch(
        pc.value_counts(words).flatten(), names=["word", "occurrences"]
    )


def _frequent_word_filter(words: DataFrame, max_bytes: int) -> Column:
    """Build a filter for the most frequent words that fit, with their token ids, in ``max_bytes``."""
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    entry_bytes = (
        F.octet_length("word") + F.octet_length("word_ids") + _ENTRY_OVERHEAD_BYTES
    )
    for bucket, bucket_bytes in sorted(
        words.filter(is_short)
        .groupBy(frequency_bucket)
        .agg(F.sum(entry_bytes))
        .collect(),
        reverse=True,
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _lookup_rare_word_ids(
    keyed_docs: DataFrame, rare_words: DataFrame, frequent_words: _FrequentWords
) -> DataFrame:
    """Return the deduplicated positions and token ids of rare words for each ``row_key`` that has any."""
    rare_words_udf = slice_udf(
        frequent_words.rare_words,
        "array<struct<position: int, word: string>>",
        SPLIT_BYTES,
    )
    occurrences = keyed_docs.select("row_key", F.inline(rare_words_udf("text"))).join(
        rare_words.hint("merge"), "word"
    )
    # A task rarely holds two words from the same row, so map-side aggregation would only increase shuffle size.
    grouped = occurrences.repartition("row_key").groupBy("row_key")
    aggregated = grouped.agg(
        F.collect_set(F.struct("position", "word_ids")).alias("rare")
    )
    return aggregated.select("row_key", "rare.position", "rare.word_ids")


def _unpack_id_batch(packed_ids: pa.Array) -> pa.Array:
    ids = [
        np.frombuffer(packed or b"", _ID_DTYPE).astype(np.int32)
        for packed in packed_ids.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _concat_groups(values: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive groups of the given sizes and concatenate each group."""
    groups = pa.ListArray.from_arrays(
        np.cumulative_sum(group_sizes, include_initial=True), values
    )
    return pc.binary_join(groups, pa.scalar(b"", values.type))
