"""Token counts that update incrementally after edits, without re-encoding whole texts.

Each document stores a segment tree in a dedicated column. A leaf is a run of pre-tokens, and every
node holds its subtree's character and token counts, so the root holds the document's totals. An edit
locates its leaves by character count, re-encodes only those leaves, and updates their ancestors.

A leaf ends only where the two adjacent characters force a pre-token boundary, regardless of the
surrounding text. One character of context on each side of an edit therefore keeps counts exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartcast.llm.tasks import row_udf, slice_udf
from cartcast.llm.tokenizer import SPLIT_BYTES, Tokenizer

DEFAULT_LEAF_WORDS = 64
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_TREE_TYPE = "struct<chars: array<bigint>, tokens: array<bigint>>"
_MAX_CACHED_WORDS = 500_000


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, leaf_words: int = DEFAULT_LEAF_WORDS
) -> DataFrame:
    """Add ``token_tree`` and ``n_tokens`` for the ``text`` column. Persist the result to apply edits later.

    Rows are processed independently, without a shuffle. Null or empty text has zero tokens. Input
    columns that share a name with an output column are overwritten.
    """
    tree_udf = slice_udf(
        partial(_build_token_trees, _LeafCounter(tokenizer, leaf_words)),
        _TREE_TYPE,
        SPLIT_BYTES,
    )
    return docs.withColumn("token_tree", tree_udf(sanitize_text())).withColumn(
        "n_tokens", _root_tokens()
    )


def apply_edits(
    docs: DataFrame,
    edits: Column,
    tokenizer: Tokenizer,
    leaf_words: int = DEFAULT_LEAF_WORDS,
) -> DataFrame:
    """Edit the output of ``count_tokens`` or of this function, updating ``text``, ``token_tree`` and ``n_tokens``.

    ``edits`` has type ``EDITS_TYPE``, with end-exclusive code point offsets into the current text.
    The added ``n_chars_encoded`` column holds the number of characters that were re-encoded.

    Edits are applied in order of start, end, then list position. Offsets are clamped to the text's bounds,
    and an edit that overlaps an earlier one starts where that one ends. An edit with a null offset is
    ignored, and a null replacement deletes the range. A row without edits keeps its text, even if null.
    The tree is rebuilt if it is null or its character count differs from the text's length.
    """
    edit_udf = row_udf(
        partial(_edit_document, _LeafCounter(tokenizer, leaf_words)),
        f"text string, token_tree {_TREE_TYPE}, n_chars_encoded bigint",
    )
    df = pack_rows(
        docs,
        edited=edit_udf(sanitize_text(), F.col("token_tree"), edits.cast(EDITS_TYPE)),
    )
    df = df.select("original", "edited.*").withColumn(
        "text", F.coalesce("text", "original.text")
    )
    return unpack_rows(
        df.withColumn("n_tokens", _root_tokens()),
        "text",
        "token_tree",
        "n_tokens",
        "n_chars_encoded",
    )


class Leaf(NamedTuple):
    chars: int
    tokens: int


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


def splice(
    text: str, edits: Sequence[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. Edits must be sorted, non-overlapping and within the range."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node i has children 2i and 2i + 1, and leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build the smallest tree that holds ``leaves``."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree._write(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``offset``, clamped to the text's bounds."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start, start + self.chars[node]

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Replace leaves ``first`` through ``last`` with ``leaves``. Earlier leaves keep their indices.

        A single extra leaf is merged into its neighbour. If there are more, the tree is rebuilt from
        its existing leaf counts.
        """
        capacity = last - first + 1
        if len(leaves) == capacity + 1:
            leaves = [*leaves[:-2], Leaf(*map(sum, zip(*leaves[-2:], strict=True)))]
        if len(leaves) <= capacity:
            self._write(first, [*leaves, *[Leaf(0, 0)] * (capacity - len(leaves))])
            return self
        old_leaves = list(
            map(Leaf, self.chars[self.width :], self.tokens[self.width :])
        )
        return self.over(
            [
                *old_leaves[:first],
                *leaves,
                *(leaf for leaf in old_leaves[last + 1 :] if leaf.chars),
            ]
        )

    def _write(self, first: int, leaves: Sequence[Leaf]) -> None:
        low = self.width + first
        high = self.width + first + len(leaves) - 1
        self.chars[low : high + 1] = [leaf.chars for leaf in leaves]
        self.tokens[low : high + 1] = [leaf.tokens for leaf in leaves]
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _Region:
    """A contiguous range of leaves, with its character span and the edits that affect it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


class _LeafCounter(dict[str, int]):
    """Splits texts into leaves and counts their tokens, using a bounded cache of counts per pre-token."""

    def __init__(self, tokenizer: Tokenizer, leaf_words: int):
        super().__init__()
        self.tokenizer = tokenizer
        self.leaf_words = leaf_words

    def __missing__(self, word: str) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        return self.setdefault(word, len(self.tokenizer.encode_word(word)))

    def leaves(self, texts: pa.Array) -> Iterator[list[Leaf]]:
        split = self.tokenizer.split(texts)
        words = split.words.dictionary_encode()
        counts = np.fromiter(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        token_offsets = np.cumulative_sum(
            counts[words.indices.to_numpy()], include_initial=True
        )
        for first, end in pairwise(split.firsts.tolist()):
            bounds = np.append(
                first + np.flatnonzero(split.is_firm[first:end])[:: self.leaf_words],
                end,
            )
            yield list(
                map(
                    Leaf,
                    np.diff(split.places[bounds]).tolist(),
                    np.diff(token_offsets[bounds]).tolist(),
                )
            )


def _root_tokens() -> Column:
    return F.col("token_tree.tokens")[1]


def _build_token_trees(counter: _LeafCounter, texts: pa.Array) -> list[dict]:
    return [vars(SegmentTree.over(leaves)) for leaves in counter.leaves(texts)]


def _edit_document(
    counter: _LeafCounter, text: str, sums: dict | None, listed: list[dict] | None
) -> tuple:
    """Return the edited text (None if no edits apply), its tree, and the number of characters encoded."""
    n_chars_encoded = 0
    if sums is None or sums["chars"][1] != len(text):
        sums = _build_token_trees(counter, pa.array([text]))[0]
        n_chars_encoded = len(text)
    tree = SegmentTree(**sums)
    edits = list(_normalize_edits(listed or [], len(text)))
    for region in reversed(_find_edited_regions(tree, edits)):
        region_text = splice(text, region.edits, region.start, region.end)
        tree = tree.replace(
            region.first, region.last, next(counter.leaves(pa.array([region_text])))
        )
        n_chars_encoded += len(region_text)
    return splice(text, edits) if edits else None, vars(tree), n_chars_encoded


def _normalize_edits(listed: list[dict | None], text_length: int) -> Iterator[Edit]:
    valid_edits = [
        Edit(**edit)
        for edit in listed
        if edit and None not in (edit["start"], edit["end"])
    ]
    cursor = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit.start, edit.end)):
        start = min(max(edit.start, cursor), text_length)
        cursor = min(max(edit.end, start), text_length)
        yield Edit(start, cursor, edit.replacement or "")


def _find_edited_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_Region]:
    regions: list[_Region] = []
    for edit in edits:
        first, start, _ = tree.locate(edit.start - 1)
        last, _, end = tree.locate(edit.end)
        if not regions or first > regions[-1].last:
            regions.append(_Region(first, last, start, end, []))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions
