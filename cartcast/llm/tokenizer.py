"""A byte-level BPE tokenizer, and a pre-tokenizer that splits text into independently encoded pre-tokens."""

import base64
import os
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Bytes of text to pre-tokenize per batch.
SPLIT_BYTES = 2_500_000

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE_SPACE: r"\s"}
# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNICODE_END = 0x110000
_SURROGATES = range(0xD800, 0xE000)


class PreTokenBatch(NamedTuple):
    """The pre-tokens of a batch of texts, flattened into one array.

    Text i spans words ``firsts[i]:firsts[i + 1]``, and word j spans code points ``places[j]:places[j + 1]``
    of the concatenated texts. ``is_firm`` marks words whose start boundary is determined by the two
    adjacent characters alone, regardless of the wider context.
    """

    words: pa.Array
    firsts: np.ndarray
    places: np.ndarray
    is_firm: np.ndarray


@dataclass(frozen=True)
class PreTokenizer:
    r"""A vectorized equivalent of the rank files' split regex, based on each code point's character class::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """

    classes: np.ndarray

    def __call__(self, texts: pa.Array) -> PreTokenBatch:
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        text_offsets = np.cumulative_sum(
            pc.utf8_length(texts).to_numpy(), include_initial=True
        )
        is_start, is_firm = self._starts(code_points, text_offsets)

        word_offsets = np.flatnonzero(is_start)
        is_start_byte = np.append(np.frombuffer(data, np.uint8) >> 6 != 0b10, True)
        is_start_byte[is_start_byte.copy()] = is_start
        byte_offsets = pa.py_buffer(np.flatnonzero(is_start_byte).astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, byte_offsets, pa.py_buffer(data)
        )
        return PreTokenBatch(
            words,
            np.searchsorted(word_offsets, text_offsets),
            word_offsets,
            is_firm[word_offsets[:-1]],
        )

    def _starts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of all pre-token starts and of context-independent ones, over each code point plus the end."""
        classes = self.classes[code_points]
        is_whitespace = classes == _WHITE_SPACE
        is_apostrophe = code_points == ord("'")
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = is_text_boundary.copy()
        is_firm = is_text_boundary.copy()

        class_changes = classes[1:] != classes[:-1]
        is_firm[1:-1] |= class_changes & ~(is_whitespace | is_apostrophe)[:-1]
        is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        # Split off the last character of a whitespace run when non-whitespace follows.
        is_start[:-2] |= class_changes & is_whitespace[:-1] & ~is_text_boundary[1:-1]

        apostrophe_starts = np.flatnonzero(is_apostrophe & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophe_starts
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start, is_firm


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary mapping token bytes to ids, together with its pre-tokenizer."""

    ranks: dict[bytes, int]
    split: PreTokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest unsigned integer dtype that fits every token id."""
        return np.min_scalar_type(max(self.ranks.values()))

    def encode_word(self, word: str) -> list[int]:
        """Encode a single pre-token as token ids."""
        return self._merger.encode_ordinary(word)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one_word",
            pat_str=r"[\s\S]+",
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``.tiktoken`` rank file, by default from the directory set in ``TOKENIZER_DIR``.

    Only the machine that submits the job needs the file.
    """
    with open(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE),
        "rb",
    ) as ranks_file:
        pairs = [line.split() for line in ranks_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return Tokenizer(ranks, PreTokenizer(_character_classes()))


@cache
def _character_classes() -> np.ndarray:
    """Return tiktoken's character class for every code point.

    Python, Java and tiktoken use different Unicode versions and disagree on thousands of letters.
    tiktoken skips characters that its pattern doesn't match, so a round trip reveals its classes.
    """
    byte_ranks = {bytes([value]): value for value in range(256)}
    characters = (
        chr(code_point)
        for code_point in range(_UNICODE_END)
        if code_point not in _SURROGATES
    )
    chunks = ["".join(batch) for batch in batched(characters, 4096)]
    classes = np.full(_UNICODE_END, _OTHER, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            [
                ord(char)
                for chunk in chunks
                for char in encoding.decode(encoding.encode_ordinary(chunk))
            ]
        ] = class_id
    return classes
