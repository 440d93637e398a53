"""Tag names, accounts and secrets with a token-level skip-chain conditional random field (CRF)."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from cartcast.llm.hashing import hash_tuples, mix64
from cartcast.llm.personal_examples import CUES, Example
from cartcast.llm.personal_patterns import Span, find_pattern_spans
from cartcast.llm.skip_chain import Graph, SkipChain

LABELS = ("outside", "name", "account", "secret")

_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_CLASS_SETS = 16
_LENGTH_BUCKET_BOUNDS = (2, 3, 6, 12, 16, 24)
_NUM_SHAPES = _CLASS_SETS * 2 * 2 * (len(_LENGTH_BUCKET_BOUNDS) + 1)
_WORD_OFFSETS = (-3, -2, -1, 0, 1)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_MAX_CUE_DISTANCE = 2
_IN_PATTERN, _IN_MAILBOX = 1, 2
_MIN_SKIP_CHARS = 3
_MIN_WORD_EXAMPLES = 25
_BATCH_EXAMPLES = 50
# Separate texts with padding tokens fixed to "outside", so features and messages cannot cross text boundaries.
_BOUNDARY_PADDING = " \0" * max(map(abs, _WORD_OFFSETS)) + " "


class Lexicon(NamedTuple):
    """Sorted hashes of common words, and a mapping from each cue (a tuple of word hashes) to its label."""

    common: np.ndarray
    cues: dict[tuple[int, ...], int]

    def feature_counts(self) -> list[int]:
        """Return the cardinality of each feature in ``Tokens.graph``."""
        word_dims = [len(self.common) + 1] * len(_WORD_OFFSETS)
        shape_dims = [_NUM_SHAPES] * len(_SHAPE_OFFSETS)
        return [
            *word_dims,
            *shape_dims,
            *[len(LABELS) * _CLASS_SETS] * _MAX_CUE_DISTANCE,
            (_IN_MAILBOX + 1) * _CLASS_SETS,
            2,
        ]


@dataclass(frozen=True)
class Tagger:
    """A PII tagger consisting of a CRF, its lexicon and the minimum probability required to tag a token."""

    field: SkipChain
    lexicon: Lexicon
    confidence: float = 0.7

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 14) -> "Tagger":
        """Train on (text, spans) examples. Span kinds must be in ``LABELS``."""
        batches = [
            (Tokens([text for text, _ in batch]), [spans for _, spans in batch])
            for batch in batched(examples, _BATCH_EXAMPLES)
        ]
        doc_words = [
            tokens.words[np.unique(tokens.mentions(), return_index=True)[1]]
            for tokens, _ in batches
        ]
        words, doc_freqs = np.unique(np.concatenate(doc_words), return_counts=True)
        cues = {
            _hash_phrase(cue): LABELS.index(kind)
            for kind, phrases in CUES.items()
            for cue in phrases
        }
        lexicon = Lexicon(
            words[doc_freqs >= min(_MIN_WORD_EXAMPLES, doc_freqs.max())], cues
        )
        training_data = [
            (tokens.graph(lexicon), tokens.marked(spans, LABELS.index))
            for tokens, spans in batches
        ]
        return cls(
            SkipChain.fit(
                training_data, sum(lexicon.feature_counts()), len(LABELS), epochs
            ),
            lexicon,
        )

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans followed by the CRF spans outside them, ordered by kind and start."""
        tokens = Tokens(texts)
        marginals = self.field.marginals(self.field.centred(tokens.graph(self.lexicon)))
        tagged_indices = np.flatnonzero(
            (1 - marginals[0] >= self.confidence) & (tokens.zones == 0)
        )
        predictions: list[list[Span]] = [[] for _ in texts]
        for prev_idx, token_idx in zip(
            [-2, *tagged_indices], tagged_indices, strict=False
        ):
            text_idx, kind = (
                tokens.texts[token_idx],
                LABELS[1 + marginals[1:, token_idx].argmax()],
            )
            start, end = (
                int(offsets[token_idx] - tokens.text_starts[text_idx])
                for offsets in (tokens.starts, tokens.ends)
            )
            if prev_idx == token_idx - 1 and predictions[text_idx][-1].kind == kind:
                start = predictions[text_idx].pop().start
            predictions[text_idx].append(Span(kind, start, end))
        return [
            pattern_spans + sorted(crf_spans, key=lambda span: LABELS.index(span.kind))
            for pattern_spans, crf_spans in zip(
                tokens.patterns, predictions, strict=True
            )
        ]


class Tokens:
    """Word and symbol tokens for a batch of texts, stored as arrays with one element per token.

    ``words`` holds token hashes that ignore case, accents and digits, so spelling variants map to the same word.
    """

    def __init__(self, texts: Sequence[str]):
        self.text_starts = np.cumsum(
            [
                len(_BOUNDARY_PADDING),
                *(len(text) + len(_BOUNDARY_PADDING) for text in texts[:-1]),
            ]
        )
        code_points = np.frombuffer(
            _BOUNDARY_PADDING.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        classes, char_hashes = _classify_and_hash_chars(code_points)

        in_word = (classes & (_LOWER | _UPPER | _DIGIT)) > 0
        is_continuation = in_word & np.roll(in_word, 1)
        is_start = (classes > 0) & ~is_continuation
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero((classes > 0) & ~np.roll(is_continuation, -1)) + 1
        self.texts = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.is_border = code_points[self.starts] == 0

        offsets = (
            np.arange(len(code_points)) - self.starts[np.cumsum(is_start) - 1]
        ) & 63
        self.words = np.add.reduceat(
            char_hashes * (mix64(np.arange(64, dtype=np.uint64)) | 1)[offsets],
            self.starts,
        )
        self.classes = np.bitwise_or.reduceat(classes, self.starts)
        is_capitalised = classes[self.starts] == _UPPER
        is_attached = classes[self.starts - 1] > 0
        length_bucket = np.digitize(self.ends - self.starts, _LENGTH_BUCKET_BOUNDS)
        self.shapes = (
            (length_bucket * 2 + is_capitalised) * 2 + is_attached
        ) * _CLASS_SETS + self.classes

        self.patterns = [find_pattern_spans(text) for text in texts]
        local_parts = [
            [
                span._replace(end=text.index("@", span.start))
                for span in spans
                if span.kind == "email"
            ]
            for text, spans in zip(texts, self.patterns, strict=True)
        ]
        self.zones = np.maximum(
            self.marked(self.patterns, lambda _: _IN_PATTERN),
            self.marked(local_parts, lambda _: _IN_MAILBOX),
        )

    def marked(
        self,
        spans_by_text: Sequence[Sequence[Span]],
        encode_label: Callable[[str], int],
    ) -> np.ndarray:
        """Return ``encode_label(kind)`` for tokens that overlap a span, and 0 for all other tokens."""
        labels = np.zeros(len(self.starts), np.intp)
        for text_start, spans in zip(self.text_starts, spans_by_text, strict=True):
            for kind, start, end in spans:
                first_idx = np.searchsorted(self.ends, text_start + start, "right")
                labels[first_idx : np.searchsorted(self.starts, text_start + end)] = (
                    encode_label(kind)
                )
        return labels

    def mentions(self) -> np.ndarray:
        """Return a key per token that is shared by all occurrences of a word within the same text."""
        return hash_tuples([self.texts.astype(np.uint64), self.words])

    def cued(self, cues: dict[tuple[int, ...], int]) -> np.ndarray:
        """Return the label of the cue immediately preceding each token, or 0 if there is none."""
        labels = np.zeros(len(self.words), np.intp)
        lengths = sorted({len(cue) for cue in cues})
        for start in np.flatnonzero(
            np.isin(self.words, np.array([cue[0] for cue in cues], np.uint64))
        ):
            for length in lengths:
                if label := cues.get(
                    tuple(self.words[start : start + length].tolist())
                ):
                    labels[start + length] = label
        return labels * ~self.is_border

    def graph(self, lexicon: Lexicon) -> Graph:
        """Build token features, and skip edges from an uncommon word's first mention in a text to its later ones.

        Features cover the surrounding words and shapes, the preceding cue and regex span membership
        (both crossed with the token's character classes), and whether an adjacent token is the same word.
        A digit-free token between two copies of itself is fixed to "outside". Short words get skip edges
        only if a mention in the same text follows a cue or is in the local part of an email address.
        """
        vocab_indices = np.searchsorted(lexicon.common, self.words) % len(
            lexicon.common
        )
        word_ids = np.where(
            lexicon.common[vocab_indices] == self.words, vocab_indices + 1, 0
        )
        cue_labels = self.cued(lexicon.cues)
        lagged_cue_labels = [
            np.roll(cue_labels, distance) for distance in range(_MAX_CUE_DISTANCE)
        ]
        n_adjacent_repeats = sum(
            self.words == np.roll(self.words, shift) for shift in (-1, 1)
        )
        features = np.stack(
            [
                *(np.roll(word_ids, -offset) for offset in _WORD_OFFSETS),
                *(np.roll(self.shapes, -offset) for offset in _SHAPE_OFFSETS),
                *(labels * _CLASS_SETS + self.classes for labels in lagged_cue_labels),
                self.zones * _CLASS_SETS + self.classes,
                n_adjacent_repeats > 0,
            ]
        )
        features += np.cumsum([0, *lexicon.feature_counts()[:-1]])[:, None]

        in_repeat_run = (n_adjacent_repeats == 2) & (self.classes & _DIGIT == 0)
        has_pii_context = (self.zones == _IN_MAILBOX) | (sum(lagged_cue_labels) > 0)
        is_candidate = (word_ids == 0) | (self.classes != _LOWER) | has_pii_context
        nodes = np.flatnonzero(
            (self.classes & (_LOWER | _UPPER) > 0) & is_candidate & ~in_repeat_run
        )
        mention_keys = self.mentions()
        is_long = self.ends - self.starts >= _MIN_SKIP_CHARS
        nodes = nodes[
            is_long[nodes] | np.isin(mention_keys[nodes], mention_keys[has_pii_context])
        ]
        # Lowercase mentions outside an email local part get a separate hub node, so that "baker"
        # does not suppress the tag on "Dr. Baker".
        is_plain_lowercase = (self.classes == _LOWER) & (self.zones != _IN_MAILBOX)
        _, first_indices, group_ids = np.unique(
            (mention_keys + is_plain_lowercase)[nodes],
            return_index=True,
            return_inverse=True,
        )
        hubs = nodes[first_indices[group_ids]]
        return Graph(
            features,
            hubs[hubs != nodes],
            nodes[hubs != nodes],
            self.is_border | in_repeat_run,
        )


def _hash_phrase(text: str) -> tuple[int, ...]:
    tokens = Tokens([text])
    return tuple(tokens.words[~tokens.is_border].tolist())


def _classify_and_hash_chars(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's class (0 for whitespace) and normalized hash (0 for whitespace and digits)."""
    unique_points = np.flatnonzero(np.bincount(code_points))
    classes = np.zeros(unique_points[-1] + 1, np.uint8)
    char_hashes = np.zeros(unique_points[-1] + 1, np.uint64)
    for code_point in unique_points.tolist():
        character = chr(code_point)
        if character.isdigit():
            classes[code_point] = _DIGIT
        elif not character.isspace():
            is_letter = character == "_" or unicodedata.category(character)[0] in "LM"
            classes[code_point] = (
                _UPPER if character.isupper() else _LOWER if is_letter else _SIGN
            )
            char_hashes[code_point] = (
                ord(unicodedata.normalize("NFKD", character.casefold())[0]) + 1
            )
    char_hashes[unique_points] = mix64(char_hashes[unique_points])
    return classes[code_points], char_hashes[code_points]
