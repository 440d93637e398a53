"""64-bit hashes of words, tuples and n-grams that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    """Hash each word with 64-bit XXH3."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_tuples(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays into one hash per index. The order of the arrays matters."""
    hashes = np.full(len(arrays[0]), len(arrays), np.uint64)
    for array in arrays:
        hashes *= _GOLDEN_GAMMA
        hashes += array
    return mix64(hashes)


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    n_windows = max(0, len(values) - width + 1)
    return hash_tuples([values[offset : offset + n_windows] for offset in range(width)])
