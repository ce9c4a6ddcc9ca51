"""Words, word shingles and their 64-bit hashes, shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters. Hashes are
the same on every executor and in every run, so they can be shuffled and joined on.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same rule as ``bytes.split``, as a pattern for Spark and ``re``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; null is an empty text."""
    return (text or "").encode("utf-8", "surrogatepass")


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so any part of the result can pick a bucket."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word windows; position k of a window is weighed differently."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = scramble(out * _STEP + words[k:k + count])
    return out


def shingle_set(data: bytes, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the n-word shingles, ASCII letters in lower case.

    A text of fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = word_hashes(data.lower())
    if len(words) == 0:
        return words
    return np.unique(ngram_hashes(words, min(n, len(words))))
