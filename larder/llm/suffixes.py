"""Suffix arrays by the difference-cover method, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _packed(*columns: np.ndarray) -> np.ndarray:
    """One number per row that orders rows as the columns do, left to right."""
    out = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(out.max(initial=0)) >= 2**62 // size:
            out = np.unique(out, return_inverse=True)[1]
        out = out * size + column
    return out


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``s`` (numbers over 0) in order.

    Suffixes that start at positions 1 and 2 of every three are sorted by their first
    three symbols; where that leaves ties, the triples' names form a text of two thirds
    the length whose own suffix array decides. The others sort by one symbol and the rank
    of the suffix after it, and both lists merge.
    """
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    padded = np.concatenate([s, np.zeros(4, s.dtype)]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # with a dummy triple if n is 1 mod 3
    sample = np.concatenate([ones, twos])
    triples = _packed(padded[sample], padded[sample + 1], padded[sample + 2])
    distinct, names = np.unique(triples, return_inverse=True)
    order = np.argsort(names) if len(distinct) == len(sample) else suffix_array(names + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_packed(padded[rest], rank[rest + 1]))]
    ahead = np.arange(len(rest))
    for positions, symbols in ((sampled[sampled % 3 == 1], 1), (sampled[sampled % 3 == 2], 2)):
        both = np.concatenate([positions, rest])
        keys = _packed(*(padded[both + k] for k in range(symbols)), rank[both + symbols])
        ahead += np.searchsorted(keys[:len(positions)], keys[len(positions):])
    out = np.empty(n, np.int64)
    free = np.ones(n, bool)
    free[ahead] = False
    out[ahead], out[free] = rest, sampled
    return out


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, whether the ``length`` (8 or more) bytes from each start also start elsewhere.

    Suffixes with equal first bytes are neighbours in the suffix array, so each is
    compared with the next one only.
    """
    joined = b"".join(string + b"\0" for string in strings) + bytes(8)
    text = np.frombuffer(joined, np.uint8)[:-8].astype(np.int64) + 1
    eights = np.ndarray(len(text), np.uint64, joined, strides=(1,))  # the eight bytes from each position
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes)
    text[ends - 1] = 0  # no string has it, so nothing matches across an end
    starts = np.concatenate([np.arange(end - size, end - length) for end, size in zip(ends, sizes)])
    usable = np.zeros(len(text), bool)
    usable[starts] = True
    order = suffix_array(text + 1)
    order = order[usable[order]]
    same = np.arange(len(order) - 1)
    for i in (*range(0, length - 8, 8), length - 8):
        same = same[eights[order[same] + i] == eights[order[same + 1] + i]]
    found = np.zeros(len(text), bool)
    found[order[same]] = found[order[same + 1]] = True
    return [found[end - size:max(end - length, end - size)] for end, size in zip(ends, sizes)]
