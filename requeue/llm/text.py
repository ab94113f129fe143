"""Vectorised word and shingle hashing shared by the text operators.

Words are runs of anything but the six ASCII white-space bytes. They are hashed
to 64 bits straight from the UTF-8 bytes of a whole text, so no Python object is
made per word.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACES = (9, 10, 11, 12, 13, 32)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers, the same on every machine."""
    base = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)
    return mix(base * _GOLDEN) | np.uint64(1)


_BYTE = seeds(256, 1)
_BYTE[list(_SPACES)] = 0
_IS_WORD = _BYTE != 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        for k, base in enumerate((_STEP, inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in order. ``fold_case`` lower-cases A-Z only."""
    if not text:
        return np.empty(0, np.uint64)
    raw = text.encode("utf-8", "surrogatepass")
    return hashed_words(np.frombuffer(raw.lower() if fold_case else raw, np.uint8))[0]


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in an array of bytes."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    power, inverse = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * power[: len(data)], starts)
    return mix(sums * inverse[starts] + (ends - starts).astype(np.uint64) * _GOLDEN), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order, repeats included. Fewer
    words make one shingle of the whole sequence; no words make none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    out = words[: n - width + 1].copy()
    for k in range(1, width):
        out = out * _STEP + words[k : n - width + 1 + k]
    return mix(out + np.uint64(width))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
