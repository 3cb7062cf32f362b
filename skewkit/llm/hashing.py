"""Hashes of every word of a text at once, with NumPy."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

BASE = 0x5851F42D4C957F2D
STIR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE modulo 2**64, and of its inverse."""
    steps = np.repeat(np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64), n, axis=1)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def stir(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between ``hashes`` over all their bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * STIR
    return hashes ^ hashes >> np.uint64(29)


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``codes[start:end]``, which depends on nothing else."""
    up, down = powers(1 << (len(codes) + 1).bit_length())
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return stir((sums[ends] - sums[starts]) * down[starts])


def code_points(text: str | None) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of anything but ASCII white space."""
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(text: str | None) -> np.ndarray:
    """A hash of each word of ``text``, A-Z taken as a-z."""
    codes = code_points(text).astype(np.uint64)
    codes[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    return hash_runs(codes, *word_spans(codes))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point 0 for white space, 1 for a letter or digit and 2 for a symbol."""
    return np.fromiter((0 if c.isspace() else 1 if c.isalnum() or c == "_" else 2 for c in map(chr, range(sys.maxunicode + 1))), dtype=np.int8)


def hash_tokens(text: str | None, most: int | None = None) -> np.ndarray:
    """A hash of each run of letters and digits and of each run of symbols, in lower case; of its first ``most`` characters if given."""
    codes = code_points((text or "").lower())
    kinds = np.zeros(len(codes) + 2, dtype=np.int8)
    kinds[1:-1] = character_kinds()[codes]
    edges = np.flatnonzero(np.diff(kinds))
    within = kinds[edges + 1] > 0
    starts, ends = edges[within], np.append(edges[1:], len(codes))[within] if len(edges) else edges
    if most:
        ends = np.minimum(ends, starts + most)
    return hash_runs(codes.astype(np.uint64), starts, ends)


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row; of the whole sequence if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : len(words) - size + 1 + i]
    return stir(total + np.uint64(size))
