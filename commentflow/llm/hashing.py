"""Array hashing of words and shingles: one pass of numpy over a text's bytes, no loop over words."""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_UNBASE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13]).astype(np.int8)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit unsigned integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in (_BASE, _UNBASE))
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums over bytes: any slice's hash follows from two of them (``slice_hashes``)."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data))[0], out=out[1:])
    return out


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte slices between ``starts`` and ``ends``."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64) * GOLDEN)


def word_hashes(text: str | bytes | None, lower: bool = True) -> np.ndarray:
    """A hash for each run of characters between ASCII white space, A-Z lower-cased on demand."""
    data = np.frombuffer(text if isinstance(text, bytes) else (text or "").encode(), np.uint8)
    if lower:
        data = _LOWER[data]
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=1, append=1))
    return slice_hashes(prefix_sums(data), edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = mix(out + words[i : i + len(out)] + GOLDEN)
    return out


def shingle_set(text: str | bytes | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``n``-word runs; a shorter text is one run of all its words."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(n, max(1, len(words)))))
