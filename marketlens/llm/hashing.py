"""Vectorised 64-bit hashing of words and word shingles with NumPy.

Texts are handled as UTF-8 bytes: A-Z is lower-cased and words are runs of
anything but ASCII white space. All arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
NONE = np.empty(0, U)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole word."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_LETTER = mix(np.arange(1, 257, dtype=U) * U(_STEP))
_LETTER[65:91] = _LETTER[97:123]
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = 0
_PLACE = mix(np.arange(1001, 1101, dtype=U) * U(_STEP)) | U(1)
_powers = {"n": 0, "up": NONE, "down": NONE}


def _scale(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for texts of up to ``n`` bytes."""
    if _powers["n"] < n:
        size = max(1 << 16, 2 * n)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, U)
            factors[0] = 1
            _powers[key] = np.cumprod(factors, dtype=U)
        _powers["n"] = size
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word, in order."""
    if not text:
        return NONE
    raw = np.frombuffer(text, np.uint8)
    edges = np.diff(_IN_WORD[raw], prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return NONE
    up, down = _scale(len(raw))
    sums = np.zeros(len(raw) + 1, U)
    np.cumsum(_LETTER[raw] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words. A text with fewer
    words has its whole sequence as one shingle; one without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, U)
    for i in range(size):
        total += hashes[i:i + count] * _PLACE[i]
    return np.unique(mix(total))
