"""Vectorised 64-bit hashes of the words and word shingles of one text.

A text is handled as UTF-8 bytes: words are runs of bytes outside a separator
set, ASCII letters are lower-cased, and each word's hash is a polynomial over
random per-byte codes, computed for all words at once.
"""

from __future__ import annotations

import numpy as np

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: ASCII bytes that are neither digits nor letters.
NON_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
INVERSE = pow(_BASE, -1, 1 << 64)
_ROLES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def byte_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Random 64-bit code per byte, 0 for separators, upper case coded as lower if asked."""
    codes = np.random.default_rng(20261).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Word positions and hashes of texts; keeps power tables between texts."""

    KEPT = 1 << 20

    def __init__(self, separators: bytes, fold_case: bool = True):
        self.codes = byte_codes(separators, fold_case)
        self.tables = (powers(1 << 12), powers(1 << 12, INVERSE))

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends (byte offsets) and hashes of the words of ``data``."""
        coded = self.codes[np.frombuffer(data, np.uint8)]
        inside = np.zeros(len(coded) + 2, np.int8)
        inside[1:-1] = coded != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return starts, ends, np.empty(0, np.uint64)
        up, down = self.tables
        if len(up) < len(coded):
            up, down = powers(len(coded) * 2), powers(len(coded) * 2, INVERSE)
            if len(up) <= self.KEPT:
                self.tables = up, down
        sums = np.add.reduceat(coded * up[: len(coded)], starts)
        return starts, ends, mixed(sums * down[starts])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total * _ROLES[i % 3] + words[i : len(words) - width + 1 + i])
    return total


def byte_texts(texts) -> list[bytes]:
    """The values of an Arrow string array as UTF-8 bytes, null as empty."""
    return [t or b"" for t in texts.cast("binary").to_pylist()]
