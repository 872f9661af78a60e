"""64-bit hashes of byte ranges and word shingles, for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: An odd base and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that every output bit depends on all of them."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return _powers(base, 1 << max(10, int(length - 1).bit_length()))[:length]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hashes` gets the hash of any range of ``data`` (bytes)."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each range [start, end): equal ranges have equal hashes, wherever they lie."""
    return mixed((prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start] + (end - start).astype(U64))


#: For each byte, whether it belongs to a word: ASCII letters and digits, and all of non-ASCII characters.
WORD_BYTE = np.array([chr(b).isalnum() and b < 128 or b > 127 for b in range(256)])


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``size`` words, case and punctuation aside.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    inside = np.concatenate([[False], WORD_BYTE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, U64)
    words = range_hashes(prefix_hashes(data), start, end)
    owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), start, side="right")
    total = np.zeros(len(words), U64)
    for i in range(size):  # words past the text's end count as nothing
        same = owner[i:] == owner[: len(owner) - i]
        total[: len(words) - i] += np.where(same, words[i:], U64(0)) * U64(pow(BASE, i + 1, 1 << 64))
    last = np.searchsorted(owner, owner, side="right")
    first = np.searchsorted(owner, owner, side="left")
    at = np.arange(len(words))
    keep = (at + size <= last) | (at == first)
    return owner[keep], mixed(total[keep])
