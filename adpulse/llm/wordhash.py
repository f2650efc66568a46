"""Vectorised 64-bit hashes of words and word shingles over whole batches of texts.

A batch of texts is joined into one byte buffer and hashed with numpy, so that no Python code runs per
word. Equal words get equal hashes in every process and session.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)

#: The byte that each byte counts as: itself, or the small letter of A-Z.
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64); equal inputs stay equal, others stay apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """All words of a batch of texts in order.

    `bounds` says where each text's words begin (one bound more than texts), `starts` and `ends` where each
    word lies in `buffer`, in which at least one separator follows every word.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: np.ndarray


def find_words(texts: Sequence[str | None], separators: np.ndarray = SPACE, as_read: np.ndarray = LOWER) -> Words:
    """The words of the texts: runs of bytes that `separators` doesn't mark. A null text has no words.

    `as_read` gives the byte that each byte counts as. A line feed has to be a separator.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buf = as_read[np.frombuffer(b"\n".join([b"", *raw, b""]), dtype=np.uint8)]
    text_starts = np.cumsum([1, *(len(r) + 1 for r in raw)])
    space = separators[buf]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(BYTE_CODES[buf] * powers(BASE, len(buf)), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(BASE_INVERSE, len(buf))[starts])
    return Words(hashes, np.searchsorted(starts, text_starts), starts, ends, buf)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (one bound more than texts).

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
    return; A-Z count as a-z. A null text has no words.
    """
    words = find_words(texts)
    return words.hashes, words.bounds


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(3) + words[k : k + n])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.zeros(min(1, b - a), dtype=np.uint64)
            for w in words[a:b]:
                whole = mix(whole * np.uint64(3) + w)
            sets.append(whole)
    return sets
