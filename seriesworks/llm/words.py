"""Words, shingles and windows of whole texts as 64-bit hashes, computed on arrays.

A batch of texts becomes one byte array. Words are maximal runs of bytes other
than ASCII white space, so UTF-8 sequences stay whole. The hash of any range
(the bytes of a word, the words of a shingle or window) is a Rabin-Karp
polynomial modulo 2**64, taken from prefix sums in constant time per range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, so its powers repeat only after 2**62 steps
_MASK = (1 << 64) - 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, from the zeroth, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range; equal contents give equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """The words of a batch: byte ranges in ``data``, hashes, and where each text's words start."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]


def split_words(texts: list[str | None], lower: bool) -> Words:
    """Words of every text in order; ``lower`` folds A-Z before hashing. A null text has none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(parts) + b" "
    raw = np.frombuffer(data, np.uint8)
    space = np.ones(len(raw) + 1, bool)
    space[1:] = SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    values = BYTE_VALUES[LOWER[raw]] if lower else BYTE_VALUES[raw]
    offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return Words(data, starts, ends, range_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive items; none if there are fewer items."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)


def in_chunks(texts: list[str | None], limit: int = 1 << 20) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters, a longer text alone.

    Bounds the memory of the arrays built per slice whatever the batch size.
    """
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))
