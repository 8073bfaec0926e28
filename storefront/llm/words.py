"""Vectorised hashing of the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storefront.llm.tokens import text_bytes

SPACES = (32, 9, 10, 11, 12, 13)

_ODD = np.random.default_rng(20).integers(1, 2**63, 8, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(separators=SPACES) -> np.ndarray:
    """A random 64-bit value per byte: 0 for separators, equal for both cases of A-Z."""
    values = np.random.default_rng(19).integers(1, 2**63, 256, np.uint64)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def hash_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of a large_string array without NULLs, and where each text's words start and the last end."""
    raw, bounds = text_bytes(texts)
    codes = values[raw]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = bounds[1:-1]
    begins[ends[ends < len(raw)]] = inside[ends[ends < len(raw)]]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(place.max()), _ODD[0], np.uint64)))
    codes = codes[starts[0] :]
    codes *= powers[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words of one text; of the whole text when it has fewer; none without words."""
    size = min(n, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = mix(total * _ODD[1 + i % 7] + words[i : i + count])
    return total
