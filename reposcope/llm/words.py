"""Hashes of words and word shingles for whole batches of texts.

Words are runs of bytes other than ASCII white space, so splitting works on
the UTF-8 buffer that Arrow already holds and no Python string is made per
word.  Hashes are stable between processes and machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)


def powers(count: int) -> np.ndarray:
    """``ODD`` to the powers 1 to ``count``, modulo 2**64."""
    return np.multiply.accumulate(np.full(max(count, 1), ODD, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * MIX_1
    values = values ^ (values >> np.uint64(29))
    values = values * MIX_2
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of a text given as UTF-8 bytes."""
    inside = ~SPACES[data]
    if not inside.any():
        return np.empty(0, dtype=np.uint64)
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    letters = data[inside]
    letters = LOWER[letters] if lower else letters.astype(np.uint64)
    weighted = (letters + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per window of ``size`` words; a shorter text is one window of all its words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    weights = powers(size)
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for step in range(size):
        total += words[step:step + count] * weights[step]
    return mix(total)


def utf8(texts: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of every text, without copying; null counts as empty."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.empty(0, dtype=np.uint8)
    present = texts.is_valid().to_numpy(zero_copy_only=False)
    return [data[a:b] if ok else data[:0] for a, b, ok in zip(offsets[:-1], offsets[1:], present)]
