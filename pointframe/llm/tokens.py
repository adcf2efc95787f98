"""Hashing the words of many texts at once.

Words are the runs between ASCII white space, with A-Z taken as a-z.  A word's hash is a
polynomial of its bytes modulo 2**64, read off running sums over a whole block of text, so the
cost per byte is a few array operations.  Texts are worked through in blocks of half a megabyte,
cut between words; memory therefore does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
SLICE = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(2024).integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and where each begins; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return data, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in portions of at most ``most`` bytes of text, or of one longer row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin, done = 0, 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin, done = end, ends[end - 1]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the number of words before each text."""
    data, at = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    hashes, starts, begin = [], [], 0
    while begin < len(data):
        end = min(begin + BLOCK, len(data))
        while end < len(data):  # move the cut back to a gap between words, or on to the next
            gaps = np.flatnonzero(_SPACE[data[begin + 1:end]] | first[begin + 1:end])
            if len(gaps):
                end = begin + 1 + int(gaps[-1])
                break
            end = min(end + BLOCK, len(data))
        part = data[begin:end]
        space, fresh = _SPACE[part], first[begin:end + 1].copy()
        fresh[0] = fresh[-1] = True
        fresh[1:] |= space
        opens = np.flatnonzero(~space & fresh[:-1])
        fresh[:-1] |= space
        closes = np.flatnonzero(~space & fresh[1:]) + 1
        size = max(BLOCK, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _powers(int(_BASE), size)[:len(part)], out=sums[1:])
        hashes.append(mix((sums[closes] - sums[opens]) * _powers(int(_INVERSE), size)[opens]))
        starts.append(opens + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; shorter texts give their whole sequence, empty ones nothing."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:len(words) - size + 1 + i]
    return mix(runs)
