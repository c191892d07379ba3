"""Words and word shingles of whole text columns as 64-bit hashes, in numpy.

Texts arrive as Arrow columns and are hashed byte by byte with array
operations, so no Python loop touches single words. A word is a run of bytes
other than space and the controls 9 to 13; the letters A-Z count as a-z.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which fit a CPU's cache.
GROUP_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] = _LOWER[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _group(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in `data`, how many begin before each text start, and their last two letters."""
    size = len(data)
    table = 1 << max(size, GROUP_BYTES).bit_length()
    space = _IS_SPACE[data]
    first = np.ones(size, dtype=bool)
    first[1:] = space[:-1]
    first[starts[starts < size]] = True
    first &= ~space
    begin = np.flatnonzero(first)
    last = np.ones(size + 1, dtype=bool)
    last[:size] = space
    last[starts] = True
    stops = np.flatnonzero(last)
    end = stops[np.searchsorted(stops, begin, side="right")]
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _powers(table, _BASE)[:size], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * _powers(table, _BASE_INVERSE)[begin])
    endings = _LOWER[data[end - 1]] * np.uint64(257) + _LOWER[data[np.maximum(end - 2, begin)]]
    return hashes, np.searchsorted(begin, starts), endings


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word bounds) for consecutive groups of texts.

    Text i of a group has the words `hashes[bounds[i]:bounds[i + 1]]`; null
    texts have none. A text is never split over groups.
    """
    for row, hashes, bounds, _ in words_with_endings(texts):
        yield row, hashes, bounds


def words_with_endings(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As `hashed_words`, with a number for the last two bytes of each word."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = data[offsets[row] : offsets[stop]]
        if len(part):
            yield row, *_group(part, offsets[row : stop + 1] - offsets[row])
        else:
            yield row, np.zeros(0, np.uint64), np.zeros(stop - row + 1, np.int64), np.zeros(0, np.uint64)
        row = stop


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and their bounds per text.

    A text with fewer words, but at least one, has one shingle of all of them.
    """
    counts = np.diff(bounds)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(lengths)])
    texts = np.repeat(np.arange(len(counts)), lengths)
    at = np.arange(out_bounds[-1]) - out_bounds[texts] + bounds[texts]
    end = bounds[texts + 1]
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for step in range(size):
        word = np.where(at + step < end, padded[at + step], np.uint64(0))
        total = mix(total * np.uint64(_BASE) + word)
    return total, out_bounds
