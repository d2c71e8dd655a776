"""Vectorised views of Arrow text columns: words, word hashes, shingles and sliding minima.

A text column is read as one byte array with offsets, so numpy sees all texts of a batch at once.
Words are runs of bytes other than the space and the controls tab to carriage return. Hashes are
64-bit and depend on the content alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass handles; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

#: Bytes that words are made of: all but white space, or only letters, digits and other than ASCII characters.
NO_SPACE = np.ones(256, bool)
NO_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes together, or a single longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bytes and offsets of a text column in pieces of whole texts, with the range of each."""
    if not len(column):
        return
    data, offsets = utf8(column)
    for first, last in chunks(offsets, limit):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NO_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word."""
    n = len(data)
    inside = letters[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[offsets < n]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    value = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_CODES[data], powers(_BASE, len(data)), out=value[:-1])
    sums = np.add.reduceat(value, np.column_stack((starts, ends)).ravel())[::2]
    return mix(sums * powers(_INVERSE, len(data))[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the index of each text's first.

    Many texts are hashed piece by piece, so the working memory does not follow their total length.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in chunks(offsets):
        part = data[offsets[first] : offsets[last]]
        starts, ends, begin = words(part, offsets[first : last + 1] - offsets[first])
        hashes.append(word_hashes(part, starts, ends))
        counts.append(np.diff(begin))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive items; one entry for each start."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_BASE)
        out += hashes[j : j + n]
    return mix(out)


def shingles(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``k``-word shingles, text after text, and where each text's begin.

    A text of fewer than ``k`` words has one shingle, all its words; a text without words has none.
    """
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    all_runs = runs_of(hashes, k)
    room = np.maximum(counts - k + 1, 0)
    size = np.where(counts > 0, np.maximum(room, 1), 0)
    begin = np.concatenate(([0], np.cumsum(size)))
    long = np.repeat(first[:-1] - begin[:-1], size) + np.arange(begin[-1])
    out = all_runs[np.minimum(long, max(len(all_runs) - 1, 0))] if len(all_runs) else np.zeros(begin[-1], np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        out[begin[i]] = runs_of(hashes[first[i] : first[i + 1]], int(counts[i]))[0]
    return out, begin


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    if span < width:
        out = np.minimum(out[: span - width], out[width - span :])
    return out
