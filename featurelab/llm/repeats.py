"""Removing long byte strings that occur more than once.

Strings of 400 bytes go to buckets by the smallest hash of the short strings inside them. The
segments of a bucket are sorted as suffixes. For each suffix, the nearest ones before and after it in
that order which stand earlier in the documents give its longest previous factor: the length of the
longest match with anything earlier. Where it reaches 400 bytes, the string is a later copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featurelab.llm.segments import FIRST, LATER, Search, Segments, merged, minimiser_runs, picked, rare_first, without_repeats
from featurelab.llm.storage import documents as read_documents
from featurelab.llm.text import mix, text_chunks

LENGTH = 400
#: Bytes that are hashed together to pick a string's bucket.
GRAM = 32


def _eights(data: np.ndarray) -> np.ndarray:
    """Every eight consecutive bytes as one number that orders like them."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    out = mix(_eights(data))
    for step in (8, 16):
        out = mix(out[:-step] * np.uint64(3) + out[step:])
    return out


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, _ in text_chunks(texts):
        if len(data) >= LENGTH:
            yield _gram_hashes(data)


def _cut(ids: np.ndarray, keys: np.ndarray, texts: pa.Array, frequent: np.ndarray) -> Iterator[Segments]:
    for begin, _, data, offsets in text_chunks(texts):
        if len(data) < LENGTH:
            continue
        start, windows, minimiser, places = minimiser_runs(rare_first(_gram_hashes(data), frequent), LENGTH, offsets)
        if not len(start):
            continue
        text = data.tobytes()
        owner = np.searchsorted(offsets, start, "right") - 1
        body = [text[a:b] for a, b in zip(start.tolist(), (start + windows + LENGTH - 1).tolist(), strict=True)]
        yield Segments(minimiser, ids[begin + owner], keys[begin + owner], start - offsets[owner], windows, places, body)


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal strings have equal ranks.

    Ranks by eight bytes are combined to twice as many until the length is reached. Only suffixes
    that are still tied are ranked again. The suffixes near the end count as followed by zeros.
    """
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    key = _eights(padded)[: len(data) + length]
    order = np.argsort(key)
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    rank = np.empty(len(key), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 8
    while known < length:
        step = min(known, length - known)
        tied = order[~(new & np.append(new[1:], True))]
        tied = tied[tied < len(key) - step]
        if not len(tied):
            break
        pair = rank[tied] * np.int64(len(key)) + rank[tied + step]
        by = np.argsort(pair)
        order, pair = tied[by], pair[by]
        new = np.concatenate(([True], np.diff(pair) != 0))
        group = rank[order]
        old = np.concatenate(([True], np.diff(group) != 0))
        within = np.flatnonzero(new)[np.cumsum(new) - 1] - np.flatnonzero(old)[np.cumsum(old) - 1]
        rank[order] = group + within
        known += step
    return rank[: len(data)]


def _shared(data: np.ndarray, begin: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes, at most ``LENGTH``, each suffix shares with the one before it in suffix order."""
    eights = _eights(np.concatenate((data, np.zeros(15, np.uint8))))
    shared = np.full(len(begin), LENGTH)
    shared[:1] = 0
    left, at = np.flatnonzero(np.diff(rank)) + 1, 0
    while len(left):
        differ = eights[begin[left - 1] + at] ^ eights[begin[left] + at]
        ends = differ != 0
        shared[left[ends]] = at + sum((differ[ends] >> np.uint64(64 - 8 * n) == 0).astype(np.int64) for n in range(1, 8))
        left, at = left[~ends], at + 8
    return shared


def _match_before(begin: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Length of each suffix's match with the nearest one before it in the order that begins earlier.

    Pointers start at the neighbour. One that leads to a later beginning takes over that suffix's own
    pointer, as all between begin later still; so distances grow by doubling.
    """
    pointer, length = np.arange(-1, len(begin) - 1), shared.copy()
    left = np.flatnonzero((pointer >= 0) & (begin[pointer] > begin))
    while len(left):
        near = pointer[left]
        length[left] = np.minimum(length[left], length[near])
        pointer[left] = pointer[near]
        near = pointer[left]
        left = left[(near >= 0) & (begin[near] > begin[left])]
    length[pointer < 0] = 0
    return length


def previous_factors(data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor, at most ``LENGTH``, of the suffixes at ``begin``, and whether each has a copy.

    Only these suffixes count as earlier text. Each must have ``LENGTH`` bytes.
    """
    rank = suffix_ranks(data, LENGTH)[begin]
    order = np.argsort(rank, kind="stable")
    shared = _shared(data, begin[order], rank[order])
    backwards = np.concatenate((shared[:1], shared[:0:-1]))
    factor, copied = np.empty(len(begin), np.int64), np.empty(len(begin), bool)
    factor[order] = np.maximum(_match_before(begin[order], shared), _match_before(begin[order][::-1], backwards)[::-1])
    copied[order] = np.maximum(shared, np.append(shared[1:], 0)) == LENGTH
    return factor, copied


def _copies(s: Segments) -> np.ndarray:
    """For each string of a bucket, whether it has an earlier copy or only later ones."""
    known = np.zeros(int(s.windows.sum()), np.int64)
    _, group, members = np.unique(s.minimiser, return_inverse=True, return_counts=True)
    order = np.lexsort((s.start, s.text_key, s.doc))
    order = order[(members[group] > 1)[order] | (s.places > 1)[order]]
    if len(order):
        met = picked(s, order)
        sizes = np.array([len(b) for b in met.body])
        within = np.arange(met.windows.sum()) - np.repeat(np.cumsum(met.windows) - met.windows, met.windows)
        begin = np.repeat(np.cumsum(sizes) - sizes, met.windows) + within
        factor, copied = previous_factors(np.frombuffer(b"".join(met.body), np.uint8), begin)
        place = np.repeat((np.cumsum(s.windows) - s.windows)[order], met.windows) + within
        known[place] = np.where(factor >= LENGTH, LATER, np.where(copied, FIRST, 0))
    return known


SEARCH = Search(_grams, _cut, _copies, by_document=False)


def _keep(keep_first: bool, text: bytes, first: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[int, int, int, bytes]:
    gone = (known == LATER) | (not keep_first)
    kept, at = [], 0
    starts, ends = merged(first[gone], last[gone], LENGTH)
    for start, end in zip(starts, ends, strict=True):
        kept.append(text[at:start])
        at = end
    left = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(left), len(starts), left


def _digest(text: bytes, first: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[int, int, int, str, int, int]:
    *counts, left = _keep(False, text, first, last, known)
    _, n_later, n_later_spans, _ = _keep(True, text, first, last, known)
    return *counts, hashlib.sha256(left).hexdigest(), n_later, n_later_spans


def remove_repeats(documents: DataFrame, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of the text that stay.

    A byte goes if a 400-byte string over it has an earlier copy, in a document with a smaller id or
    further up in the same one; with ``keep_first=False``, if it has any other copy. Strings are
    judged on the input. What stays may end inside a character, so it is binary. A null text counts
    as empty. Repeated rows are copies of each other, but none is earlier: the first copy stays in each.
    Rows without an id come after all others.
    """
    result = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return without_repeats(documents, SEARCH, partial(_keep, keep_first), result)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of a folder goes if no copy of a repeated string stays.

    ``n_later`` and ``n_later_spans`` are the bytes and runs that go if the first copy stays.
    """
    result = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, n_later bigint, n_later_spans bigint"
    return without_repeats(read_documents(spark, data_dir), SEARCH, _digest, result)
