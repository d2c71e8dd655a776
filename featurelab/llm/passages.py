"""Removing passages that an earlier document already has.

A window is 13 consecutive words. Windows go to buckets by their smallest three-word hash, and in a
bucket sorting brings equal windows together: all but those of the smallest document are removed,
with every word they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featurelab.llm.segments import LATER, Search, Segments, merged, minimiser_runs, rare_first, without_repeats
from featurelab.llm.storage import documents as read_documents
from featurelab.llm.text import hashed_words, mix, runs_of, text_chunks, word_hashes, words

WINDOW = 13
#: Words that are hashed together to pick a window's bucket.
GRAM = 3


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words with one space after each, and where they now start and end."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    letter = np.arange(len(word))
    out = np.full(len(word) + len(sizes), 32, np.uint8)
    out[letter + word] = data[starts[word] + letter - before[word]]
    starts = before + np.arange(len(sizes))
    return out.tobytes(), starts, starts + sizes


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(texts):
        starts, ends, _ = words(data, offsets)
        yield runs_of(word_hashes(data, starts, ends), GRAM)


def _cut(ids: np.ndarray, keys: np.ndarray, texts: pa.Array, frequent: np.ndarray) -> Iterator[Segments]:
    for begin, _, data, offsets in text_chunks(texts):
        starts, ends, first = words(data, offsets)
        grams = rare_first(runs_of(word_hashes(data, starts, ends), GRAM), frequent)
        start, windows, minimiser, places = minimiser_runs(grams, WINDOW, first)
        if not len(start):
            continue
        text, starts, ends = _spaced(data, starts, ends)
        owner = np.searchsorted(first, start, "right") - 1
        bounds = zip(starts[start].tolist(), ends[start + windows + WINDOW - 2].tolist(), strict=True)
        body = [text[a:b] for a, b in bounds]
        yield Segments(minimiser, ids[begin + owner], keys[begin + owner], start - first[owner], windows, places, body)


def _later_copies(s: Segments) -> np.ndarray:
    """Marks each window of a bucket that a document with a smaller id has."""
    if not s.body:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b" ".join(s.body), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(b) + 1 for b in s.body])))
    offsets[-1] -= 1
    hashes, first = hashed_words(data, offsets)
    owner = np.repeat(np.arange(len(s.windows)), s.windows)
    at = first[owner] + np.arange(len(owner)) - (np.cumsum(s.windows) - s.windows)[owner]
    key, check = runs_of(hashes, WINDOW)[at], runs_of(mix(~hashes), WINDOW)[at]
    doc = s.doc[owner]
    order = np.argsort(key)
    begin = np.concatenate(([True], np.diff(key[order]) != 0))
    if np.any((np.diff(check[order]) != 0) & ~begin[1:]):  # two windows with one hash: tell them apart
        order = np.lexsort((check, key))
        begin = np.concatenate(([True], (np.diff(key[order]) != 0) | (np.diff(check[order]) != 0)))
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(begin))[np.cumsum(begin) - 1]
    later = np.empty(len(doc), np.int64)
    later[order] = np.where(doc[order] > smallest, LATER, 0)
    return later


SEARCH = Search(_grams, _cut, _later_copies, by_document=True)


def _keep(text: bytes, first: np.ndarray, last: np.ndarray, _known: np.ndarray) -> tuple[int, int, str]:
    every = text.split()
    kept, at = [], 0
    for start, end in zip(*merged(first, last, WINDOW), strict=True):
        kept += every[at:start]
        at = end
    kept += every[at:]
    return len(every), len(every) - len(kept), b" ".join(kept).decode()


def _digest(text: bytes, first: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[int, int, str]:
    every, removed, kept = _keep(text, first, last, known)
    return every, removed, hashlib.sha256(kept.encode()).hexdigest()


def remove_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text that stays, words joined by a space.

    A word goes if any window over it also starts in a document with a smaller id; windows are judged
    on the input, not on what is left. A null text has no words. Repeated rows share an id and don't
    remove each other; rows without an id come after all others and keep what only they share.
    """
    return without_repeats(documents, SEARCH, _keep, "n_words bigint, n_removed bigint, kept string")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of a folder go, and a digest of what stays."""
    result = "n_words bigint, n_removed bigint, kept_sha256 string"
    return without_repeats(read_documents(spark, data_dir), SEARCH, _digest, result)
