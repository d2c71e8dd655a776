"""Repeated stretches of text found bucket by bucket.

A text is cut where the smallest hash of a sliding window changes. All windows that share a
smallest place, their minimiser, are consecutive, so they travel together as one segment to the
bucket of that minimiser. Equal windows have equal minimisers wherever they stand and thus always
meet. Segments of a task for one bucket form one compressed row.

A passage that very many texts share would fill the buckets of its minimisers. Two steps prevent it.
Hashes that are frequent over all texts become the last choice for a minimiser, so a window that only
touches the passage goes elsewhere by its own words. And of equal segments, a task sends the first one
on and settles the others itself.

:func:`without_repeats` runs the exchange as a :class:`Search` describes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.llm.storage import partitions, saved
from featurelab.llm.text import sliding_min

#: Bytes of segments that a task gathers before it sends them to their buckets.
GATHERED_BYTES = 1 << 23
#: Buckets per shuffle partition: one is held in memory at a time.
BUCKETS_PER_PARTITION = 4
#: Cells in which item hashes are counted to find frequent ones.
CELLS = 1 << 18
#: A cell is frequent if it holds this many times the average.
FREQUENT = 8
#: Items of one cell that a task must have met to report it.
REPORTED = 5
NO_ID = np.iinfo(np.int64).max
#: What is known of a window: equal ones only come later, or one comes earlier.
FIRST, LATER = 1, 2


class Segments(NamedTuple):
    """Windows that share a minimiser, one entry per run of them.

    ``doc`` is the document's id, ``text_key`` tells rows with one id apart, ``start`` is the first
    window's place in the text, ``windows`` their number, ``places`` how often the minimiser stands in
    the run, and ``body`` the text they span.
    """

    minimiser: np.ndarray
    doc: np.ndarray
    text_key: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    places: np.ndarray
    body: list[bytes]


class Search(NamedTuple):
    """What to look for.

    ``hashes(texts)`` yields the item hashes of a text column in pieces. ``cut(ids, keys, texts, frequent)``
    makes segments. ``compare(segments)`` gives 0, ``FIRST`` or ``LATER`` for each window of segments that
    met. With ``by_document``, windows of one document are neither earlier nor later than each other.
    """

    hashes: Callable[[pa.Array], Iterator[np.ndarray]]
    cut: Callable[[np.ndarray, np.ndarray, pa.Array, np.ndarray], Iterator[Segments]]
    compare: Callable[[Segments], np.ndarray]
    by_document: bool


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def rare_first(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes in an order of choice in which all frequent ones come after the others."""
    return hashes >> np.uint64(1) | frequent[_cells(hashes)].astype(np.uint64) << np.uint64(63)


def picked(s: Segments, which: np.ndarray) -> Segments:
    """Some of the segments, by number."""
    return Segments(*(c[which] for c in s[:6]), [s.body[i] for i in which.tolist()])


def minimiser_runs(hashes: np.ndarray, span: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, minimiser and number of its places for each run of windows.

    ``hashes`` has one entry per item of the texts but the last few, and a window is ``span``
    consecutive items of one text; ``first`` has the index of each text's first item and the total.
    A text that repeats itself has one minimiser at many places, which still make one run.
    """
    width = span - (int(first[-1]) - len(hashes))
    if len(hashes) < width or first[-1] < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    place = (sliding_min(ranked, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(text[: len(place)] == text[span - 1 :])
    place, value = place[whole], hashes[place[whole]]
    new_text = np.diff(whole) != 1
    begin = np.flatnonzero(np.concatenate(([True], new_text | (value[1:] != value[:-1])))[: len(whole)])
    moved = np.cumsum(np.concatenate(([0], np.diff(place) != 0))[: len(whole)])
    last = np.append(begin[1:], len(whole))[: len(begin)] - 1
    return whole[begin], last - begin + 1, value[begin], moved[last] - moved[begin] + 1


def _packed(s: Segments) -> bytes:
    sizes = np.array([len(b) for b in s.body], np.int64)
    head = np.stack([s.minimiser.view(np.int64), *s[1:6], sizes]).tobytes()
    return zstandard.compress(len(sizes).to_bytes(8, "little") + head + b"".join(s.body), 3)


def _unpacked(blobs: list[bytes]) -> Segments:
    heads, bodies, known = [], [], {}
    for blob in blobs:
        data = zstandard.decompress(blob)
        n = int.from_bytes(data[:8], "little")
        heads.append(np.frombuffer(data, np.int64, 7 * n, 8).reshape(7, n))
        at = 8 + 56 * n
        for size in heads[-1][6].tolist():
            body = data[at : at + size]
            bodies.append(known.setdefault(body, body))
            at += size
    return Segments(*np.concatenate(heads, axis=1)[:6], bodies)


def _settled(s: Segments, by_document: bool) -> tuple[Segments, np.ndarray]:
    """Segments that must still be compared, and ranges known from segments with equal texts.

    A range has the text's key, the first and the last window and ``FIRST`` or ``LATER``.
    """
    every = np.arange(len(s.body))
    first: dict[bytes, int] = {}
    model = np.empty(len(every), np.int64)
    for i in np.lexsort((s.start, s.text_key, s.doc)).tolist():
        model[i] = first.setdefault(s.body[i], i)
    same_place = (s.text_key == s.text_key[model]) & (s.start == s.start[model])
    later = s.doc != s.doc[model] if by_document else ~same_place
    known = np.where(later, LATER, 0)
    if not by_document:
        known[~later & (np.bincount(model, minlength=len(every))[model] > 1)] = FIRST
    found = np.flatnonzero(known)
    ranges = np.stack([s.text_key[found], s.start[found], (s.start + s.windows - 1)[found], known[found]])
    return picked(s, np.flatnonzero(~later & (~same_place | (model == every)))), ranges


def _compared(s: Segments, compare: Callable[[Segments], np.ndarray]) -> np.ndarray:
    """Ranges of windows for which comparing the segments finds equal ones."""
    known = compare(s)
    found = np.flatnonzero(known)
    begin = np.cumsum(s.windows) - s.windows
    owner = np.searchsorted(begin, found, "right") - 1
    new = (np.diff(found) != 1) | (np.diff(owner) != 0) | (np.diff(known[found]) != 0)
    edge = np.flatnonzero(np.concatenate(([True], new))[: len(found)])
    last = np.append(edge[1:], len(found))[: len(edge)] - 1
    moved = (s.start - begin)[owner[edge]]
    return np.stack([s.text_key[owner[edge]], found[edge] + moved, found[last] + moved, known[found[edge]]]).astype(np.int64)


def _count(hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for some in hashes(batch.column(0)):
                counts += np.bincount(_cells(some), minlength=CELLS)
        cells = np.flatnonzero(counts >= np.maximum(2 * counts.mean(), REPORTED))
        columns = [np.append(cells, -1), np.append(counts[cells], counts.sum())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "n"])

    return run


def frequent_cells(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """For each cell of item hashes, whether it is frequent over all texts.

    Tasks report the cells that hold twice their average and at least ``REPORTED`` items, so few rows
    are exchanged, also between many small tasks, and at most one for each cell is collected. The answer spreads the work; it has no influence on what is found.
    """
    counts = dict(texts.mapInArrow(_count(hashes), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect())
    limit = FREQUENT * counts.pop(-1, 0) / CELLS
    frequent = np.zeros(CELLS, bool)
    frequent[[cell for cell, n in counts.items() if n > limit]] = True
    return frequent


def _send(search: Search, frequent: np.ndarray, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(gathered: list[Segments]) -> pa.RecordBatch:
        s = Segments(*(np.concatenate([g[i] for g in gathered]) for i in range(6)), [b for g in gathered for b in g.body])
        s, ranges = _settled(s, search.by_document)
        bucket = (s.minimiser % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        numbers, begin = np.unique(bucket[order], return_index=True)
        blobs = [_packed(picked(s, part)) for part in np.split(order, begin[1:])]
        anywhere = int(s.text_key[0]) % buckets
        columns = [[*numbers.tolist(), anywhere], [*blobs, None], [None] * len(blobs) + [zstandard.compress(ranges.tobytes(), 3)]]
        kinds = [pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "segments", "settled"])

    def run(batches):
        gathered, size = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(int(NO_ID)).to_numpy()
            keys = batch.column(1).to_numpy()
            for segments in search.cut(ids, keys, batch.column(2), frequent):
                gathered.append(segments)
                size += sum(map(len, segments.body)) + 100 * len(segments.body)
                if size > GATHERED_BYTES:
                    yield rows(gathered)
                    gathered, size = [], 0
        if size:
            yield rows(gathered)

    return run


def _receive(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(ranges: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in ranges], ["text_key", "first", "last", "known"])

    def found(blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
        rest, ranges = _settled(_unpacked(blobs), search.by_document)
        yield batch_of(ranges)
        yield batch_of(_compared(rest, search.compare))

    def run(batches):
        current, blobs = None, []
        for batch in batches:
            for bucket, blob, settled in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if settled is not None:
                    yield batch_of(np.frombuffer(zstandard.decompress(settled), np.int64).reshape(4, -1))
                    continue
                if bucket != current and blobs:
                    yield from found(blobs)
                    blobs = []
                current = bucket
                blobs.append(blob)
        if blobs:
            yield from found(blobs)

    return run


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = batch.column(2).fill_null("").cast(pa.binary())
        packed = pa.array([packer.compress(t.as_py()) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["doc_id", "text_key", "packed"])


def _finish(finish: Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], tuple], names: list[str], kinds: list[pa.DataType]) -> Callable:
    def run(batches):
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, *ranges in zip(*(batch.column(i) for i in (1, 2, 3, 4)), strict=True):
                first, last, known = (np.array(r.as_py() or [], np.int64) for r in ranges)
                order = np.argsort(first, kind="stable")
                rows.append(finish(unpacker.decompress(packed.as_py()), first[order], last[order], known[order]))
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return run


def merged(first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what windows of some width cover, given ranges of them ordered by start."""
    if not len(first):
        return first, last
    end = np.maximum.accumulate(last + width)
    new = np.concatenate(([True], first[1:] > end[:-1]))
    return first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def without_repeats(documents: DataFrame, search: Search, finish: Callable, result: str) -> DataFrame:
    """``doc_id`` and the columns of ``result`` that ``finish(text, first, last, known)`` gives for each row.

    ``first`` and ``last`` are the ranges of windows with equal ones elsewhere, ordered by start;
    ``known`` is ``FIRST`` or ``LATER`` for each.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", "text").alias("text_key"), "text")
    parts = partitions(documents)
    frequent = frequent_cells(rows.select("text"), search.hashes)
    sent = rows.mapInArrow(_send(search, frequent, parts * BUCKETS_PER_PARTITION), "bucket bigint, segments binary, settled binary")
    met = sent.repartition(parts, "bucket").sortWithinPartitions("bucket")
    ranges = saved(met.mapInArrow(_receive(search), "text_key bigint, first bigint, last bigint, known bigint"), "ranges")
    # repeated rows share a key and report the same ranges, hence a set
    ranges = ranges.groupBy("text_key").agg(F.collect_set(F.struct("first", "last", "known")).alias("ranges"))
    texts = rows.mapInArrow(_compress, "doc_id bigint, text_key bigint, packed binary")
    both = texts.join(ranges, "text_key", "left").select("doc_id", "packed", "ranges.first", "ranges.last", "ranges.known")
    schema = StructType.fromDDL(result)
    kinds = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.dataType.simpleString()] for f in schema]
    return both.mapInArrow(_finish(finish, ["doc_id", *schema.names], kinds), f"doc_id bigint, {result}")
