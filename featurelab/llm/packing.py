"""Packing tokenised documents into sequences of bounded length.

Documents become token ids followed by an end token; only those longer than a sequence are cut.
Pieces are dealt into shards of bounded size, which are packed independently: each piece first goes
to the fullest sequence that has room. A local search then works on what is not full: it moves a
piece, or exchanges one or two pieces for a smaller one, from the emptiest sequence to fuller ones.
Every step raises the sum of squared fills, until sequences empty or nothing can be gained.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import saved

CAPACITY = 4096
END_ID = 1
#: Pieces packed together; a shard leaves at most its last sequences underfull.
SHARD_PIECES = 20_000
#: Words whose ids a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_200_000
CLOSING_MARKS = b".,!?:;|"
#: How the tokenizer's vocabulary marks a token that ends a word.
WORD_END = "</w>"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that lowers case, drops white space and never joins
    letters with punctuation marks, so that each word and its closing marks stand alone.

    Words repeat, so their ids are remembered; new words of a text are encoded together.
    """

    def __init__(self, path: str, remembered_words: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered_words = remembered_words
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words of letters alone are encoded as one text and parted at their ends."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            return np.split(ids, ends[:-1])
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        whole, parted = set(), []
        for word in words:
            stem = word.rstrip(CLOSING_MARKS)
            if stem != word and stem[-1:].isalpha():
                parted.append((word, stem, word[len(stem) :]))
                whole.update(w for w in parted[-1][1:] if w not in self.known)
            else:
                whole.add(word)
        texts = [w.decode() for w in whole]
        letters = [t for t in texts if t.isalpha()]
        if letters:
            self.known.update((t.encode(), ids.tobytes()) for t, ids in zip(letters, self._encode_words(letters), strict=True))
        for t in texts:
            if not t.isalpha():
                ids = self.tokenizer.encode(t, add_special_tokens=False).ids
                self.known[t.encode()] = np.array(ids, "<u4").tobytes()
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in parted)

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a UTF-8 text."""
        # Special tokens are written like <|this|> and count only in their own case.
        words = (text if b"<|" in text else text.lower()).split()
        if new := set(words).difference(self.known):
            if len(self.known) > self.remembered_words:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _tokenizer(path: str, remembered_words: int) -> WordTokenizer:
    return WordTokenizer(path, remembered_words)


def _tokenize(path: str, capacity: int, end_id: int, remembered_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches):
        tokenizer = _tokenizer(path, remembered_words)
        for batch in batches:
            rows = []
            texts = batch.column(1).fill_null("").cast(pa.binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = tokenizer.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each item: largest items first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r
    opened = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item] = chosen
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << room - size
    return bins


def _exchange(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, donor: int, capacity: int) -> bool:
    """Make the one step that takes most from the donor, if any raises the sum of squared fills."""
    own = np.flatnonzero(bins == donor)
    fuller = np.flatnonzero((fill >= fill[donor]) & (fill < capacity))
    fuller = fuller[fuller != donor]
    room = capacity - fill
    for item in own[np.argsort(-sizes[own])]:
        fits = fuller[room[fuller] >= sizes[item]]
        if len(fits):
            to = fits[np.argmin(room[fits])]
            fill[donor] -= sizes[item]
            fill[to] += sizes[item]
            bins[item] = to
            return True
    others = np.flatnonzero(np.isin(bins, fuller))
    for count in (1, 2):
        for given in combinations(own, count):
            gain = sizes[list(given)].sum() - sizes[others]
            gain[(gain <= 0) | (gain > room[bins[others]])] = 0
            if gain.any():
                taken = others[np.argmax(gain)]
                to, moved = bins[taken], gain.max()
                bins[list(given)], bins[taken] = to, donor
                fill[to] += moved
                fill[donor] -= moved
                return True
    return False


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each item, so that no bin exceeds the capacity and few are used.

    Each pass takes all bins that are not full, the emptiest first, and lets each give to fuller ones
    until it is empty or nothing more can be gained. Passes go on until one has no step left to make.
    """
    bins = _best_fit(sizes, capacity)
    fill = np.bincount(bins, sizes).astype(np.int64)
    fewest, before = -(-int(sizes.sum()) // capacity), None
    while np.count_nonzero(fill) > fewest and (squares := int(fill @ fill)) != before:
        before = squares
        open_ = np.flatnonzero((fill > 0) & (fill < capacity))
        for donor in open_[np.argsort(fill[open_], kind="stable")].tolist():
            while 0 < fill[donor] < capacity and _exchange(sizes, bins, fill, donor, capacity):
                pass
            if fill[donor] == 0 and np.count_nonzero(fill) <= fewest:
                break
    return bins


def _pack_shard(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(table):
        sizes = table["length"].to_numpy()
        bins = pack(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        starts = ends - sizes[order]
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty_like(sizes)
        offset[order] = starts - starts[first]
        sequence = table["shard"].to_numpy().astype(np.int64) << 32 | bins
        return table.drop(["shard"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Where each piece of each document goes.

    ``tokenizer`` is the path of a tokenizer file that drops white space between words. Returns a
    row per piece: ``doc_id``, ``piece`` (from 0), ``start`` in the document's ids, ``length``,
    ``ids_crc32`` of the ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in the
    sequence. Fewer ``remembered_words`` take less memory and more time; the result is the same.
    A null or empty text is its end token. Repeated rows are packed one by one, and rows
    without an id keep it null.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    pieces = saved(rows.mapInArrow(_tokenize(tokenizer, capacity, end_id, remembered_words), PIECES), "pieces")
    shards = pieces.count() // SHARD_PIECES + 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(_pack_shard(capacity), f"{PIECES}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a folder; tokenizer files are in ``$TOKENIZER_DIR`` unless given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
