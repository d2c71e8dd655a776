"""Drawing the documents that most resemble a target set, by importance resampling.

Word n-grams fall into hashed buckets. A bucket's gain is the log ratio of its share in the target
texts to its share in the documents, a document's weight is the mean gain of its n-grams, and random
noise on the weights makes the highest scores a draw without replacement.

The n-grams of a batch are interned in an open-addressed table: every occurrence gets the slot of its
n-gram, so buckets and gains are looked up once per distinct n-gram and gathered by slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import saved
from featurelab.operators.ranking import row_ranks

#: Longest run of words that counts as a feature.
LONGEST = 1
BUCKETS = 10_000
#: Share of the documents with enough words that is drawn, in percent.
DRAWN_PERCENT = 10
FEWEST_WORDS = 20
SEED = 2024
#: Bytes of text split into words at once, and occurrences interned together.
PIECE_BYTES, INTERNED = 1 << 20, 1 << 18
#: Digits, letters in lower case and all bytes of other characters stay; the rest parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Interned(NamedTuple):
    """The slot of each occurrence, and the bucket and count held in each slot."""

    slots: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern(grams: list[bytes], buckets: int) -> Interned:
    """Give equal n-grams one slot of a table that is at most half full.

    An n-gram starts at the slot its hash names and goes on to the next while another one, told
    apart by hash and then by bytes, sits there.
    """
    n = len(grams)
    size = 1 << (2 * n).bit_length()
    item = np.empty(n, object)
    item[:] = grams
    keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    owner = np.full(size, -1)
    waiting = np.arange(n)
    while len(waiting):
        at = slots[waiting]
        free = owner[at] < 0
        owner[at[free]] = waiting[free]
        holder = owner[at]
        same = keys[holder] == keys[waiting]
        same[same] = item[holder[same]] == item[waiting[same]]
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    bucket = np.zeros(size, np.int64)
    taken = np.flatnonzero(owner >= 0)
    bucket[taken] = [zlib.crc32(gram) % buckets for gram in item[owner[taken]]]
    return Interned(slots, bucket, np.bincount(slots, minlength=size))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in lower case, piece by piece."""
    at = 0
    while at < len(text):
        piece = text[at : at + PIECE_BYTES].translate(_WORD_BYTES)
        if at + PIECE_BYTES < len(text) and 0 < (cut := piece.rfind(b" ")):
            piece = piece[: cut + 1]
        elif at + PIECE_BYTES < len(text):  # one word fills the piece: take the text to its end
            piece = text[at:].translate(_WORD_BYTES)
            piece = piece[: piece.find(b" ") + 1] or piece
        at += len(piece)
        yield piece.split()


def _grams(text: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """Number of new words and the n-grams that end in them, piece by piece."""
    before: list[bytes] = []
    for new in _words(text):
        words = before + new
        grams = new if longest == 1 else [
            b" ".join(words[end - n : end]) for end in range(len(before) + 1, len(words) + 1) for n in range(1, min(longest, end) + 1)
        ]
        before = words[len(words) - longest + 1 :] if longest > 1 else []
        yield len(new), grams


def _interned(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[Interned, np.ndarray, np.ndarray, np.ndarray]]:
    """Interned n-grams with the texts they come from, their number and the number of words in each."""
    gathered, rows = [], []
    for i, text in enumerate(texts.cast(pa.binary())):
        for n_words, grams in _grams(text.as_py() or b"", longest):
            if grams:
                gathered += grams
                rows.append((i, len(grams), n_words))
            if len(gathered) > INTERNED:
                yield intern(gathered, buckets), *np.array(rows).T
                gathered, rows = [], []
    if gathered:
        yield intern(gathered, buckets), *np.array(rows).T


def _count(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held, *_ in _interned(batch.column(0), longest, buckets):
                np.add.at(total, held.bucket, held.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    counts = texts.select("text").mapInArrow(_count(longest, buckets), "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and the source."""
    source_total, target_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratio = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            features, words, total = np.zeros((3, len(batch)), np.int64)
            for held, text, n_grams, n_words in _interned(batch.column(1), longest, len(gains)):
                gathered = gains[held.bucket][held.slots]
                np.add.at(total, text, np.add.reduceat(gathered, np.cumsum(n_grams) - n_grams))
                np.add.at(features, text, n_grams)
                np.add.at(words, text, n_words)
            columns = [pa.array(c) for c in (features, words, total // np.maximum(features, 1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_features", "n_words", "weight"])

    return run


def resample(
    documents: DataFrame,
    target: DataFrame,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    percent: int = DRAWN_PERCENT,
    fewest_words: int = FEWEST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Each document with its weight, its score and, if drawn, its rank.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for what is
    not drawn. Of the documents with at least ``fewest_words`` words, ``percent`` in a hundred are
    drawn; of equal scores the smaller ``doc_id`` comes first. The noise depends on id and seed alone.

    A null text has no words and weight 0. Repeated rows are drawn one by one and share their noise.
    Rows without an id share the noise of an empty id and come last among equal scores. With an empty
    ``target``, common n-grams lower the weight.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    weighed = rows.mapInArrow(_weigh(gains, longest), "doc_id bigint, n_features bigint, n_words bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise).withColumn("enough", F.col("n_words") >= fewest_words), "weights")
    drawn = scored.where("enough").count() * percent // 100
    ranked = row_ranks(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder drawn by their likeness to its benchmark texts."""
    return resample(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
