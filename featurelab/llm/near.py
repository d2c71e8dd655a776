"""Near-duplicate documents by ProbMinHash over shingles.

Every distinct five-word shingle of a text arrives at the signature's registers at random times,
as a Poisson process whose rate is its weight; a register keeps the earliest arrival. A shingle
stops as soon as its next arrival can no longer be the earliest anywhere. Two texts agree on a
register with the probability Jaccard similarity of their weighted shingles. Here all shingles weigh
the same, however often a text repeats them: so it is the similarity of the sets, by which near
copies are defined.

Registers are grouped into bands; documents that agree on a band are compared on their exact
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import links
from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import saved
from featurelab.llm.text import mix, shingles, text_chunks

REGISTERS = 120
BAND_ROWS = 5
WORDS = 5
SIMILARITY = 0.8
#: Texts handled together; more than elsewhere, as each round of arrivals has a fixed cost.
CHUNK_BYTES = 1 << 22
_STEP = np.uint64(0xD1342543DE82EF95)


def signatures(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text, given its distinct items, their weights and the text that owns each.

    A register holds 32 bits of the item that arrived first. Texts without items have registers 0.
    """
    registers = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    filled = registers.reshape(texts, REGISTERS)
    item, rate, text = items, weights, owner
    time, state = np.zeros(len(items)), items
    while len(item):
        state = state + _STEP
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / rate
        place = (mix(drawn) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | item >> np.uint64(32)
        np.minimum.at(registers, text * REGISTERS + place.astype(np.int64), arrival)
        latest = (filled.max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = time.astype(np.float32).view(np.uint32) <= latest[text]
        item, rate, text, time, state = (x[going] for x in (item, rate, text, time, state))
    out = (filled & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    out[np.bincount(owner, minlength=texts) == 0] = 0
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
            items, begin = shingles(data, offsets, WORDS)
            distinct = [np.unique(items[i:j]) for i, j in zip(begin[:-1], begin[1:], strict=True)]
            owner = np.repeat(np.arange(len(distinct)), [len(d) for d in distinct])
            registers = signatures(np.concatenate(distinct), np.ones(len(owner)), owner, len(distinct))
            grams = [np.unique((d >> np.uint64(32)).astype(np.uint32)) for d in distinct]
            ids = batch.column(0).slice(first, last - first)
            columns = links.signed_batch(grams, links.band_keys(registers, BAND_ROWS))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "text_key", "bands", "grams"])


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document with its class of near copies: ``doc_id``, ``class_id``, ``class_size``, ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
    least ``similarity``; a class holds all that is connected by links. ``class_id`` is the smallest
    ``doc_id`` of the class, and ``kept`` marks that document.

    How often a text repeats a shingle makes no difference. A text of fewer than five words is one
    shingle. A null text counts as empty, and texts without words are copies of each other. Repeated
    rows share a class and are all marked as kept if theirs is the smallest id. A document without an
    id is never the one that is kept, unless no other in its class has one; then all are kept.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    signed = saved(rows.mapInArrow(_sign, f"doc_id bigint, {links.SIGNED}"), "signed")
    rows = links.classes(signed, similarity)
    ids = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    return rows.join(ids, "root").select("doc_id", "class_id", "class_size", kept)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a folder are near copies of each other, and which one of each class stays."""
    return near_duplicates(read_documents(spark, data_dir))
