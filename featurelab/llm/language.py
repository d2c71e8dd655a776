"""Language identification by prediction by partial matching.

For every language, counts of byte strings in labelled text say how likely a byte is after the
three bytes before it. A byte that was never seen there escapes to a shorter context, at the price
of the escape's probability. The code length of a text under each language's frozen counts is the
sum over its bytes, and the shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.storage import documents as read_documents
from featurelab.llm.text import text_chunks

#: Longest context and its byte, in bytes.
ORDER = 4
#: Documents a language is learned from, on average; bounds the size of the counts.
SAMPLE_DOCUMENTS = 1_000
UNKNOWN = "und"


class Order(NamedTuple):
    """Strings of one length, and what their last byte costs in each language, in bits."""

    grams: np.ndarray
    cost: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    orders: list[Order]


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number, and where each text's begin.

    Three line breaks stand before every text, so that its first bytes have a context too.
    """
    sizes = np.diff(offsets)
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1), sizes) * (ORDER - 1)
    padded = np.full(len(data) + len(sizes) * (ORDER - 1), 10, np.uint32)
    padded[place] = data
    grams = padded[place]
    for back in range(1, ORDER):
        grams |= padded[place - back] << np.uint32(8 * back)
    return grams, offsets


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0)
        for language in pc.unique(languages):
            texts = pc.utf8_lower(batch.column(1).filter(pc.equal(languages, language)))
            for _, _, data, offsets in text_chunks(texts):
                grams, n = np.unique(byte_strings(data, offsets)[0], return_counts=True)
                names = pa.array([language.as_py()] * len(grams), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _freeze(languages: np.ndarray, grams: np.ndarray, n: np.ndarray) -> Model:
    """Costs of all seen strings, from single bytes up to the longest context."""
    names, who = np.unique(languages, return_inverse=True)
    orders: list[Order] = []
    for size in range(1, ORDER + 1):
        cut = grams & np.uint32((1 << 8 * size) - 1)
        keys, at = np.unique(cut, return_inverse=True)
        seen = np.zeros((len(keys), len(names)))
        np.add.at(seen, (at, who), n)
        contexts, above = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(names))), np.zeros((len(contexts), len(names)))
        np.add.at(total, above, seen)
        np.add.at(kinds, above, seen > 0)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0.0)
        if orders:
            shorter = orders[-1].cost[_lookup(orders[-1].grams, keys & np.uint32((1 << 8 * (size - 1)) - 1))[0]]
        else:
            shorter = np.full((1, len(names)), 8.0)
        cost = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / whole[above]), escape[above] + shorter)
        orders.append(Order(keys, cost.astype(np.float32), contexts, escape.astype(np.float32)))
    return Model([str(x) for x in names], orders)


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from rows ``(doc_id, text, lang)``; rows without a language or text teach nothing.

    Languages with more than ``sample_documents`` rows are learned from about so many whole texts,
    picked by a hash of id and text, so the model's size does not follow the input's. Rows without an
    id are picked by their text.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1e6
    sample = rows.join(F.broadcast(sizes), "lang").where(draw < sample_documents / F.col("rows")).select("lang", "text")
    counts = sample.mapInArrow(_counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    if not len(table):
        return Model([], [])
    return _freeze(np.array(table["lang"].to_pylist()), table["gram"].to_numpy().astype(np.uint32), table["n"].to_numpy())


def code_lengths(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text; every text must have bytes."""
    grams, begin = byte_strings(data, offsets)
    at, known = _lookup(model.orders[-1].grams, grams)
    bits = model.orders[-1].cost[at]
    open_ = np.flatnonzero(~known)
    bits[open_] = 0
    for size in range(ORDER, 0, -1):
        order = model.orders[size - 1]
        cut = grams[open_] & np.uint32((1 << 8 * size) - 1)
        at, known = _lookup(order.grams, cut)
        bits[open_[known]] += order.cost[at[known]]
        open_, cut = open_[~known], cut[~known]
        at, known = _lookup(order.contexts, cut >> np.uint32(8))
        bits[open_[known]] += order.escape[at[known]]
    bits[open_] += 8
    return np.add.reduceat(bits, begin[:-1], axis=0, dtype=np.float64)


def _predict(model, kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        languages = model.value.languages
        for batch in batches:
            text = batch.column("text").fill_null("")
            best, score = [UNKNOWN] * len(text), np.zeros(len(text))
            rows = np.flatnonzero(pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False))
            for first, last, data, offsets in text_chunks(pc.utf8_lower(text.take(pa.array(rows))) if languages else text[:0]):
                bits = code_lengths(model.value, data, offsets)
                least = bits.min(axis=1, keepdims=True)
                score[rows[first:last]] = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
                for row, k in zip(rows[first:last], bits.argmin(axis=1), strict=True):
                    best[row] = languages[k]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(best), pa.array(score)], [*kept, "lang_pred", "score"])

    return run


def predict(df: DataFrame, model: Model, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``text``; columns in ``drop`` are left out.

    ``score`` is the language's share of probability among all languages of the model. A text that
    is null or has no letter is ``und`` with score 0, as is every text if the model learned nothing.
    Existing columns of the two names are replaced.
    """
    kept = [f.name for f in df.schema.fields if f.name not in ("lang_pred", "score", *drop)]
    schema = df.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    shared = df.sparkSession.sparkContext.broadcast(model)
    return df.mapInArrow(_predict(shared, kept), schema)


def held_out() -> Column:
    """Whether a document is set aside to measure accuracy: a fourth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    documents = read_documents(spark, data_dir)
    model = train(documents.where(~held_out()))
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return predict(rows, model, drop=("text",))
