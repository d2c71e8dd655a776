"""MinHash fingerprints of documents.

A fingerprint holds, for each of many universal hash functions, a short code of the smallest value
over the text's five-word shingles. The share of equal codes estimates the Jaccard similarity of
two shingle sets. Codes are grouped into bands, by which :func:`near_classes` finds similar
documents without comparing all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm import links
from featurelab.llm.storage import saved
from featurelab.llm.text import mix, shingles, text_chunks

#: Hash functions in a fingerprint; each takes four hexadecimal digits.
FUNCTIONS = 128
WORDS = 5
#: Codes that must agree for two documents to meet in :func:`near_classes`.
BAND_ROWS = 5

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(0, 1 << 31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32)


def signatures(items: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Codes of each text's shingles; a text without shingles has all codes 0."""
    sizes = np.diff(begin)
    out = np.zeros((len(sizes), FUNCTIONS), np.uint32)
    full = np.flatnonzero(sizes)
    if len(full):
        keys = (items >> np.uint64(32)).astype(np.uint32)
        value = np.empty_like(keys)
        for i in range(FUNCTIONS):
            np.multiply(keys, _FACTORS[i], out=value)
            value += _OFFSETS[i]
            out[full, i] = np.minimum.reduceat(value, begin[full])
        out[full] = 1 + mix(out[full].astype(np.uint64)) % np.uint64(0xFFFF)
    return out


def _fingerprint(columns: dict[str, str], kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            arrays = [batch.column(c) for c in kept]
            for source in columns:
                column, out = batch.column(source), []
                for _, _, data, offsets in text_chunks(column):
                    codes = signatures(*shingles(data, offsets, WORDS)).astype(">u2").tobytes().hex()
                    out += [codes[i : i + 4 * FUNCTIONS] for i in range(0, len(codes), 4 * FUNCTIONS)]
                arrays.append(pa.array(out, pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *columns.values()])

    return run


def fingerprint(df: DataFrame, columns: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add a fingerprint of each text column.

    ``columns`` maps text columns to the names of their fingerprints; existing columns of those
    names are replaced. Columns in ``drop`` are left out of the result, which spares moving long
    texts. Texts with equal words have equal fingerprints. A null text counts as empty; texts
    without words have the fingerprint of zeros.
    """
    kept = [f.name for f in df.schema.fields if f.name not in drop and f.name not in columns.values()]
    schema = df.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return df.mapInArrow(_fingerprint(columns, kept), schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal codes of two fingerprint columns: an estimate of the texts' similarity."""
    starts = F.array(*[F.lit(4 * i + 1) for i in range(FUNCTIONS)])
    same = F.filter(starts, lambda i: F.substring(F.col(a), i, F.lit(4)) == F.substring(F.col(b), i, F.lit(4)))
    return F.size(same) / F.lit(float(FUNCTIONS))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(1)):
            items, begin = shingles(data, offsets, WORDS)
            bands = links.band_keys(signatures(items, begin), BAND_ROWS)
            grams = [np.unique((items[i:j] >> np.uint64(32)).astype(np.uint32)) for i, j in zip(begin[:-1], begin[1:], strict=True)]
            ids = batch.column(0).slice(first, last - first)
            yield pa.RecordBatch.from_arrays([ids, *links.signed_batch(grams, bands)], ["doc_id", "text_key", "bands", "grams"])


def near_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Each document with ``class_id``, the smallest ``doc_id`` among those it is similar to.

    Signature bands bring documents together, and the exact Jaccard similarity of their five-word
    shingles decides. Equal texts share a class. A null text counts as empty, and texts without
    words are copies of each other. A class whose documents all lack an id has a null ``class_id``.
    """
    signed = saved(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_sign, f"doc_id bigint, {links.SIGNED}"), "signed")
    rows = links.classes(signed, similarity)
    ids = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(ids, "root").select("doc_id", "class_id")
