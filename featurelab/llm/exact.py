"""Exact duplicates of a batch of documents against an immutable snapshot and within the batch.

The snapshot keeps one row per distinct text digest, in buckets by digest, and a static filter per
bucket. Digests of a new batch are first grouped among themselves and screened by the filters; only
those that may be known go on to the exact buckets, where all bytes of the digest must agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import fuse
from featurelab.llm.storage import documents as read_documents
from featurelab.llm.storage import saved

#: Digests per filter, and per task that screens a batch, on average.
BUCKET_KEYS = 50_000


class Snapshot(NamedTuple):
    """Distinct digests ``(bucket, digest, keep_id, copies)`` and a filter for each bucket."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def text_digest(text: str) -> Column:
    """SHA-256 of a text whose runs of white space each became one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit("slice")), F.lit(slices)).cast("int").alias("slice")


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    data = b"".join(digests.to_pylist())
    return np.frombuffer(data, np.uint64)[::4]


def _build(table: pa.Table) -> pa.Table:
    f = fuse.build(np.unique(_keys(table["digest"])))
    return pa.table({"bucket": table["bucket"][:1], "seed": [f.seed], "segment": [f.segment], "places": [f.table.tobytes()]})


def take_snapshot(digests: DataFrame) -> Snapshot:
    """A snapshot of documents given as ``(doc_id, digest)``."""
    distinct = saved(_grouped(digests), "distinct")
    buckets = distinct.count() // BUCKET_KEYS + 1
    texts = distinct.select(_bucket(buckets), "digest", "keep_id", "copies")
    schema = "bucket int, seed bigint, segment bigint, places binary"
    filters = saved(texts.select("bucket", "digest").groupBy("bucket").applyInArrow(_build, schema), "filters")
    return Snapshot(texts, filters, buckets)


def _screen(batch: pa.Table, filters: pa.Table) -> pa.Table:
    digests = batch.select(["digest"])
    if not len(filters) or not len(batch):
        return digests.slice(0, 0)
    row = filters.to_pylist()[0]
    known = fuse.FuseFilter(row["seed"], row["segment"], np.frombuffer(row["places"], np.uint8))
    return digests.filter(pa.array(fuse.may_hold(known, _keys(batch["digest"]))))


def match(snapshot: Snapshot, digests: DataFrame) -> DataFrame:
    """Distinct digests of a batch ``(doc_id, digest)`` with ``keep_id`` and ``copies``.

    A text that the snapshot knows keeps the snapshot's document; of a new one, the smallest id of
    the batch stays. ``copies`` counts the rows of both. A batch that is large for the snapshot's
    buckets is cut into slices, each with its own copy of the filters.
    """
    new = saved(_grouped(digests), "batch")
    slices = new.count() // (BUCKET_KEYS * snapshot.buckets) + 1
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    batch = new.select(_bucket(snapshot.buckets), _slice(slices), "digest")
    maybe = batch.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice")).applyInArrow(_screen, "digest binary")
    old = snapshot.texts.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    found = maybe.join(old, "digest")
    copies = F.col("copies") + F.coalesce("old_copies", F.lit(0))
    keep = F.when(F.col("old_copies").isNull(), F.col("keep_id")).otherwise(F.col("old_id"))
    return new.join(found, "digest", "left").select("digest", keep.alias("keep_id"), copies.alias("copies"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Each document with the row that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (smallest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. The lower half of the id range is the snapshot and the
    upper half the new batch, so the snapshot's document is always the one with the smaller id.

    A null text counts as empty. Rows without an id belong to the batch and stay only if no equal
    text has an id. Repeated rows with one id are all marked as kept if that id stays.
    """
    rows = saved(documents.select(F.col("doc_id").cast("bigint"), text_digest("text").alias("digest")), "digests")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    older = F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(False))
    snapshot = take_snapshot(rows.where(older))
    batch = match(snapshot, rows.where(~older))
    rest = snapshot.texts.select("digest", "keep_id", "copies").join(batch.select("digest"), "digest", "left_anti")
    groups = batch.union(rest).withColumnRenamed("copies", "group_size")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(groups, "digest").select("doc_id", "keep_id", "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a folder have equal texts, and which one of each group stays."""
    return exact_duplicates(read_documents(spark, data_dir))
