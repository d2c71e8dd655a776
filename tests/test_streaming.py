"""Streaming jobs: the final result equals the batch job whatever the batching, and a restart
from saved progress counts nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_checks import data_dir
from featurelab.plans.features import missed_payment_counts
from featurelab.streaming.jobs import (
    stream_latest_bureau_balance,
    stream_latest_pos_cash,
    stream_missed_payments,
)

SOURCE = data_dir("sf0.001")


def _split_into_files(spark, table: str, parts: int, folder: str, seed: int = 3) -> list[str]:
    """Write a table as several files in random row order, returning the file folders."""
    df = spark.read.parquet(os.path.join(SOURCE, f"{table}.parquet")).orderBy(F.rand(seed))
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed)):
        p = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _copy_parts(paths, dest):
    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(paths):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                with open(os.path.join(p, name), "rb") as src, open(os.path.join(dest, f"batch{i}.parquet"), "wb") as out:
                    out.write(src.read())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missed_payments_stream_is_batching_free_and_restartable(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_into_files(spark, "installments_payments", 4, os.path.join(work, "parts"))
    src = os.path.join(work, "incoming")
    want = _rows(missed_payment_counts(spark, SOURCE))

    # One file per micro-batch, all at once.
    _copy_parts(parts, src)
    got = stream_missed_payments(spark, src, os.path.join(work, "state-a"), files_per_batch=1)
    assert _rows(got) == want

    # Two runs on one state folder: the second run sees only the files that arrived since.
    src2 = os.path.join(work, "incoming2")
    _copy_parts(parts[:2], src2)
    state = os.path.join(work, "state-b")
    first = stream_missed_payments(spark, src2, state, files_per_batch=1)
    assert first.count() > 0
    for i, p in enumerate(parts[2:], start=2):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                with open(os.path.join(p, name), "rb") as s, open(os.path.join(src2, f"batch{i}.parquet"), "wb") as o:
                    o.write(s.read())
    again = stream_missed_payments(spark, src2, state, files_per_batch=2)
    assert _rows(again) == want


def test_latest_streams_ignore_arrival_order(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    for table, job, key in (
        ("pos_cash_balance", stream_latest_pos_cash, "sk_id_prev"),
        ("bureau_balance", stream_latest_bureau_balance, "sk_id_bureau"),
    ):
        parts = _split_into_files(spark, table, 3, os.path.join(work, table, "parts"))
        src = os.path.join(work, table, "incoming")
        _copy_parts(parts, src)
        one = _rows(job(spark, src, os.path.join(work, table, "state-1"), files_per_batch=1))
        all_at_once = _rows(job(spark, src, os.path.join(work, table, "state-2")))
        assert one == all_at_once
        base = spark.read.parquet(os.path.join(SOURCE, f"{table}.parquet"))
        keys = base.where(F.col(key).isNotNull() & F.col("months_balance").isNotNull()).select(key).distinct().count()
        assert len(one) == keys


def test_replayed_batch_counts_once(spark):
    from featurelab.streaming.jobs import MISSED_SCHEMA, add_counts
    from featurelab.streaming.snapshots import KeyedSnapshots

    table = KeyedSnapshots(spark, tempfile.mkdtemp(prefix="snap-test-"), "sk_id_prev", MISSED_SCHEMA)
    first = spark.createDataFrame([(1, 1, 2), (2, 0, 1)], MISSED_SCHEMA)
    second = spark.createDataFrame([(1, 2, 3), (3, 1, 1)], MISSED_SCHEMA)
    table.upsert(first, 0, add_counts)
    table.upsert(second, 1, add_counts)
    # Batch 1 runs again after a failure: a second attempt from the same predecessor.
    table.upsert(second, 1, add_counts)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 3, 5), (2, 0, 1), (3, 1, 1)]
