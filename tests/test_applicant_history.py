"""Settled instalments, refreshed features and feature importance on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import data_dir, rows_of_spark

from featurelab.operators.models import  prepare
from featurelab.plans import applicant_history as history
from featurelab.sources.tables import read_tables

PAYMENTS = (
    "sk_id_prev bigint, num_instalment_version double, num_instalment_number int, days_instalment double, "
    "amt_instalment double, days_entry_payment double, amt_payment double"
)


def test_part_payments_settle_an_instalment(spark):
    nan = float("nan")
    given = {
        1: [(-12.0, 60.0), (-10.0, 40.0)],  # two parts in time
        2: [(-12.0, 60.0), (-9.0, 39.996), (-8.0, 5.0)],  # the second part is late, short by less than half a cent
        3: [(-12.0, 50.0), (-12.0, 50.0)],  # equal rows count once
        4: [(None, 100.0), (-11.0, None), (nan, nan)],  # no day, no amount, neither
        5: [(-11.0, 99.995)],  # short by half a cent
    }
    want = {1: (2, 100.0, -10.0, 0), 2: (3, 104.996, -9.0, 1), 3: (1, 50.0, None, 1), 4: (1, 100.0, None, 1), 5: (1, 99.995, None, 1)}
    rows = [(loan, None, 1, -10.0, 100.0, *p) for loan, paid in given.items() for p in paid]
    random.Random(2).shuffle(rows)
    found = history.settle_instalments(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert {r.sk_id_prev: (r.n_payments, pytest.approx(r.amt_paid), r.days_settled, r.missed) for r in found} == want


def test_refreshed_features_equal_a_rebuild(spark, tmp_path):
    """New rows arrive twice; only the applicants they belong to are computed again."""
    tables = read_tables(spark, data_dir("sf0.001"), [n for names in history.FAMILIES.values() for n in names])
    keys = {n: key for key, names in history.FAMILIES.items() for n in names}
    part = {n: F.when(F.col(keys[n]) % 90 == 0, 1).when(F.xxhash64(*df.columns) % 400 == 0, 2).otherwise(0) for n, df in tables.items()}
    upto = lambda k: {n: df.where(part[n] <= k) for n, df in tables.items()}
    only = lambda k: {n: df.where(part[n] == k) for n, df in tables.items()}
    path = str(tmp_path / "features")
    history.save_history_features(upto(0), path)
    for update in (1, 2):
        history.refresh_history_features(upto(update - 1), only(update), path, update)
    found = history.read_history_features(spark, path)
    assert rows_of_spark(found.drop("update")) == rows_of_spark(history.history_features(tables))
    touched = {r.sk_id_curr for r in history.touched_applicants(tables, only(2)).collect()}
    assert touched == {r.sk_id_curr for r in found.where("update = 2").collect()}
    assert 0 < len(touched) < found.count()


@pytest.fixture
def signal(spark):
    draw = np.random.default_rng(5)
    rows = [(i, int(a > 0.7), float(a), float(b), 3.0) for i, (a, b) in enumerate(draw.random((900, 2)))]
    data = prepare(spark.createDataFrame(rows, "key bigint, target int, Signal double, noise double, same double"), "key", "target")
    yield data
    data.release()
