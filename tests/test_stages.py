"""Invented rows, saved models, staged runs, joint searches and the hybrid classifier."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from table_checks import data_dir

from featurelab.operators import smote as invent
from featurelab.plans.features import feature_table
from featurelab.sources.tables import  read_tables


@pytest.mark.parametrize("block_rows", [invent.BLOCK_ROWS, 30])
@pytest.mark.parametrize("label_of_few", [0, 1])
def test_invented_rows_lie_between_nearest_neighbours(spark, monkeypatch, block_rows, label_of_few):
    monkeypatch.setattr(invent, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(invent, "DISTANCES", 500)
    draw = np.random.default_rng(3)
    values = np.column_stack((draw.normal(size=400) * 1000, draw.integers(0, 9, 400), np.ones(400), draw.random(400)))
    label = [label_of_few if i < 90 else 1 - label_of_few for i in range(395)] + [None] * 5
    rows = [(i, y, *map(float, v)) for i, (y, v) in enumerate(zip(label, values, strict=True))]
    table = spark.createDataFrame(rows, "id bigint, y int, a double, b double, same double, c double").repartition(4)
    found = invent.smote(table, "id", "y", seed=1).collect()
    assert sorted(tuple(r)[:6] for r in found if r.weight is None) == rows[:395]

    few = values[:90] / np.where(values[:90].std(axis=0) > 0, values[:90].std(axis=0), np.inf)
    distance = np.linalg.norm(few[:, None] - few, axis=2)
    np.fill_diagonal(distance, np.inf)
    nearest = np.argsort(distance, axis=1)[:, :5]
    new = [r for r in found if r.weight is not None]
    assert Counter(r.id for r in new) == {i: 305 // 90 - 1 for i in range(90)}
    for r in new:
        assert r.y == label_of_few and r.neighbour_id in nearest[r.id] and 0 <= r.weight < 1
        assert np.allclose([r.a, r.b, r.same, r.c], values[r.id] + r.weight * (values[r.neighbour_id] - values[r.id]))
    assert len({r.weight for r in new}) > 150 and len({(r.id, r.neighbour_id) for r in new}) > 120
    assert sorted(map(str, invent.smote(table.repartition(2), "id", "y", seed=1).collect())) == sorted(map(str, found))


def test_rows_alone_in_their_class(spark):
    table = spark.createDataFrame([(1, 1, 5), (2, 0, 1), (3, 0, 2), (4, 0, 3)], "id int, y int, a int")
    assert invent.smote(table, "id", "y").count() == 4
    with pytest.raises(ValueError):
        invent.smote(table.where("y = 0"), "id", "y")


def test_values_of_a_small_feature_table_by_hand(spark, tmp_path):
    """Ties, missing history and fill values of made-up applicants, worked out by hand."""
    template = read_tables(spark, data_dir("sf0.001"))
    given = {
        "application_train": [dict(sk_id_curr=1, target=0, days_birth=-10), dict(sk_id_curr=2, target=1, days_birth=-10), dict(sk_id_curr=3, target=0, days_birth=-30)],
        # Applicant 1 has two latest credits; the second has two rows in its latest month.
        "bureau": [
            dict(sk_id_curr=1, sk_id_bureau=11, days_credit=-5, days_credit_update=-1, credit_day_overdue=0),
            dict(sk_id_curr=1, sk_id_bureau=12, days_credit=-5, days_credit_update=-1, credit_day_overdue=3),
            dict(sk_id_curr=1, sk_id_bureau=13, days_credit=-9, days_credit_update=-1, credit_day_overdue=90),
        ],
        "bureau_balance": [(11, -2, "0"), (11, -1, "0"), (12, -3, "0"), (12, -3, "1")],
        "previous_application": [dict(sk_id_curr=2, sk_id_prev=21, days_decision=-7), dict(sk_id_curr=2, sk_id_prev=22, days_decision=-8)],
        "pos_cash_balance": [dict(sk_id_prev=21, sk_id_curr=2, months_balance=m, sk_dpd=d) for m, d in [(-4, 1), (-2, 6), (-2, 4), (-2, 6)]],
        "credit_card_balance": [],
        # One payment late, one short, one in time; another loan's doesn't count.
        "installments_payments": [
            dict(sk_id_prev=p, sk_id_curr=2, days_instalment=-10.0, days_entry_payment=day, amt_instalment=5.0, amt_payment=paid)
            for p, day, paid in [(21, -9.0, 5.0), (21, -10.0, 4.0), (21, -11.0, 5.0), (22, -1.0, 5.0)]
        ],
    }
    for name, rows in given.items():
        schema = template[name].schema
        # Columns that are not named are 0 or one and the same text.
        plain = [tuple(r) if isinstance(r, tuple) else tuple(r.get(f.name, "x" if f.dataType.simpleString() == "string" else type_of(f)(0)) for f in schema) for r in rows]
        spark.createDataFrame(plain, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    table = {r.sk_id_curr: r for r in feature_table(spark, str(tmp_path)).collect()}
    assert [table[i].days_birth for i in (1, 2, 3)] == [-10, -10, -30]
    # Credit 12 weighs twice, once for each of its latest balance rows.
    assert (table[1].credit_day_overdue, table[1].days_credit) == (2.0, -5.0)
    assert table[1].months_balance == pytest.approx((-1 - 3 - 3) / 3)
    assert (table[2].days_decision, table[2].months_balance_pos_cash, table[2].sk_dpd_pos_cash, table[2].num_missed_payments) == (-7, -2, 6, 2)
    assert (table[3].credit_day_overdue, table[3].days_decision, table[3].num_missed_payments) == (0, 0, 0)


def type_of(field):
    return float if field.dataType.simpleString() == "double" else int
