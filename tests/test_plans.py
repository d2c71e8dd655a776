"""Physical-plan checks: work stays in the JVM, latest rows need no key-partitioned window,
filters and column pruning reach the scan, and profiling is one aggregation per table."""

from __future__ import annotations

from table_checks import data_dir
from featurelab.operators import profile
from featurelab.operators.history import latest
from featurelab.operators.integrity import repeated_keys
from featurelab.operators.profile import copy_counts, null_counts
from featurelab.plans import features, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_feature_plans(spark):
    folder = data_dir("sf0.001")
    for job in (features.previous_loan_features, features.bureau_features, features.applicant_latest_loan_summary):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_uses_aggregate_and_semi_join_not_window(spark):
    plan = _plan(features.latest_bureau_balance(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "LeftSemi" in plan
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark):
    df = features.latest_previous_application(spark, data_dir("sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "amt_annuity" not in line and "name_goods_category" not in line


def test_null_profile_is_one_aggregation_per_table(spark):
    app = spark.read.parquet(data_dir("sf0.001") + "/application_train.parquet")
    plan = _plan(null_counts(app, "application_train"))
    assert plan.count("HashAggregate") == 2  # partial and final, however many columns


def test_missed_counts_aggregate_partially_before_the_shuffle(spark):
    plan = _plan(features.missed_payment_counts(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_orphan_report_has_no_cross_join(spark):
    plan = _plan(quality.orphan_rows_report(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_neither_sorts_nor_broadcasts_a_history(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (None, 2, "d")], "loan int, month int, status string")
    out = latest(rows, "loan", "month")
    assert sorted(r.status for r in out.collect()) == ["b", "c", "d"]
    assert "ShuffledHashJoin" in _plan(out) and "Sort " not in _plan(out) and "Broadcast" not in _plan(out)


def test_whole_rows_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_PART", 300)
    values = [(i % 400, None if i % 3 else i % 2) for i in range(1000)]
    rows = spark.createDataFrame(values, "a int, b int")
    assert profile.in_bounded_parts(rows, ["a"]).rdd.getNumPartitions() == 7
    out = copy_counts(rows, "t")
    assert tuple(out.first()) == ("t", 1000, len(set(values)), 1000 - len(set(values)))
    assert "REPARTITION_BY_NUM" in _plan(out)


def test_repeated_keys_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_PART", 300)
    # Loan 3 has one month twice as copies, loan 4 with two different rows.
    values = [(i, 1, 0) for i in range(200)] + [(3, 1, 0), (4, 1, 9), (None, 1, 0), (None, 1, 0)]
    out = repeated_keys(spark.createDataFrame(values, "loan int, month int, dpd int"), "loan", "month")
    assert sorted(map(tuple, out.collect())) == [(3, 1, 2, 1), (4, 1, 2, 2)]
    assert "REPARTITION_BY_NUM" in _plan(out)
