"""Cleaning the history tables and column correlations, beyond what SQL states about their counts."""

from __future__ import annotations

import math

from table_checks import data_dir, odd_dir

from featurelab.operators.correlation import correlations
from featurelab.plans.history import HISTORY_TABLES, clean_tables
from featurelab.plans.quality import applicant_column_correlations
from featurelab.sources.tables import APPLICATION, read_tables


def test_clean_tables_stay_as_they_are_when_cleaned_again(spark, tmp_path):
    tables = read_tables(spark, odd_dir() or data_dir("sf0.001"), (APPLICATION, *HISTORY_TABLES))
    first = {r["table_name"]: r for r in clean_tables(tables, str(tmp_path / "first")).collect()}
    clean = {n: spark.read.parquet(str(tmp_path / "first" / "clean" / f"{n}.parquet")) for n in HISTORY_TABLES}
    for name, df in clean.items():
        aside = spark.read.parquet(str(tmp_path / "first" / "aside" / f"{name}.parquet"))
        assert df.columns == tables[name].columns
        assert df.count() + aside.count() == first[name]["n_rows"] == tables[name].count()
        assert aside.where("reason = 'orphan'").count() == first[name]["n_orphans"]
    again = clean_tables({APPLICATION: tables[APPLICATION]} | clean, str(tmp_path / "again")).collect()
    assert all(r["n_orphans"] == r["n_repeats"] == 0 and r["n_clean"] == first[r["table_name"]]["n_clean"] for r in again)


def test_correlations_skip_missing_values_and_constant_columns(spark):
    rows = [(1, 2.0, 5, None), (2, 4.0, 5, 1.0), (3, 6.0, 5, float("nan")), (None, 1.0, 6, 3.0)]
    df = spark.createDataFrame(rows, "x int, y double, same int, few double")
    got = {(r["column_a"], r["column_b"]): (r["n_rows"], r["correlation"]) for r in correlations(df, df.columns).collect()}
    assert len(got) == 6
    assert got["x", "y"][0] == 3 and math.isclose(got["x", "y"][1], 1.0)
    assert got["same", "x"] == (3, None)  # the only other value is in a row without x
    assert got["few", "x"] == (1, None)
    assert got["few", "y"][0] == 2 and math.isclose(got["few", "y"][1], -1.0)


def test_applicant_correlations_match_pandas(spark):
    folder = data_dir("sf0.001")
    app = read_tables(spark, folder, (APPLICATION,))[APPLICATION].toPandas()
    want = app.select_dtypes("number").drop(columns=["sk_id_curr", "target"]).astype(float).corr()
    for r in applicant_column_correlations(spark, folder).collect():
        expected = want.loc[r["column_a"], r["column_b"]]
        if r["correlation"] is not None and not math.isnan(expected):
            assert math.isclose(r["correlation"], expected, abs_tol=1e-5), r
