"""The feature table: one numeric, null-free row per applicant, with the fill rules it used."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import data_dir, odd_dir
from featurelab.plans.features import build_feature_table, feature_fill_values, feature_table_columns


def _check(spark, folder, all_rules=True):
    app = spark.read.parquet(folder + "/application_train.parquet")
    table = build_feature_table(spark, folder)
    assert table.count() == app.count()
    assert table.select("sk_id_curr").distinct().count() == app.count()
    kinds = dict(table.dtypes)
    assert all(t in ("int", "bigint", "double") for t in kinds.values()), kinds
    feats = [c for c in table.columns if c not in ("sk_id_curr", "target")]
    nulls = table.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in feats]).first()
    assert all(nulls[c] == 0 for c in feats)
    fills = {r["feature"]: r["rule"] for r in feature_fill_values(spark, folder).collect()}
    assert set(fills) == set(feats)
    assert fills["flag_documents"] == "mode"
    assert {r for f, r in fills.items() if f.endswith("_indexed")} <= {"max"}
    assert "zero" in fills.values()
    if all_rules:
        assert "mean" in fills.values()


def test_feature_table_small(spark):
    _check(spark, data_dir("sf0.001"))


def test_feature_table_odd_rows(spark):
    folder = odd_dir()
    if folder:
        # Nearly every column there is 1% or more null, so few applicant columns survive.
        _check(spark, folder, all_rules=False)


def test_feature_table_columns_describe_the_table(spark):
    folder = data_dir("sf0.001")
    table = build_feature_table(spark, folder)
    cols = feature_table_columns(spark, folder).orderBy("position").collect()
    assert [r["column_name"] for r in cols] == table.columns
    roles = {r["column_name"]: r["role"] for r in cols}
    assert roles["sk_id_curr"] == "key" and roles["target"] == "label"
    for r in cols:
        if r["role"] == "code":
            assert r["fill_rule"] == "max" and r["source_column"].endswith("_indexed")
        if r["role"] == "joined":
            assert r["source_table"] != "application_train" and r["fill_rule"] == "zero"
    sources = {r["column_name"]: (r["source_table"], r["source_column"]) for r in cols}
    assert sources["months_balance_pos_cash"] == ("pos_cash_balance", "months_balance")
    assert sources["num_missed_payments"] == ("installments_payments", "num_missed_payments")
    assert sources["flag_documents"][0] == "application_train"


def test_csv_tables_import_to_the_job_layout(spark, tmp_path):
    from featurelab.plans.features import applicant_latest_loan_summary
    from featurelab.sources.csv import write_csv
    from featurelab.sources.tables import import_csv_tables

    names = ("application_train", "previous_application", "installments_payments")
    csv_dir, out_dir = str(tmp_path / "csv"), str(tmp_path / "parquet")
    for name in names:
        df = spark.read.parquet(data_dir("sf0.001") + f"/{name}.parquet")
        # Upper-case headers, as such tables are often delivered.
        write_csv(df.toDF(*[c.upper() for c in df.columns]), f"{csv_dir}/{name}.csv")
    import_csv_tables(spark, csv_dir, out_dir, names)
    got = sorted(tuple(r) for r in applicant_latest_loan_summary(spark, out_dir).collect())
    want = sorted(tuple(r) for r in applicant_latest_loan_summary(spark, data_dir("sf0.001")).collect())
    assert got == want
