"""Sampling-stage jobs: class balance, reproducible splits and rebalanced feature tables.

The rebalanced tables are written as headered CSV folders for the selection stage; a rerun
replaces the folder whole, so a job stopped half way leaves nothing mixed behind.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.random import seeded_uniform_sql
from featurelab.operators.sampling import (
    SPLIT_SALT,
    UNDERSAMPLE_SALT,
    balance_of,
    class_balance as balance_table,
    oversample,
    rebalanced_split,
    split,
    undersample,
)
from featurelab.operators.smote import smote
from featurelab.plans.features import write_feature_table
from featurelab.sources.csv import read_csv, write_csv
from featurelab.sources.tables import APPLICANT_KEY, APPLICATION, LABEL, read_table
from featurelab.workspace import join, run_dir, saved

log = logging.getLogger(__name__)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants per label and the oversampling ratio."""
    return balance_table(read_table(spark, data_dir, APPLICATION), LABEL)


CLASS_BALANCE_SQL = """
SELECT n_rows, n_positive, n_negative, n_rows - n_positive - n_negative AS n_other,
       CASE WHEN n_positive > 0 THEN n_negative::DOUBLE / n_positive END AS negatives_per_positive,
       CASE WHEN n_positive > 0 THEN CAST(n_negative // n_positive AS INTEGER) END AS oversample_factor
FROM (SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE target = 1) AS n_positive,
             COUNT(*) FILTER (WHERE target = 0) AS n_negative FROM application_train)
"""


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each applicant in 'train' or 'test' (about 20%), fixed by the seed and the key."""
    app = read_table(spark, data_dir, APPLICATION).select(APPLICANT_KEY)
    return split(app, APPLICANT_KEY, 0.2, seed)


def _split_sql(seed: int = 0) -> str:
    u = seeded_uniform_sql(seed, SPLIT_SALT, "sk_id_curr")
    return f"CASE WHEN {u} < 0.2 THEN 'test' ELSE 'train' END"


TRAIN_TEST_SPLIT_SQL = f"SELECT sk_id_curr, {_split_sql()} AS split FROM application_train"


def rebalanced_training_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The split with defaulters oversampled in the training part only."""
    app = read_table(spark, data_dir, APPLICATION).select(APPLICANT_KEY, LABEL)
    rows, _ = rebalanced_split(app, APPLICANT_KEY, LABEL, 0.2, seed)
    return rows.select(APPLICANT_KEY, LABEL, "split")


def _replicated_sql(rows: str, where_counted: str, copies_other: str) -> str:
    """Rows of ``rows`` (sk_id_curr, target, split) repeated by the oversampling rule."""
    p = f"(SELECT COUNT(*) FROM {rows} WHERE {where_counted} AND target = 1)"
    n = f"(SELECT COUNT(*) FROM {rows} WHERE {where_counted} AND target = 0)"
    minority = f"(CASE WHEN {p} <= {n} THEN 1 ELSE 0 END)"
    factor = f"(CASE WHEN {p} <= {n} THEN {n} // {p} ELSE {p} // {n} END)"
    return f"""
SELECT sk_id_curr, target, split FROM (
  SELECT *, UNNEST(range(CASE WHEN NOT ({where_counted}) THEN {copies_other}
                              WHEN target = {minority} THEN {factor}
                              WHEN target = 1 - {minority} THEN 1 ELSE 0 END)) AS copy_no
  FROM {rows})"""


REBALANCED_TRAINING_SPLIT_SQL = _replicated_sql(
    f"(SELECT sk_id_curr, target, {_split_sql()} AS split FROM application_train)",
    "split = 'train'",
    "1",
)


def _features_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "sampling")
    return write_feature_table(spark, data_dir, join(root, "features"), mode="overwrite"), root


def rebalance_and_write(
    features: DataFrame, out_dir: str, method: str = "oversample", seed: int = 0, mode: str = "errorifexists"
) -> DataFrame:
    """Rebalance a feature table, write it as a headered CSV folder and return it read back.
    ``mode="overwrite"`` replaces an earlier folder whole, so a rerun after a stop leaves no
    mixture of old and new rows. Row counts before and after are logged."""
    b = balance_of(features, LABEL).check()
    if method == "oversample":
        out = oversample(features, LABEL, b)
    elif method == "undersample":
        out = undersample(features, LABEL, APPLICANT_KEY, seed, b)
    else:
        raise ValueError(f"unknown sampling method {method!r}; use 'oversample' or 'undersample'")
    write_csv(out, out_dir, mode)
    back = read_csv(features.sparkSession, out_dir, out.schema)
    counts = back.agg(F.count(F.lit(1))).first()[0]
    log.info(
        "%s: %d positive and %d negative rows before, %d rows after",
        method, b.positives, b.negatives, counts,
    )
    return back


def oversample_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with every defaulter repeated floor(negatives / positives) times,
    written for the selection stage; returns ``sk_id_curr, target`` of every emitted row."""
    features, root = _features_folder(spark, data_dir)
    out = rebalance_and_write(features, join(root, "oversampled"), "oversample", mode="overwrite")
    return out.select(APPLICANT_KEY, LABEL)


OVERSAMPLE_FEATURE_TABLE_SQL = _replicated_sql(
    "(SELECT sk_id_curr, target, 'all' AS split FROM application_train)", "TRUE", "0"
).replace("SELECT sk_id_curr, target, split FROM (", "SELECT sk_id_curr, target FROM (", 1)


def undersample_feature_table(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The feature table with all defaulters and a seeded share of the others, written for the
    selection stage; returns ``sk_id_curr, target`` of the kept rows."""
    features, root = _features_folder(spark, data_dir)
    out = rebalance_and_write(features, join(root, "undersampled"), "undersample", seed, mode="overwrite")
    return out.select(APPLICANT_KEY, LABEL)


def smote_feature_table(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The feature table balanced by invented defaulters, each between a real one and one of its five
    nearest, written for the selection stage. Returns ``sk_id_curr, neighbour_id, weight, target,
    days_birth`` of every row; neighbour and weight are null in real ones."""
    features, root = _features_folder(spark, data_dir)
    out = saved(smote(features, APPLICANT_KEY, LABEL, seed), "smote")
    write_csv(out.drop("neighbour_id", "weight"), join(root, "smote"), "overwrite")
    age = F.col("days_birth") if "days_birth" in out.columns else F.lit(None)
    return out.select(APPLICANT_KEY, "neighbour_id", "weight", LABEL, age.cast("double").alias("days_birth"))


def _undersample_sql(seed: int = 0) -> str:
    u = seeded_uniform_sql(seed, UNDERSAMPLE_SALT, "sk_id_curr")
    p = "(SELECT COUNT(*) FROM application_train WHERE target = 1)"
    n = "(SELECT COUNT(*) FROM application_train WHERE target = 0)"
    return f"""
SELECT sk_id_curr, target FROM application_train
WHERE target = 1 OR (target = 0 AND {u} < {p}::DOUBLE / {n})"""


UNDERSAMPLE_FEATURE_TABLE_SQL = _undersample_sql()


def rebalance_counts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Rows per label before and after each rebalancing method: ``method, target, n_before,
    n_after`` (null and other labels appear with ``n_after`` 0).

    Rebalancing reads only the key and the label, and the feature table has exactly one row
    per applicant with the applicant's label, so the counts come from the applicant table.
    """
    app = read_table(spark, data_dir, APPLICATION).select(APPLICANT_KEY, LABEL)
    b = balance_of(app, LABEL).check()
    before = app.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_before"))
    parts = []
    for method, rows in (
        ("oversample", oversample(app, LABEL, b)),
        ("undersample", undersample(app, LABEL, APPLICANT_KEY, seed, b)),
    ):
        after = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_after")).withColumnRenamed(LABEL, "__y")
        parts.append(
            before.join(after, F.col(LABEL).eqNullSafe(F.col("__y")), "left").select(
                F.lit(method).alias("method"),
                LABEL,
                "n_before",
                F.coalesce(F.col("n_after"), F.lit(0)).cast("bigint").alias("n_after"),
            )
        )
    return parts[0].unionByName(parts[1])


REBALANCE_COUNTS_SQL = f"""
WITH b AS (SELECT target, COUNT(*) AS n_before FROM application_train GROUP BY target),
o AS (SELECT target, COUNT(*) AS n FROM ({OVERSAMPLE_FEATURE_TABLE_SQL}) GROUP BY target),
u AS (SELECT target, COUNT(*) AS n FROM ({UNDERSAMPLE_FEATURE_TABLE_SQL}) GROUP BY target)
SELECT 'oversample' AS method, b.target, b.n_before, COALESCE(o.n, 0) AS n_after
FROM b LEFT JOIN o ON b.target IS NOT DISTINCT FROM o.target
UNION ALL
SELECT 'undersample', b.target, b.n_before, COALESCE(u.n, 0)
FROM b LEFT JOIN u ON b.target IS NOT DISTINCT FROM u.target
"""
