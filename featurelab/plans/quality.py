"""Data-quality jobs run before the feature job: profiles, pruning decisions, referential
checks, repeated keys, ties, schema validation and a CSV round trip.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL`` constants state the
same result in SQL over views named like the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import feature_columns, is_fractional, is_integral
from featurelab.operators.correlation import correlations
from featurelab.operators.history import tied_latest
from featurelab.operators.integrity import orphan_rows, repeated_keys, unmatched_parents
from featurelab.operators.profile import copy_counts, distinct_counts, null_profile as profile_nulls
from featurelab.operators.profile import schema_report, sparse_report
from featurelab.plans.recipe import Recipe, drop_columns
from featurelab.sources.csv import read_csv, write_csv
from featurelab.sources.tables import (
    APPLICANT_KEY,
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_KEY,
    CREDIT_CARD,
    CREDIT_TABLES,
    INSTALLMENTS,
    LABEL,
    LINKS,
    POS_CASH,
    PREVIOUS,
    PREVIOUS_KEY,
    PROTECTED_COLUMNS,
    PRUNED_TABLES,
    SELECTION_LOG,
    read_table,
    read_tables,
)
from featurelab.workspace import join, run_dir


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- null profile and pruning


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and fractions of every column of the seven credit tables."""
    return profile_nulls(read_tables(spark, data_dir, CREDIT_TABLES))


def _profile_sql(table: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, __n AS n_rows, (__n - n_nonnull) AS n_null,
       CASE WHEN __n = 0 THEN NULL ELSE (__n - n_nonnull)::DOUBLE / __n END AS null_fraction
FROM (UNPIVOT (SELECT COUNT(*) AS __n, COUNT(COLUMNS(*)) FROM {source})
      ON COLUMNS(* EXCLUDE (__n)) INTO NAME column_name VALUE n_nonnull)"""


NULL_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, t) for t in CREDIT_TABLES)


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the feature job prunes because at least 1% of their values are null.

    The recipe's redundant columns are removed first; keys and the label are never pruned.
    """
    recipe = Recipe()
    tables = drop_columns(read_tables(spark, data_dir, PRUNED_TABLES), recipe)
    return _union(
        [sparse_report(tables[t], t, recipe.sparse_threshold, PROTECTED_COLUMNS) for t in PRUNED_TABLES]
    )


def _sparse_sql() -> str:
    drops = Recipe().drop
    parts = []
    for t in PRUNED_TABLES:
        src = f"(SELECT * EXCLUDE ({', '.join(drops[t])}) FROM {t})" if t in drops else t
        parts.append(_profile_sql(t, src))
    protected = ", ".join(f"'{c}'" for c in PROTECTED_COLUMNS)
    return f"""
SELECT table_name, column_name, null_fraction FROM ({" UNION ALL ".join(parts)})
WHERE n_rows > 0 AND null_fraction >= 0.01 AND column_name NOT IN ({protected})"""


SPARSE_COLUMNS_SQL = _sparse_sql()


# ---------------------------------------------------------------- cardinality and copies

CARDINALITY_TABLES = (APPLICATION, BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD, SELECTION_LOG)


def category_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every string column, to size category dictionaries before encoding.

    Counted exactly by a partially aggregated grouping, well inside the 5% the sizing needs;
    ``distinct_counts(..., rsd=...)`` trades exactness for sketches on free-text columns.
    """
    tables = read_tables(spark, data_dir, CARDINALITY_TABLES)
    return _union([distinct_counts(df, name) for name, df in tables.items()])


CATEGORY_CARDINALITY_ESTIMATE_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, d.column_name, d.approx_distinct
FROM (UNPIVOT (SELECT COUNT(DISTINCT COLUMNS(*)) FROM {t})
      ON COLUMNS(*) INTO NAME column_name VALUE approx_distinct) d
JOIN information_schema.columns c
  ON c.table_name = '{t}' AND c.column_name = d.column_name AND c.data_type = 'VARCHAR'"""
    for t in CARDINALITY_TABLES
)

COPY_TABLES = CREDIT_TABLES + (SELECTION_LOG,)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, distinct whole rows and the extra copies."""
    tables = read_tables(spark, data_dir, COPY_TABLES)
    return _union([copy_counts(df, name) for name, df in tables.items()])


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows,
       (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS n_extra_copies"""
    for t in COPY_TABLES
)

# Monthly tables and their (loan, month) key.
PERIOD_KEYS = {
    BUREAU_BALANCE: (BUREAU_KEY, "months_balance"),
    POS_CASH: (PREVIOUS_KEY, "months_balance"),
    CREDIT_CARD: (PREVIOUS_KEY, "months_balance"),
}


def repeated_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-month keys held by more than one row in the monthly tables."""
    parts = []
    for t, (loan, month) in PERIOD_KEYS.items():
        r = repeated_keys(read_table(spark, data_dir, t), loan, month)
        parts.append(r.select(F.lit(t).alias("table_name"), "*"))
    return _union(parts)


REPEATED_PERIOD_KEYS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, {loan}::BIGINT AS loan_id, {month} AS months_balance,
       SUM(c)::BIGINT AS n_rows, COUNT(*) AS n_distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM {t} WHERE {loan} IS NOT NULL AND {month} IS NOT NULL GROUP BY ALL)
GROUP BY {loan}, {month} HAVING SUM(c) > 1"""
    for t, (loan, month) in PERIOD_KEYS.items()
)


# ---------------------------------------------------------------- links between tables


def orphan_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose parent key is missing, for every link the feature joins use."""
    tables = read_tables(spark, data_dir, CREDIT_TABLES)
    parts = []
    for link in LINKS:
        r = orphan_rows(tables[link.parent], tables[link.child], link.key)
        parts.append(
            r.select(
                F.lit(link.child).alias("child_table"),
                F.lit(link.parent).alias("parent_table"),
                F.lit(link.key).alias("key_column"),
                "n_rows", "n_orphan_rows", "n_orphan_keys",
            )
        )
    return _union(parts)


ORPHAN_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{lk.child}' AS child_table, '{lk.parent}' AS parent_table, '{lk.key}' AS key_column,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE c.{lk.key} IS NULL OR c.{lk.key} NOT IN
                        (SELECT {lk.key} FROM {lk.parent} WHERE {lk.key} IS NOT NULL)) AS n_orphan_rows,
       COUNT(DISTINCT c.{lk.key}) FILTER (WHERE c.{lk.key} NOT IN
                        (SELECT {lk.key} FROM {lk.parent} WHERE {lk.key} IS NOT NULL)) AS n_orphan_keys
FROM {lk.child} c"""
    for lk in LINKS
)


def unmatched_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents with no child rows for each link: the rows the feature joins fill with zeros."""
    tables = read_tables(spark, data_dir, CREDIT_TABLES)
    parts = []
    for link in LINKS:
        r = unmatched_parents(tables[link.parent], tables[link.child], link.key)
        parts.append(
            r.select(
                F.lit(link.parent).alias("parent_table"),
                F.lit(link.child).alias("child_table"),
                F.lit(link.key).alias("key_column"),
                "n_parents", "n_without_children",
            )
        )
    return _union(parts)


UNMATCHED_APPLICANTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{lk.parent}' AS parent_table, '{lk.child}' AS child_table, '{lk.key}' AS key_column,
       COUNT(*) AS n_parents,
       COUNT(*) FILTER (WHERE p.{lk.key} IS NULL OR p.{lk.key} NOT IN
                        (SELECT {lk.key} FROM {lk.child} WHERE {lk.key} IS NOT NULL)) AS n_without_children
FROM {lk.parent} p"""
    for lk in LINKS
)


# ---------------------------------------------------------------- ties among latest rows

# Table, key and order column of each latest-row selection.
LATEST_ORDERS = (
    (BUREAU_BALANCE, BUREAU_KEY, "months_balance"),
    (POS_CASH, PREVIOUS_KEY, "months_balance"),
    (CREDIT_CARD, PREVIOUS_KEY, "months_balance"),
    (PREVIOUS, APPLICANT_KEY, "days_decision"),
    (BUREAU, APPLICANT_KEY, "days_credit"),
)


def tied_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest rows tie; ties multiply joined rows and weight later averages."""
    parts = []
    for t, key, order in LATEST_ORDERS:
        df = read_table(spark, data_dir, t).select(key, order).where(F.col(key).isNotNull())
        r = tied_latest(df, key, order)
        parts.append(
            r.select(
                F.lit(t).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("latest_value").cast("int").alias("latest_value"),
                "n_tied_rows",
            )
        )
    return _union(parts)


TIED_LATEST_ROWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, x.{key}::BIGINT AS key_value, m.mx::INTEGER AS latest_value,
       COUNT(*) AS n_tied_rows
FROM {t} x JOIN (SELECT {key}, max({order}) AS mx FROM {t} WHERE {key} IS NOT NULL GROUP BY {key}) m
  ON x.{key} = m.{key} AND x.{order} = m.mx
GROUP BY x.{key}, m.mx HAVING COUNT(*) >= 2"""
    for t, key, order in LATEST_ORDERS
)


# ---------------------------------------------------------------- schema check

# Columns each raw table must have before any feature job runs.
REQUIRED_COLUMNS = {
    APPLICATION: ["sk_id_curr", "target", "flag_work_phone", "region_rating_client"]
    + [f"flag_document_{i}" for i in range(2, 22)],
    BUREAU: ["sk_id_curr", "sk_id_bureau", "days_credit", "days_credit_update"],
    BUREAU_BALANCE: ["sk_id_bureau", "months_balance"],
    PREVIOUS: ["sk_id_prev", "sk_id_curr", "days_decision", "name_contract_status"],
    POS_CASH: ["sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd", "sk_dpd_def", "name_contract_status"],
    CREDIT_CARD: ["sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd", "sk_dpd_def", "name_contract_status"],
    INSTALLMENTS: [
        "sk_id_prev", "sk_id_curr", "days_instalment", "days_entry_payment", "amt_instalment", "amt_payment",
    ],
}


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each required column with its type and null count; fails when one is missing."""
    tables = read_tables(spark, data_dir, CREDIT_TABLES)
    return schema_report(spark, tables, REQUIRED_COLUMNS, fail=True)


def _schema_sql() -> str:
    req = ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)
    counts = " UNION ALL ".join(
        f"""
SELECT '{t}' AS table_name, column_name, (__n - n_nonnull) AS n_null
FROM (UNPIVOT (SELECT COUNT(*) AS __n, COUNT(COLUMNS(*)) FROM {t})
      ON COLUMNS(* EXCLUDE (__n)) INTO NAME column_name VALUE n_nonnull)"""
        for t in REQUIRED_COLUMNS
    )
    return f"""
WITH req(table_name, column_name) AS (VALUES {req}),
cols AS (SELECT table_name, column_name,
                CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                               WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                               ELSE lower(data_type) END AS data_type
         FROM information_schema.columns),
nulls AS ({counts})
SELECT r.table_name, r.column_name, c.column_name IS NOT NULL AS present, c.data_type, n.n_null
FROM req r
LEFT JOIN cols c ON c.table_name = r.table_name AND lower(c.column_name) = r.column_name
LEFT JOIN nulls n ON n.table_name = r.table_name AND lower(n.column_name) = r.column_name"""


INPUT_SCHEMA_CHECK_SQL = _schema_sql()


# ---------------------------------------------------------------- CSV round trip


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a headered CSV folder and read it back with inferred types. Nulls and
    text, including blanks, commas, quotes and case, come back exactly."""
    write_csv(df, path, mode)
    return read_csv(spark, path, multi_line=True)


def csv_round_trip_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bureau table after a write to and a read from a headered CSV folder."""
    path = join(run_dir(spark, "csv-round-trip"), BUREAU)
    return csv_round_trip(spark, read_table(spark, data_dir, BUREAU), path, mode="overwrite")


CSV_ROUND_TRIP_BUREAU_SQL = """
SELECT sk_id_curr::INTEGER AS sk_id_curr, sk_id_bureau::INTEGER AS sk_id_bureau, credit_active,
       credit_currency, days_credit, credit_day_overdue, days_credit_enddate, days_enddate_fact,
       amt_credit_max_overdue, cnt_credit_prolong, amt_credit_sum, amt_credit_sum_debt,
       amt_credit_sum_limit, amt_credit_sum_overdue, credit_type, days_credit_update, amt_annuity
FROM bureau
"""


# ---------------------------------------------------------------- redundant columns


def applicant_column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of numeric applicant columns moves together, to find redundant ones."""
    app = read_table(spark, data_dir, APPLICATION)
    kinds = {f.name: f.dataType for f in app.schema.fields}
    numeric = [c for c in feature_columns(app, APPLICANT_KEY, LABEL) if is_integral(kinds[c]) or is_fractional(kinds[c])]
    return correlations(app, numeric)
