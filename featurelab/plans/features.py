"""Feature-stage jobs over the credit tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame. ``*_SQL`` constants state
the same result in plain SQL over the tables (as views named like the tables); the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import missed_payment, quote, sql_string, stack_expr
from featurelab.operators.encode import DICTIONARY_SCHEMA
from featurelab.operators.history import attach, latest
from featurelab.operators.impute import fill_values
from featurelab.plans.recipe import (
    Recipe,
    assemble,
    build_features,
    bureau_block,
    document_total,
    latest_rows,
    missed_counts,
    previous_block,
    prune_and_fit,
)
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
    POS_CASH,
    PREVIOUS,
    PREVIOUS_KEY,
    PROTECTED_COLUMNS,
    PRUNED_TABLES,
    read_table,
    read_tables,
)
from featurelab.workspace import checkpoint_root, join, run_dir, saved


# ---------------------------------------------------------------- category codes


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries of every string column that survives pruning, in the six pruned
    tables: ``table_name, column_name, category, code, n_rows`` (one null row per column)."""
    tables, _, codes = prune_and_fit(read_tables(spark, data_dir, PRUNED_TABLES), Recipe())
    kept = [codes[n].dictionary for n in tables if n in codes and codes[n].columns]
    return reduce(lambda a, b: a.unionByName(b), kept, spark.createDataFrame([], DICTIONARY_SCHEMA))


def application_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant's code for every surviving string column: ``sk_id_curr, column_name, code``."""
    tables, _, codes = prune_and_fit(read_tables(spark, data_dir, (APPLICATION,)), Recipe())
    app, fitted = tables[APPLICATION], codes[APPLICATION]
    if not fitted.columns:
        return spark.createDataFrame([], f"{APPLICANT_KEY} bigint, column_name string, code int")
    wide = fitted.transform(app.select(APPLICANT_KEY, *fitted.columns))
    pairs = [(sql_string(c), quote(code)) for c, code in zip(fitted.columns, fitted.code_columns())]
    return wide.selectExpr(APPLICANT_KEY, stack_expr(pairs, ("column_name", "code")))


def application_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value that fills each missing applicant feature: ``feature, rule, fill_value``.

    Codes get their largest value present, integral columns their mode, others their mean.
    """
    tables, _, all_codes = prune_and_fit(read_tables(spark, data_dir, (APPLICATION,)), Recipe())
    codes = all_codes[APPLICATION]
    app = saved(codes.transform(tables[APPLICATION]), "applicants")
    entity = [c for c in app.columns if c not in (APPLICANT_KEY, LABEL)]
    return fill_values(app, APPLICANT_KEY, LABEL, codes.code_columns(), entity)


_FLAG_SUM_SQL = " + ".join(f"flag_document_{i}" for i in range(2, 22))
_FLAG_LIST_SQL = ", ".join(f"flag_document_{i}" for i in range(2, 22))


def _prepared_sql(table: str) -> str:
    """A table after the recipe's removals (and, for applicants, the document total)."""
    drops = Recipe().drop.get(table, [])
    if table == APPLICATION:
        return (
            f"(SELECT * EXCLUDE ({', '.join(drops)}, {_FLAG_LIST_SQL}), "
            f"CAST({_FLAG_SUM_SQL} AS INTEGER) AS flag_documents FROM {table})"
        )
    if drops:
        return f"(SELECT * EXCLUDE ({', '.join(drops)}) FROM {table})"
    return table


def _kept_columns_sql(table: str) -> str:
    """``(column_name, data_type, n_null)`` of the columns that survive pruning."""
    src = _prepared_sql(table)
    protected = ", ".join(f"'{c}'" for c in PROTECTED_COLUMNS + ("flag_documents",))
    return f"""
SELECT p.column_name, t.data_type, p.n_null FROM
  (SELECT column_name, __n AS n_rows, (__n - n_nonnull) AS n_null
   FROM (UNPIVOT (SELECT COUNT(*) AS __n, COUNT(COLUMNS(*)) FROM {src})
         ON COLUMNS(* EXCLUDE (__n)) INTO NAME column_name VALUE n_nonnull)) p
  JOIN (UNPIVOT (SELECT typeof(COLUMNS(*)) FROM {src} LIMIT 1)
        ON COLUMNS(*) INTO NAME column_name VALUE data_type) t USING (column_name)
WHERE NOT (p.n_rows > 0 AND p.n_null::DOUBLE / p.n_rows >= 0.01) OR p.column_name IN ({protected})"""


def _dictionary_sql(table: str) -> str:
    src = _prepared_sql(table)
    return f"""
SELECT * FROM (
WITH kept AS ({_kept_columns_sql(table)}),
strs AS (SELECT column_name, n_null FROM kept WHERE data_type = 'VARCHAR'),
vals AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {src})
         ON COLUMNS(*) INTO NAME column_name VALUE category),
counts AS (SELECT v.column_name, v.category, COUNT(*) AS n_rows
           FROM vals v JOIN strs s USING (column_name) GROUP BY ALL)
SELECT '{table}' AS table_name, column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category ASC) - 1
            AS INTEGER) AS code, n_rows
FROM counts
UNION ALL
SELECT '{table}', s.column_name, NULL,
       CAST((SELECT COUNT(*) FROM counts c WHERE c.column_name = s.column_name) AS INTEGER), s.n_null
FROM strs s)"""


CATEGORY_DICTIONARY_SQL = " UNION ALL ".join(_dictionary_sql(t) for t in PRUNED_TABLES)

APPLICATION_CATEGORY_CODES_SQL = f"""
WITH d AS ({_dictionary_sql(APPLICATION)}),
v AS (SELECT * FROM (SELECT sk_id_curr, CAST(COLUMNS(* EXCLUDE (sk_id_curr)) AS VARCHAR)
                     FROM application_train)
      UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr)))))
SELECT v.sk_id_curr, v.column_name, d.code
FROM v JOIN d ON d.column_name = v.column_name AND d.category IS NOT DISTINCT FROM v.category
"""

APPLICATION_FILL_VALUES_SQL = f"""
WITH kept AS ({_kept_columns_sql(APPLICATION)}),
feats AS (SELECT * FROM kept WHERE column_name NOT IN ('sk_id_curr', 'target')),
d AS ({_dictionary_sql(APPLICATION)}),
vals AS (UNPIVOT (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM {_prepared_sql(APPLICATION)})
         ON COLUMNS(*) INTO NAME column_name VALUE v),
counts AS (SELECT column_name, v, COUNT(*) AS c FROM vals GROUP BY ALL),
modes AS (SELECT column_name, v FROM (
            SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v ASC) AS r
            FROM counts) WHERE r = 1),
means AS (SELECT column_name, avg(v) AS v FROM vals GROUP BY column_name)
SELECT f.column_name || '_indexed' AS feature, 'max' AS rule,
       CAST(COALESCE((SELECT max(code) FROM d WHERE d.column_name = f.column_name
                      AND (d.category IS NOT NULL OR d.n_rows > 0)), 0) AS DOUBLE) AS fill_value
FROM feats f WHERE f.data_type = 'VARCHAR'
UNION ALL
SELECT f.column_name, 'mode', COALESCE(m.v, 0)::DOUBLE
FROM feats f LEFT JOIN modes m USING (column_name)
WHERE f.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
UNION ALL
SELECT f.column_name, 'mean', COALESCE(m.v, 0)::DOUBLE
FROM feats f LEFT JOIN means m USING (column_name)
WHERE f.data_type NOT IN ('VARCHAR', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
"""


# ---------------------------------------------------------------- row-level features


def document_flag_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents provided per applicant: the sum of the twenty document flags."""
    app = read_table(spark, data_dir, APPLICATION)
    out = document_total(app.select(APPLICANT_KEY, *Recipe().document_flags), Recipe())
    return out.select(APPLICANT_KEY, F.col("flag_documents").cast("int").alias("flag_documents"))


DOCUMENT_FLAG_TOTAL_SQL = (
    "SELECT sk_id_curr, CAST("
    + " + ".join(f"flag_document_{i}" for i in range(2, 22))
    + " AS INTEGER) AS flag_documents FROM application_train"
)


def missed_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row with ``missed_payment`` = 1 when late or short."""
    inst = read_table(spark, data_dir, INSTALLMENTS)
    return inst.select(
        PREVIOUS_KEY, "num_instalment_version", "num_instalment_number", "days_instalment",
        "days_entry_payment", "amt_instalment", "amt_payment",
        missed_payment("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment").alias(
            "missed_payment"
        ),
    )


MISSED_PAYMENT_FLAGS_SQL = """
SELECT sk_id_prev, num_instalment_version, num_instalment_number, days_instalment,
       days_entry_payment, amt_instalment, amt_payment,
       CASE WHEN days_entry_payment > days_instalment OR amt_instalment > amt_payment
            THEN 1 ELSE 0 END AS missed_payment
FROM installments_payments
"""


def missed_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or short payment rows and all payment rows per previous loan."""
    return missed_counts(read_table(spark, data_dir, INSTALLMENTS))


MISSED_PAYMENT_COUNTS_SQL = """
SELECT sk_id_prev,
       CAST(SUM(CASE WHEN days_entry_payment > days_instalment OR amt_instalment > amt_payment
                     THEN 1 ELSE 0 END) AS INTEGER) AS num_missed_payments,
       COUNT(*) AS n_payment_rows
FROM installments_payments
WHERE sk_id_prev IS NOT NULL
GROUP BY sk_id_prev
"""


# ---------------------------------------------------------------- latest rows


def latest_bureau_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bureau credit's most recent monthly status rows, ties kept."""
    bb = read_table(spark, data_dir, BUREAU_BALANCE).select(BUREAU_KEY, "months_balance", "status")
    return latest(bb, BUREAU_KEY, "months_balance")


def _latest_sql(table: str, key: str, order: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM {table} t
WHERE t.{order} = (SELECT max(s.{order}) FROM {table} s WHERE s.{key} IS NOT DISTINCT FROM t.{key})
"""


LATEST_BUREAU_BALANCE_SQL = _latest_sql(
    "bureau_balance", "sk_id_bureau", "months_balance", "sk_id_bureau, months_balance, status"
)


def latest_bureau_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's most recent bureau credits by credit day, then by last update day."""
    b = read_table(spark, data_dir, BUREAU).select(
        APPLICANT_KEY, BUREAU_KEY, "days_credit", "days_credit_update"
    )
    return latest(b, APPLICANT_KEY, ["days_credit", "days_credit_update"])


LATEST_BUREAU_CREDIT_SQL = """
WITH first_step AS (
  SELECT sk_id_curr, sk_id_bureau, days_credit, days_credit_update FROM bureau t
  WHERE t.days_credit = (SELECT max(s.days_credit) FROM bureau s
                         WHERE s.sk_id_curr IS NOT DISTINCT FROM t.sk_id_curr)
)
SELECT * FROM first_step t
WHERE t.days_credit_update = (SELECT max(s.days_credit_update) FROM first_step s
                              WHERE s.sk_id_curr IS NOT DISTINCT FROM t.sk_id_curr)
"""


def latest_previous_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's most recently decided previous applications, ties kept."""
    p = read_table(spark, data_dir, PREVIOUS).select(
        APPLICANT_KEY, PREVIOUS_KEY, "days_decision", "name_contract_status"
    )
    return latest(p, APPLICANT_KEY, "days_decision")


LATEST_PREVIOUS_APPLICATION_SQL = _latest_sql(
    "previous_application", "sk_id_curr", "days_decision",
    "sk_id_curr, sk_id_prev, days_decision, name_contract_status",
)


def latest_pos_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each previous cash loan's most recent monthly balance rows, with all their columns."""
    pos = read_table(spark, data_dir, POS_CASH)
    return latest(pos, PREVIOUS_KEY, "months_balance").select(
        PREVIOUS_KEY, APPLICANT_KEY, "months_balance", "cnt_instalment", "cnt_instalment_future",
        "name_contract_status", "sk_dpd", "sk_dpd_def",
    )


LATEST_POS_CASH_BALANCE_SQL = _latest_sql(
    "pos_cash_balance", "sk_id_prev", "months_balance",
    "sk_id_prev, sk_id_curr, months_balance, cnt_instalment, cnt_instalment_future, "
    "name_contract_status, sk_dpd, sk_dpd_def",
)


def latest_credit_card_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each previous card loan's most recent monthly balance rows."""
    cc = read_table(spark, data_dir, CREDIT_CARD)
    return latest(cc, PREVIOUS_KEY, "months_balance").select(
        PREVIOUS_KEY, "months_balance", "amt_balance", "amt_credit_limit_actual",
        "amt_payment_current", "name_contract_status", "sk_dpd", "sk_dpd_def",
    )


LATEST_CREDIT_CARD_BALANCE_SQL = _latest_sql(
    "credit_card_balance", "sk_id_prev", "months_balance",
    "sk_id_prev, months_balance, amt_balance, amt_credit_limit_actual, amt_payment_current, "
    "name_contract_status, sk_dpd, sk_dpd_def",
)


# ---------------------------------------------------------------- bureau block


def bureau_with_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bureau credit with its latest monthly status rows (one row with nulls if none)."""
    b = read_table(spark, data_dir, BUREAU).select(
        APPLICANT_KEY, BUREAU_KEY, "days_credit", "days_credit_update"
    )
    bal = latest_bureau_balance(spark, data_dir)
    return attach(b, bal, BUREAU_KEY).select(
        APPLICANT_KEY, BUREAU_KEY, "days_credit", "days_credit_update", "months_balance", "status"
    )


BUREAU_WITH_LATEST_BALANCE_SQL = f"""
WITH lb AS ({LATEST_BUREAU_BALANCE_SQL})
SELECT b.sk_id_curr, b.sk_id_bureau, b.days_credit, b.days_credit_update, lb.months_balance, lb.status
FROM bureau b LEFT JOIN lb ON b.sk_id_bureau = lb.sk_id_bureau
"""

BUREAU_FEATURE_COLUMNS = [
    "days_credit", "days_credit_update", "credit_day_overdue", "cnt_credit_prolong",
    "amt_credit_sum", "amt_credit_sum_overdue",
]


def bureau_summary(credits: DataFrame, balances: DataFrame) -> DataFrame:
    """Each applicant's latest bureau credits with their latest balance rows, averaged.

    Balance rows are summed per credit before they meet the credits, so a credit with very many
    rows is no hot spot.
    """
    credits = credits.select(APPLICANT_KEY, BUREAU_KEY, *BUREAU_FEATURE_COLUMNS)
    rows = latest_rows({BUREAU: credits, BUREAU_BALANCE: balances.select(BUREAU_KEY, "months_balance")})
    return bureau_block(rows[BUREAU], rows[BUREAU_BALANCE])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's external credit history in one row."""
    return bureau_summary(read_table(spark, data_dir, BUREAU), read_table(spark, data_dir, BUREAU_BALANCE))


BUREAU_FEATURES_SQL = f"""
WITH lb AS ({LATEST_BUREAU_BALANCE_SQL}),
j AS (SELECT b.*, lb.months_balance FROM bureau b LEFT JOIN lb ON b.sk_id_bureau = lb.sk_id_bureau),
s1 AS (SELECT * FROM j t WHERE t.days_credit =
        (SELECT max(days_credit) FROM j s WHERE s.sk_id_curr IS NOT DISTINCT FROM t.sk_id_curr)),
s2 AS (SELECT * FROM s1 t WHERE t.days_credit_update =
        (SELECT max(days_credit_update) FROM s1 s WHERE s.sk_id_curr IS NOT DISTINCT FROM t.sk_id_curr))
SELECT sk_id_curr,
       avg(days_credit)::DOUBLE AS days_credit, avg(days_credit_update)::DOUBLE AS days_credit_update,
       avg(credit_day_overdue)::DOUBLE AS credit_day_overdue,
       avg(cnt_credit_prolong)::DOUBLE AS cnt_credit_prolong,
       avg(amt_credit_sum)::DOUBLE AS amt_credit_sum,
       avg(amt_credit_sum_overdue)::DOUBLE AS amt_credit_sum_overdue,
       avg(months_balance)::DOUBLE AS months_balance
FROM s2 GROUP BY sk_id_curr
"""


# ---------------------------------------------------------------- previous-loan block


def previous_loan_summary(loans: DataFrame, cash: DataFrame, cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Each applicant's latest previous loans with their latest cash and card balance rows and
    missed payments, collapsed to one row: integral columns by mode, fractional by mean."""
    rows = latest_rows({
        PREVIOUS: loans.select(PREVIOUS_KEY, APPLICANT_KEY, "days_decision", "amt_credit", "amt_application"),
        POS_CASH: cash.select(PREVIOUS_KEY, "months_balance", "sk_dpd", "cnt_instalment_future"),
        CREDIT_CARD: cards.select(PREVIOUS_KEY, "months_balance", "sk_dpd"),
    })
    return previous_block(rows, payments, Recipe()).select(
        APPLICANT_KEY, "days_decision", "months_balance_pos_cash", "sk_dpd_pos_cash",
        "months_balance_credit_card", "sk_dpd_credit_card", "num_missed_payments",
        "amt_credit", "amt_application", "cnt_instalment_future",
    )


def previous_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's latest previous loans, with balances and missed payments, in one row."""
    return previous_loan_summary(*(read_table(spark, data_dir, n) for n in (PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)))


def _mode_sql(col: str) -> str:
    return f"""(SELECT m.v FROM (SELECT {col} AS v, count(*) AS c FROM j j2
              WHERE j2.sk_id_curr = g.sk_id_curr AND {col} IS NOT NULL GROUP BY {col}) m
              ORDER BY m.c DESC, m.v ASC LIMIT 1)"""


PREVIOUS_LOAN_FEATURES_SQL = f"""
WITH lp AS ({_latest_sql("previous_application", "sk_id_curr", "days_decision", "*")}),
pos AS ({_latest_sql("pos_cash_balance", "sk_id_prev", "months_balance", "*")}),
cc AS ({_latest_sql("credit_card_balance", "sk_id_prev", "months_balance", "*")}),
mc AS ({MISSED_PAYMENT_COUNTS_SQL}),
j AS (
  SELECT lp.sk_id_curr, lp.days_decision, lp.amt_credit, lp.amt_application,
         pos.months_balance AS months_balance_pos_cash, pos.sk_dpd AS sk_dpd_pos_cash,
         pos.cnt_instalment_future,
         cc.months_balance AS months_balance_credit_card, cc.sk_dpd AS sk_dpd_credit_card,
         mc.num_missed_payments
  FROM lp
  LEFT JOIN pos ON lp.sk_id_prev = pos.sk_id_prev
  LEFT JOIN cc ON lp.sk_id_prev = cc.sk_id_prev
  LEFT JOIN mc ON lp.sk_id_prev = mc.sk_id_prev
),
g AS (SELECT DISTINCT sk_id_curr FROM j)
SELECT g.sk_id_curr,
       CAST({_mode_sql("days_decision")} AS INTEGER) AS days_decision,
       CAST({_mode_sql("months_balance_pos_cash")} AS INTEGER) AS months_balance_pos_cash,
       CAST({_mode_sql("sk_dpd_pos_cash")} AS INTEGER) AS sk_dpd_pos_cash,
       CAST({_mode_sql("months_balance_credit_card")} AS INTEGER) AS months_balance_credit_card,
       CAST({_mode_sql("sk_dpd_credit_card")} AS INTEGER) AS sk_dpd_credit_card,
       CAST({_mode_sql("num_missed_payments")} AS INTEGER) AS num_missed_payments,
       (SELECT avg(amt_credit) FROM j j3 WHERE j3.sk_id_curr = g.sk_id_curr)::DOUBLE AS amt_credit,
       (SELECT avg(amt_application) FROM j j3 WHERE j3.sk_id_curr = g.sk_id_curr)::DOUBLE AS amt_application,
       (SELECT avg(cnt_instalment_future) FROM j j3 WHERE j3.sk_id_curr = g.sk_id_curr)::DOUBLE
         AS cnt_instalment_future
FROM g
"""


def applicant_latest_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: mean credit of their latest previous loans and the most frequent missed
    payment count among them (ties to the smallest); 0 when unknown. One row per applicant."""
    app = read_table(spark, data_dir, APPLICATION).select(APPLICANT_KEY, LABEL)
    prev = read_table(spark, data_dir, PREVIOUS).select(
        APPLICANT_KEY, PREVIOUS_KEY, "days_decision", "amt_credit"
    )
    inst = read_table(spark, data_dir, INSTALLMENTS).select(
        PREVIOUS_KEY, "days_instalment", "days_entry_payment", "amt_instalment", "amt_payment"
    )
    loans = latest(prev, APPLICANT_KEY, "days_decision").join(
        missed_counts(inst).select(PREVIOUS_KEY, "num_missed_payments"), PREVIOUS_KEY, "left"
    )
    per_applicant = loans.groupBy(APPLICANT_KEY).agg(
        F.avg("amt_credit").alias("prev_amt_credit"),
        F.mode("num_missed_payments", True).alias("num_missed_payments"),
    )
    return app.join(per_applicant, APPLICANT_KEY, "left").select(
        APPLICANT_KEY,
        LABEL,
        F.coalesce(F.col("prev_amt_credit"), F.lit(0.0)).cast("double").alias("prev_amt_credit"),
        F.coalesce(F.col("num_missed_payments"), F.lit(0)).cast("int").alias("num_missed_payments"),
    )


APPLICANT_LATEST_LOAN_SUMMARY_SQL = f"""
WITH lp AS ({_latest_sql("previous_application", "sk_id_curr", "days_decision", "*")}),
mc AS ({MISSED_PAYMENT_COUNTS_SQL}),
j AS (SELECT lp.sk_id_curr, lp.amt_credit, mc.num_missed_payments
      FROM lp LEFT JOIN mc ON lp.sk_id_prev = mc.sk_id_prev),
g AS (SELECT DISTINCT sk_id_curr FROM j),
s AS (
  SELECT g.sk_id_curr,
         (SELECT avg(amt_credit) FROM j j3 WHERE j3.sk_id_curr = g.sk_id_curr) AS prev_amt_credit,
         {_mode_sql("num_missed_payments")} AS num_missed_payments
  FROM g)
SELECT a.sk_id_curr, a.target,
       COALESCE(s.prev_amt_credit, 0)::DOUBLE AS prev_amt_credit,
       CAST(COALESCE(s.num_missed_payments, 0) AS INTEGER) AS num_missed_payments
FROM application_train a LEFT JOIN s ON a.sk_id_curr = s.sk_id_curr
"""


# ---------------------------------------------------------------- the feature table


def feature_table(spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()) -> DataFrame:
    """The filled feature table as a DataFrame (not written)."""
    checkpoint_root(spark)
    return build_features(read_tables(spark, data_dir, CREDIT_TABLES), recipe)


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and value that fill each column of the joined feature table, before filling:
    ``feature, rule, fill_value``. Codes take their largest value, applicant integral columns
    their mode, other applicant columns their mean, and columns joined from the history
    tables 0 (no history row means nothing happened)."""
    checkpoint_root(spark)
    ft = assemble(read_tables(spark, data_dir, CREDIT_TABLES))
    return fill_values(ft.joined, APPLICANT_KEY, LABEL, ft.code_columns, ft.entity_columns)


FEATURE_COLUMNS_SCHEMA = (
    "position int, column_name string, data_type string, source_table string, "
    "source_column string, role string, fill_rule string"
)


def feature_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the feature table, in order, with where it came from and how it is
    treated: ``position, column_name, data_type, source_table, source_column, role`` (key,
    label, code, applicant or joined) and ``fill_rule`` (null for the key and the label).

    Which columns exist depends on the data (pruning and dictionaries are fitted on the whole
    tables), so this is what the stages reading the table can rely on.
    """
    from featurelab.operators.impute import fill_rules

    checkpoint_root(spark)
    ft = assemble(read_tables(spark, data_dir, CREDIT_TABLES))
    rules = fill_rules(ft.joined, APPLICANT_KEY, LABEL, ft.code_columns, ft.entity_columns)
    codes, entity = set(ft.code_columns), set(ft.entity_columns)
    rows = []
    for i, f in enumerate(ft.joined.schema.fields, start=1):
        table, column = ft.sources[f.name]
        if f.name == APPLICANT_KEY:
            role = "key"
        elif f.name == LABEL:
            role = "label"
        elif f.name in codes:
            role = "code"
        elif f.name in entity:
            role = "applicant"
        else:
            role = "joined"
        rows.append((i, f.name, f.dataType.simpleString(), table, column, role, rules.get(f.name)))
    return spark.createDataFrame(rows, FEATURE_COLUMNS_SCHEMA)


def write_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str, recipe: Recipe = Recipe(), mode: str = "errorifexists"
) -> DataFrame:
    """Build the feature table, write it as a headered CSV folder and return it read back from
    that folder with its known schema. ``mode="overwrite"`` replaces an earlier folder."""
    df = feature_table(spark, data_dir, recipe)
    write_csv(df, out_dir, mode)
    return read_csv(spark, out_dir, df.schema)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """A feature table that an earlier run wrote; its columns are all numeric."""
    return read_csv(spark, path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven credit tables to one numeric, null-free feature row per applicant, written as a
    headered CSV folder under the session's checkpoint folder for the sampling stage."""
    return write_feature_table(spark, data_dir, join(run_dir(spark, "features"), "table"), mode="overwrite")

