"""Jobs that prepare the history tables: which latest rows need merging, and clean copies.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL`` constants state the same
result in SQL over views named like the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import quote
from featurelab.operators.history import latest
from featurelab.plans.features import BUREAU_WITH_LATEST_BALANCE_SQL
from featurelab.plans.recipe import LATEST_BY
from featurelab.sources.tables import (
    APPLICANT_KEY,
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_KEY,
    CREDIT_CARD,
    INSTALLMENTS,
    POS_CASH,
    PREVIOUS,
    PREVIOUS_KEY,
    read_table,
    read_tables,
)
from featurelab.workspace import join, run_dir, saved

HISTORY_TABLES = (BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)


def _merged_loans(tables: dict[str, DataFrame], source: str, loan: str, children: tuple[str, ...]) -> DataFrame:
    """A row for each latest loan row and combination of its children's latest rows.

    Only row counts are joined; the combinations are written out at the end.
    """
    out = latest(tables[source], *LATEST_BY[source]).select(APPLICANT_KEY, loan, F.lit(1).cast("bigint").alias("times"))
    for child in children:
        found = latest(tables[child], *LATEST_BY[child]).groupBy(loan).agg(F.count("*").alias("found"))
        times = F.col("times") * F.coalesce("found", F.lit(1))
        out = out.join(found, loan, "left").select(APPLICANT_KEY, loan, times.alias("times"))
    rows = out.groupBy(F.col(APPLICANT_KEY).alias("owner")).agg(F.sum("times").alias("n_rows"))
    return out.join(rows, F.col(APPLICANT_KEY).eqNullSafe(F.col("owner"))).select(
        F.lit(source).alias("source"),
        APPLICANT_KEY,
        F.col(loan).alias("loan_id"),
        "n_rows",
        F.when(F.col("n_rows") > 1, "repeated").otherwise("unique").alias("part"),
        F.explode(F.expr("sequence(1, times)")).alias("time"),
    ).drop("time")


def repeated_applicant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest credit and loan rows, joined to their latest balances, by whether their applicant has
    several (``part`` is ``repeated``: they must be merged) or one (``unique``: it passes on)."""
    tables = {n: read_table(spark, data_dir, n).select(*{*LATEST_BY[n][1], *keys}) for n, keys in {
        BUREAU: (APPLICANT_KEY, BUREAU_KEY),
        BUREAU_BALANCE: (BUREAU_KEY,),
        PREVIOUS: (APPLICANT_KEY, PREVIOUS_KEY),
        POS_CASH: (PREVIOUS_KEY,),
        CREDIT_CARD: (PREVIOUS_KEY,),
    }.items()}
    credits = _merged_loans(tables, BUREAU, BUREAU_KEY, (BUREAU_BALANCE,))
    return credits.union(_merged_loans(tables, PREVIOUS, PREVIOUS_KEY, (POS_CASH, CREDIT_CARD)))


def _top_sql(table: str, key: str, order: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY {order} = max({order}) OVER (PARTITION BY {key}))"


REPEATED_APPLICANT_ROWS_SQL = f"""
WITH credits AS ({BUREAU_WITH_LATEST_BALANCE_SQL}),
newest AS (SELECT * FROM credits QUALIFY days_credit = max(days_credit) OVER (PARTITION BY sk_id_curr)),
r AS (
  SELECT 'bureau' AS source, sk_id_curr, sk_id_bureau AS loan_id
  FROM {_top_sql("newest", "sk_id_curr", "days_credit_update")}
  UNION ALL
  SELECT 'previous_application', p.sk_id_curr, p.sk_id_prev
  FROM {_top_sql("previous_application", "sk_id_curr", "days_decision")} p
  LEFT JOIN {_top_sql("pos_cash_balance", "sk_id_prev", "months_balance")} c ON c.sk_id_prev = p.sk_id_prev
  LEFT JOIN {_top_sql("credit_card_balance", "sk_id_prev", "months_balance")} d ON d.sk_id_prev = p.sk_id_prev)
SELECT *, COUNT(*) OVER (PARTITION BY source, sk_id_curr) AS n_rows,
       CASE WHEN COUNT(*) OVER (PARTITION BY source, sk_id_curr) > 1 THEN 'repeated' ELSE 'unique' END AS part
FROM r
"""


def _sorted_out(df: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """Distinct rows of a table with ``__copies`` and ``__known``: whether their owner exists.

    Owners meet one row per distinct row, and each key once, so repeated rows cost nothing there.
    """
    rows = df.groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count("*").alias("__copies"))
    owners = owners.select(F.col(key).alias("__owner")).where("__owner IS NOT NULL").distinct()
    known = F.col("__owner").isNotNull().alias("__known")
    return rows.join(owners, F.col(key) == F.col("__owner"), "left").select(*rows.columns, known)


def clean_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write clean copies of the history tables and, apart from them, the rows set aside.

    Clean rows go to ``<out_dir>/clean/<table>.parquet``. Rows that lead to no applicant, and all but
    one of equal rows, go to ``<out_dir>/aside/<table>.parquet`` with ``table_name`` and ``reason``
    (``orphan`` or ``repeat``). Returns the counts per table.
    """
    owners = {BUREAU: (APPLICATION, APPLICANT_KEY), PREVIOUS: (APPLICATION, APPLICANT_KEY), BUREAU_BALANCE: (BUREAU, BUREAU_KEY)}
    owners |= {n: (PREVIOUS, PREVIOUS_KEY) for n in (POS_CASH, CREDIT_CARD, INSTALLMENTS)}
    # Parents come first, so that their clean rows tell which children lead to an applicant.
    order = sorted(HISTORY_TABLES, key=lambda n: owners[n][0] != APPLICATION)
    clean, reports = {APPLICATION: tables[APPLICATION]}, []
    for name in order:
        parent, key = owners[name]
        rows = saved(_sorted_out(tables[name], clean[parent], key), f"sorted-{name}")
        columns = [quote(c) for c in tables[name].columns]
        clean[name] = rows.where("__known").select(*columns)
        clean[name].write.parquet(join(out_dir, "clean", f"{name}.parquet"))
        extra = rows.selectExpr(
            *columns, f"'{name}' AS table_name", "IF(__known, 'repeat', 'orphan') AS reason",
            "__copies - CAST(__known AS INT) AS __times",
        ).where("__times > 0")
        extra = extra.withColumn("__time", F.explode(F.expr("sequence(1, __times)"))).drop("__time", "__times")
        extra.write.parquet(join(out_dir, "aside", f"{name}.parquet"))
        reports.append(rows.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(__copies), 0) AS n_rows",
            "coalesce(sum(IF(__known, 0, __copies)), 0) AS n_orphans",
            "coalesce(sum(IF(__known, __copies - 1, 0)), 0) AS n_repeats",
            "count_if(__known) AS n_clean",
        ))
    return reduce(DataFrame.union, reports)


def clean_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copies of the six history tables under the session's checkpoint folder, and how many
    rows of each were set aside as orphans or repeats."""
    return clean_tables(read_tables(spark, data_dir, (APPLICATION, *HISTORY_TABLES)), run_dir(spark, "history"))


def _clean_sql(table: str, known: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS n_rows,
       (SELECT COUNT(*) FROM {table}) - COUNT(*) AS n_orphans,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} WHERE {known})) AS n_repeats,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} WHERE {known})) AS n_clean
FROM {table} WHERE {known}"""


_OWNED = "coalesce(sk_id_curr IN (SELECT sk_id_curr FROM application_train WHERE sk_id_curr IS NOT NULL), false)"


def _through_sql(parent: str, key: str) -> str:
    return f"coalesce({key} IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL AND {_OWNED}), false)"


CLEAN_HISTORY_TABLES_SQL = " UNION ALL ".join(
    [_clean_sql(t, _OWNED) for t in (BUREAU, PREVIOUS)]
    + [_clean_sql(BUREAU_BALANCE, _through_sql(BUREAU, BUREAU_KEY))]
    + [_clean_sql(t, _through_sql(PREVIOUS, PREVIOUS_KEY)) for t in (POS_CASH, CREDIT_CARD, INSTALLMENTS)]
)
