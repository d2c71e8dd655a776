"""Jobs over whole histories: when instalments were settled, totals over all credits and loans, and
saved history features that are brought up to date as rows arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.history import latest
from featurelab.plans.features import (
    MISSED_PAYMENT_COUNTS_SQL,
    bureau_summary,
    feature_table,
    previous_loan_summary,
)
from featurelab.plans.recipe import missed_counts
from featurelab.sources.csv import write_csv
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

# ---------------------------------------------------------------- settled instalments

INSTALMENT = [PREVIOUS_KEY, "num_instalment_version", "num_instalment_number", "days_instalment", "amt_instalment"]
#: Payments that fall short by less than this settle an instalment.
TOLERANCE = 0.005


def settle_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: its number of payments, their sum, the day on which they reached the
    amount due (null if never) and ``missed``, 1 unless that day came in time.

    Equal rows count once. A row without an amount is no payment; one without a day adds to the number
    and the sum only. Payments are summed per day before they are ordered, so an instalment brings at
    most one row per calendar day to the running sum, however many payments it has.
    """
    known = {c: F.when(~F.isnan(c), F.col(c)) for c in ("amt_payment", "days_entry_payment")}
    days = (
        payments.withColumns(known)
        .distinct()
        .groupBy(*INSTALMENT, "days_entry_payment")
        .agg(F.count("amt_payment").alias("n"), F.sum("amt_payment").alias("paid"))
    )
    day = F.col("days_entry_payment")
    so_far = F.sum(F.when(day.isNotNull(), F.col("paid"))).over(Window.partitionBy(*INSTALMENT).orderBy(day))
    # Rounding keeps the order in which payments were added from deciding.
    settles = day.isNotNull() & (F.col("n") > 0) & (F.round(F.col("amt_instalment") - so_far, 6) < TOLERANCE)
    return (
        days.withColumn("settles", settles)
        .groupBy(*INSTALMENT)
        .agg(
            F.sum("n").alias("n_payments"),
            F.coalesce(F.sum("paid"), F.lit(0.0)).alias("amt_paid"),
            F.min(F.when(F.col("settles"), day)).alias("days_settled"),
        )
        .withColumn("missed", F.when(F.col("days_settled") <= F.col("days_instalment"), 0).otherwise(1))
    )


def instalment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each instalment was settled, so that part payments made in time don't count as missed."""
    return settle_instalments(read_table(spark, data_dir, INSTALLMENTS))


_INSTALMENT_SQL = ", ".join(INSTALMENT)

INSTALMENT_SETTLEMENT_SQL = f"""
WITH p AS (SELECT DISTINCT * REPLACE (
             CASE WHEN NOT isnan(amt_payment) THEN amt_payment END AS amt_payment,
             CASE WHEN NOT isnan(days_entry_payment) THEN days_entry_payment END AS days_entry_payment)
           FROM installments_payments),
r AS (SELECT *, SUM(CASE WHEN days_entry_payment IS NOT NULL THEN amt_payment END)
                  OVER (PARTITION BY {_INSTALMENT_SQL} ORDER BY days_entry_payment) AS so_far
      FROM p),
s AS (SELECT {_INSTALMENT_SQL}, COUNT(amt_payment) AS n_payments, COALESCE(SUM(amt_payment), 0) AS amt_paid,
             MIN(days_entry_payment) FILTER (WHERE amt_payment IS NOT NULL
                                             AND round(amt_instalment - so_far, 6) < {TOLERANCE}) AS days_settled
      FROM r GROUP BY {_INSTALMENT_SQL})
SELECT *, CASE WHEN days_settled <= days_instalment THEN 0 ELSE 1 END AS missed FROM s
"""

# ---------------------------------------------------------------- totals over whole histories

TOTALS = ["n_credits", "total_overdue", "n_arrears_months", "n_loans", "n_missed_payments", "max_days_past_due"]


def history_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per applicant with any credit or loan: the ``TOTALS`` over all of them, null where there is nothing.

    Monthly and payment rows are reduced to one row per credit or loan before they meet its applicant.
    """
    in_arrears = tables[BUREAU_BALANCE].where(F.col("status").isin("1", "2", "3", "4", "5"))
    months = in_arrears.select(BUREAU_KEY, "months_balance").distinct().groupBy(BUREAU_KEY).agg(F.count("*").alias("months"))
    credits = (
        tables[BUREAU]
        .groupBy(APPLICANT_KEY, BUREAU_KEY)
        .agg(F.count("*").alias("n"), F.sum("amt_credit_sum_overdue").alias("overdue"))
        .join(months, BUREAU_KEY, "left")
        .groupBy(APPLICANT_KEY)
        .agg(F.sum("n").alias("n_credits"), F.sum("overdue").alias("total_overdue"), F.sum("months").alias("n_arrears_months"))
    )
    balances = [tables[n].select(PREVIOUS_KEY, "sk_dpd") for n in (POS_CASH, CREDIT_CARD)]
    past_due = reduce(DataFrame.unionByName, balances).groupBy(PREVIOUS_KEY).agg(F.max("sk_dpd").alias("past_due"))
    loans = (
        tables[PREVIOUS]
        .groupBy(APPLICANT_KEY, PREVIOUS_KEY)
        .agg(F.count("*").alias("n"))
        .join(missed_counts(tables[INSTALLMENTS], "missed"), PREVIOUS_KEY, "left")
        .join(past_due, PREVIOUS_KEY, "left")
        .groupBy(APPLICANT_KEY)
        .agg(
            F.sum("n").alias("n_loans"),
            F.sum("missed").alias("n_missed_payments"),
            F.max("past_due").cast("int").alias("max_days_past_due"),
        )
    )
    return credits.join(loans, APPLICANT_KEY, "full").select(APPLICANT_KEY, *TOTALS)


def whole_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's totals over all credits and loans, 0 where there are none.

    They are also added to the feature table, which otherwise holds only the latest rows, and written
    with it as a headered CSV folder for the sampling stage.
    """
    totals = saved(history_totals(read_tables(spark, data_dir)), "history_totals")

    def with_totals(rows: DataFrame) -> DataFrame:
        return rows.join(totals, APPLICANT_KEY, "left").fillna(0, TOTALS)

    path = join(run_dir(spark, "features"), "with_history")
    write_csv(with_totals(feature_table(spark, data_dir)), path)
    return with_totals(read_table(spark, data_dir, APPLICATION).select(APPLICANT_KEY))


WHOLE_HISTORY_FEATURES_SQL = f"""
WITH m AS (SELECT sk_id_bureau, COUNT(DISTINCT months_balance) AS months FROM bureau_balance
           WHERE status IN ('1', '2', '3', '4', '5') GROUP BY ALL),
a AS (SELECT sk_id_curr, SUM(months) AS n_arrears_months
      FROM (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau) JOIN m USING (sk_id_bureau) GROUP BY ALL),
c AS (SELECT sk_id_curr, COUNT(*) AS n_credits, SUM(amt_credit_sum_overdue) AS total_overdue FROM bureau GROUP BY ALL),
d AS (SELECT sk_id_prev, sk_dpd FROM pos_cash_balance UNION ALL SELECT sk_id_prev, sk_dpd FROM credit_card_balance),
n AS (SELECT sk_id_curr, COUNT(*) AS n_loans FROM previous_application GROUP BY ALL),
l AS (SELECT DISTINCT sk_id_curr, sk_id_prev FROM previous_application),
p AS (SELECT sk_id_curr, SUM(num_missed_payments) AS n_missed_payments
      FROM l JOIN ({MISSED_PAYMENT_COUNTS_SQL}) USING (sk_id_prev) GROUP BY ALL),
x AS (SELECT sk_id_curr, MAX(sk_dpd) AS max_days_past_due FROM l JOIN d USING (sk_id_prev) GROUP BY ALL)
SELECT sk_id_curr, {", ".join(f"COALESCE({t}, 0) AS {t}" for t in TOTALS)}
FROM application_train LEFT JOIN c USING (sk_id_curr) LEFT JOIN a USING (sk_id_curr) LEFT JOIN n USING (sk_id_curr)
LEFT JOIN p USING (sk_id_curr) LEFT JOIN x USING (sk_id_curr)
"""

# ---------------------------------------------------------------- features kept up to date

#: Tables whose rows belong to an applicant by a credit's or a loan's id, the one that names the applicant first.
FAMILIES = {BUREAU_KEY: (BUREAU, BUREAU_BALANCE), PREVIOUS_KEY: (PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)}


def history_features(tables: dict[str, DataFrame]) -> DataFrame:
    """The bureau and previous-loan features of every applicant with a credit or a loan."""
    owners = [tables[names[0]].select(APPLICANT_KEY) for names in FAMILIES.values()]
    credits = bureau_summary(tables[BUREAU], tables[BUREAU_BALANCE])
    loans = previous_loan_summary(*(tables[n] for n in FAMILIES[PREVIOUS_KEY]))
    return reduce(DataFrame.unionByName, owners).distinct().join(credits, APPLICANT_KEY, "left").join(loans, APPLICANT_KEY, "left")


def save_history_features(tables: dict[str, DataFrame], path: str) -> None:
    """Start a saved feature table: a folder with one part per update, this being part 0."""
    history_features(tables).write.parquet(join(path, "update=0"))


def touched_applicants(tables: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Applicants with a credit or loan that any new row belongs to; ``tables`` hold all rows."""
    found = []
    for key, names in FAMILIES.items():
        ids = reduce(DataFrame.unionByName, [new[n].select(key) for n in names]).distinct()
        found.append(tables[names[0]].join(ids, key, "left_semi").select(APPLICANT_KEY))
    return reduce(DataFrame.unionByName, found).distinct()


def refresh_history_features(earlier: dict[str, DataFrame], new: dict[str, DataFrame], path: str, update: int) -> None:
    """Bring a saved feature table up to date with new rows.

    Features are computed again only for the applicants the new rows concern, from all their rows, and
    written as one more part of the table; readers take each applicant's last part. A repeated
    ``update`` is an error, as its folder exists.
    """
    every = {n: earlier[n].unionByName(new[n]) for n in earlier}
    touched = saved(touched_applicants(every, new), "touched")
    concerned = {}
    for key, (owner, *others) in FAMILIES.items():
        concerned[owner] = every[owner].join(touched, APPLICANT_KEY, "left_semi")
        ids = saved(concerned[owner].select(key).distinct(), "concerned")
        concerned |= {n: every[n].join(ids, key, "left_semi") for n in others}
    history_features(concerned).write.parquet(join(path, f"update={update}"))


def read_history_features(spark: SparkSession, path: str) -> DataFrame:
    """The saved features, one row per applicant, with the number of the ``update`` that wrote it."""
    return latest(spark.read.parquet(path), APPLICANT_KEY, "update")
