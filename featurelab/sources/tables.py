"""The seven credit tables, their keys and the links the feature joins follow.

Tables are Parquet, one file or folder per table, named ``<table>.parquet`` inside a data
folder. Reading goes through ``spark.read.parquet`` so column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurelab.workspace import join

APPLICATION = "application_train"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
POS_CASH = "pos_cash_balance"
CREDIT_CARD = "credit_card_balance"
INSTALLMENTS = "installments_payments"
SELECTION_LOG = "selection_log"

# The seven input tables of the feature job, parent tables first.
CREDIT_TABLES = (APPLICATION, BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD, INSTALLMENTS)

# Tables whose sparse columns are pruned; installment payments are only counted, never pruned.
PRUNED_TABLES = (APPLICATION, BUREAU, BUREAU_BALANCE, PREVIOUS, POS_CASH, CREDIT_CARD)

APPLICANT_KEY = "sk_id_curr"
BUREAU_KEY = "sk_id_bureau"
PREVIOUS_KEY = "sk_id_prev"
LABEL = "target"

# Key columns (and the label) are never pruned, encoded, averaged or filled.
PROTECTED_COLUMNS = (APPLICANT_KEY, BUREAU_KEY, PREVIOUS_KEY, LABEL)


@dataclass(frozen=True)
class Link:
    """A parent-child relation used by the feature joins."""

    parent: str
    child: str
    key: str


# Every parent-child edge the feature joins walk, in the order they are joined.
LINKS = (
    Link(APPLICATION, BUREAU, APPLICANT_KEY),
    Link(BUREAU, BUREAU_BALANCE, BUREAU_KEY),
    Link(APPLICATION, PREVIOUS, APPLICANT_KEY),
    Link(PREVIOUS, POS_CASH, PREVIOUS_KEY),
    Link(PREVIOUS, CREDIT_CARD, PREVIOUS_KEY),
    Link(PREVIOUS, INSTALLMENTS, PREVIOUS_KEY),
)


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=CREDIT_TABLES) -> dict[str, DataFrame]:
    """Several tables of a data folder, by name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def import_csv_tables(
    spark: SparkSession, csv_dir: str, out_dir: str, names=CREDIT_TABLES, mode: str = "errorifexists"
) -> dict[str, str]:
    """Turn headered CSV files ``<csv_dir>/<table>.csv`` into the Parquet layout the jobs read:
    types are inferred, column names lower-cased, one ``<out_dir>/<table>.parquet`` folder per
    table. Returns the written paths by table.
    """
    from featurelab.sources.csv import read_csv

    out = {}
    for name in names:
        df = read_csv(spark, join(csv_dir, f"{name}.csv"))
        df = df.toDF(*[c.lower() for c in df.columns])
        path = table_path(out_dir, name)
        df.write.mode(mode).parquet(path)
        out[name] = path
    return out
