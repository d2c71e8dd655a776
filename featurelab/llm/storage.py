"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts the lineage: when an executor is lost, later steps read the table again
instead of repeating what came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.workspace import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet into a new folder of the shared checkpoint folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which its owner sizes to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def documents(spark, data_dir: str) -> DataFrame:
    """The documents of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
