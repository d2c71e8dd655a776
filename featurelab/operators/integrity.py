"""Referential checks between parent and child tables, and repeated period keys.

Child keys are first reduced to ``(key, rows)`` by a partially aggregated grouping, so a hot
key costs one row per input partition before any shuffle; only distinct keys meet the parent
keys in the anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.profile import in_bounded_parts


def orphan_rows(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row: ``n_rows`` (child rows), ``n_orphan_rows`` (null key or no parent with that
    key) and ``n_orphan_keys`` (distinct non-null child keys without a parent)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    # A null child key never matches, so it counts as orphaned.
    flagged = per_key.join(parents.withColumn("__has", F.lit(True)), key, "left")
    orphan = F.col("__has").isNull()
    return flagged.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count_if(orphan & F.col(key).isNotNull()).alias("n_orphan_keys"),
    )


def unmatched_parents(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row: ``n_parents`` (parent rows) and ``n_without_children`` (parent rows whose key
    equals no child key; a null parent key never matches)."""
    child_keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    flagged = parent.select(key).join(
        child_keys.withColumn("__has", F.lit(True)), key, "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("n_parents"),
        F.count_if(F.col("__has").isNull()).alias("n_without_children"),
    )


def repeated_keys(df: DataFrame, loan_col: str, period_col: str) -> DataFrame:
    """``(loan_id, months_balance)`` pairs held by more than one row, with ``n_rows`` and
    ``n_distinct_rows`` (distinct whole rows among them, nulls equal). Null pairs are ignored.

    Whole rows are counted first, then the counts of each pair are added up, both in partitions of
    bounded size that hold all rows of a pair.
    """
    keyed = df.where(F.col(loan_col).isNotNull() & F.col(period_col).isNotNull())
    rows = in_bounded_parts(keyed, [loan_col, period_col]).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    pairs = rows.groupBy(loan_col, period_col).agg(
        F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return pairs.where(F.col("n_rows") > 1).select(
        F.col(loan_col).cast("bigint").alias("loan_id"),
        F.col(period_col).alias("months_balance"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_distinct_rows",
    )
