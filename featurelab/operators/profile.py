"""Table profiling: null counts, sparse-column pruning, cardinality, exact copies, schema checks.

Every profile of a table is one aggregation over one scan, however wide the table: the
per-column counts are computed side by side and unpivoted afterwards, so the number of Spark
jobs does not grow with the number of columns.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from featurelab.functions.columns import quote, sql_string, stack_expr, string_columns

# Rows times columns that one task groups at once.
VALUES_PER_PART = 2_000_000


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, n_rows, n_null``. A NaN is not null.

    ``count(c)`` skips nulls, so rows minus it is the null count; one aggregation covers all
    columns and a ``stack`` turns the wide result into rows.
    """
    cols = df.columns
    wide = df.selectExpr("count(1) AS __n_rows", *[f"count({quote(c)}) AS __full_{i}" for i, c in enumerate(cols)])
    rows = [(sql_string(c), f"__n_rows - __full_{i}") for i, c in enumerate(cols)]
    return wide.selectExpr(
        f"{sql_string(table_name)} AS table_name", "__n_rows AS n_rows", stack_expr(rows, ("column_name", "n_null"))
    ).select("table_name", "column_name", "n_rows", "n_null")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts and null fractions of every column of every table.

    Columns: ``table_name, column_name, n_rows, n_null, null_fraction`` (null for an empty table).
    """
    prof = _union_all([null_counts(df, name) for name, df in tables.items()])
    return prof.withColumn(
        "null_fraction", F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double"))
    )


def sparse_report(df: DataFrame, table_name: str, threshold: float = 0.01, protect=()) -> DataFrame:
    """Columns whose null fraction is at least ``threshold`` (so exactly the threshold counts).

    Protected columns are never reported and an empty table reports nothing. Columns:
    ``table_name, column_name, null_fraction``.
    """
    prof = null_counts(df, table_name)
    frac = F.col("n_null").cast("double") / F.col("n_rows").cast("double")
    return prof.where(
        (F.col("n_rows") > 0)
        & (frac >= F.lit(threshold))
        & (~F.col("column_name").isin(list(protect)) if protect else F.lit(True))
    ).select("table_name", "column_name", frac.alias("null_fraction"))


def sparse_columns(df: DataFrame, threshold: float = 0.01, protect=()) -> list[str]:
    """Names of the columns ``drop_sparse`` removes; only one row per column reaches the driver."""
    rows = sparse_report(df, "t", threshold, protect).select("column_name").collect()
    return [r[0] for r in rows]


def drop_sparse(df: DataFrame, threshold: float = 0.01, protect=()) -> DataFrame:
    """Drop every column with at least ``threshold`` nulls, except protected ones."""
    return df.drop(*sparse_columns(df, threshold, protect))


def distinct_counts(df: DataFrame, table_name: str, cols=None, rsd: float | None = None) -> DataFrame:
    """Distinct non-null values of string columns. Columns: ``table_name, column_name,
    approx_distinct``; 0 for a column with no non-null value.

    By default the count is exact: all columns are unpivoted to ``(column_name, value)`` and
    grouped, partially aggregated before the shuffle, so the cost follows the number of
    distinct values rather than the number of rows. With ``rsd`` set, each column is instead
    estimated by a HyperLogLog++ sketch of that relative standard deviation, which moves only
    the sketches; that is the cheaper choice when columns hold free text with very many values.
    """
    spark = df.sparkSession
    cols = string_columns(df) if cols is None else list(cols)
    if not cols:
        return spark.createDataFrame([], "table_name string, column_name string, approx_distinct bigint")
    if rsd is not None:
        wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"__d_{i}") for i, c in enumerate(cols)])
        pairs = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"__d_{i}").cast("bigint").alias("approx_distinct"),
                )
                for i, c in enumerate(cols)
            ]
        )
        return wide.select(F.lit(table_name).alias("table_name"), F.inline(pairs))
    rows = [(sql_string(c), quote(c)) for c in cols]
    counts = (
        df.selectExpr(stack_expr(rows, ("column_name", "value")))
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )


def in_bounded_parts(df: DataFrame, by: list[str]) -> DataFrame:
    """The rows dealt by ``by`` to as many partitions as keep each near ``VALUES_PER_PART`` values.

    Grouping on ``by`` or more columns then needs no other shuffle, and a task's memory doesn't grow with
    the table. A table of one part stays as it is.
    """
    parts = math.ceil(df.count() * len(df.columns) / VALUES_PER_PART)
    return df.repartition(parts, *by) if parts > 1 else df


def copy_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct whole rows (nulls equal) and extra copies, as one row.

    Rows are grouped on all columns, in partitions of bounded size.
    """
    rows = in_bounded_parts(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__k"))
    total = rows.agg(
        F.coalesce(F.sum("__k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return total.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra_copies"),
    )


def schema_report(
    spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list[str]], fail: bool = True
) -> DataFrame:
    """Check that each table has the required columns; report their type and null count.

    One row per required ``(table_name, column_name)``: ``present`` (name matched ignoring case),
    ``data_type`` (Spark's simple type name) and ``n_null``, both null when absent. With ``fail``
    a missing table or column raises ``ValueError`` before any data is read.
    """
    missing = []
    parts = []
    meta_schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("present", StringType()),
            StructField("data_type", StringType()),
            StructField("actual", StringType()),
        ]
    )
    meta_rows = []
    for table, cols in required.items():
        df = tables.get(table)
        fields = {} if df is None else {f.name.lower(): f for f in df.schema.fields}
        for c in cols:
            f = fields.get(c.lower())
            if f is None:
                missing.append(f"{table}.{c}")
                meta_rows.append((table, c, "false", None, None))
            else:
                meta_rows.append((table, c, "true", f.dataType.simpleString(), f.name))
    if missing and fail:
        raise ValueError("required columns are missing: " + ", ".join(missing))
    meta = spark.createDataFrame(meta_rows, meta_schema)
    for table, cols in required.items():
        df = tables.get(table)
        if df is None:
            continue
        fields = {f.name.lower(): f.name for f in df.schema.fields}
        present = [(c, fields[c.lower()]) for c in cols if c.lower() in fields]
        if not present:
            continue
        wide = df.selectExpr("count(1) AS __rows", *[f"count({quote(a)}) AS __n_{i}" for i, (_, a) in enumerate(present)])
        rows = [(sql_string(c), f"__rows - __n_{i}") for i, (c, _) in enumerate(present)]
        parts.append(wide.selectExpr(f"{sql_string(table)} AS table_name", stack_expr(rows, ("column_name", "n_null"))))
    if parts:
        counts = _union_all(parts)
    else:
        counts = spark.createDataFrame([], StructType([
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("n_null", LongType()),
        ]))
    return meta.join(counts, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        (F.col("present") == F.lit("true")).alias("present"),
        "data_type",
        "n_null",
    )
