"""Integer codes for string categories, fitted on whole tables.

Per column, distinct non-null values are ranked by row count, descending, ties by value in
binary (byte) order; codes run 0, 1, 2, ... in that order. A null, and any value unseen at fit
time, gets code k, the column's number of distinct values. Values compare exactly, so case and
blank variants are separate categories.

Fitting is one grouping per table over all its string columns at once (unpivoted to
``(column_name, category)`` and partially aggregated) and one distributed sort that numbers the
categories, however many tables and columns there are. The dictionary has one row per category
and is written once, a folder per column; encoding joins it column by column, and Spark picks each
join from the size of that column's files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import quote, sql_string, stack_expr, string_columns
from featurelab.workspace import exists, join, run_dir

DICTIONARY_SCHEMA = "table_name string, column_name string, category string, code int, n_rows bigint"


def fit_dictionaries(frames: dict) -> DataFrame:
    """Code dictionaries of several tables at once: ``frames`` maps a table name to
    ``(DataFrame, string columns)``.

    One row per ``(table, column, value)`` plus one row per column for null (``category``
    null, code k, ``n_rows`` the null count, possibly 0). Columns: ``table_name,
    column_name, category, code, n_rows``.

    Values are counted by a partially aggregated grouping. Ranking needs no window: all
    ``(table, column, value)`` counts are numbered by one distributed sort (``row_ranks``), and
    a value's code is its number minus the first number of its column, so a column with very
    many values is never ranked in one task.
    """
    from featurelab.operators.ranking import row_ranks

    spark = None
    parts, names = [], []
    for table, (df, cols) in frames.items():
        spark = df.sparkSession
        cols = list(cols)
        if not cols:
            continue
        names += [(table, c) for c in cols]
        parts.append(
            df.selectExpr(stack_expr([(sql_string(c), quote(c)) for c in cols], ("column_name", "category")))
            .groupBy("column_name", "category")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "category", "n_rows")
        )
    if not parts:
        return spark.createDataFrame([], DICTIONARY_SCHEMA) if spark else None
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    ranked = row_ranks(
        counts.where(F.col("category").isNotNull()),
        [F.asc("table_name"), F.asc("column_name"), F.desc("n_rows"), F.asc("category")],
        out="__rank",
    )
    firsts = ranked.groupBy("table_name", "column_name").agg(
        F.min("__rank").alias("__first"), F.count(F.lit(1)).cast("int").alias("k")
    )
    # One row per column: small by construction.
    coded = ranked.join(F.broadcast(firsts), ["table_name", "column_name"]).select(
        "table_name", "column_name", "category",
        (F.col("__rank") - F.col("__first")).cast("int").alias("code"), "n_rows",
    )
    nulls = counts.where(F.col("category").isNull()).select(
        "table_name", "column_name", F.col("n_rows").alias("n_null")
    )
    all_cols = spark.createDataFrame(names, "table_name string, column_name string")
    null_rows = (
        all_cols.join(firsts, ["table_name", "column_name"], "left")
        .join(nulls, ["table_name", "column_name"], "left")
        .select(
            "table_name", "column_name",
            F.lit(None).cast("string").alias("category"),
            F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("code"),
            F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )
    return coded.unionByName(null_rows)


def fit_dictionary(df: DataFrame, table_name: str, cols=None) -> DataFrame:
    """The code dictionary of one table's string columns (see ``fit_dictionaries``)."""
    cols = string_columns(df) if cols is None else list(cols)
    if not cols:
        return df.sparkSession.createDataFrame([], DICTIONARY_SCHEMA)
    return fit_dictionaries({table_name: (df, cols)})


def _write_dictionary(frames: dict, path: str) -> None:
    """Write the dictionaries of ``frames`` with a folder for each column, numbered in order."""
    names = [(table, c, i) for i, (table, c) in enumerate((t, c) for t, (_, cols) in frames.items() for c in cols)]
    dictionary = fit_dictionaries(frames)
    folders = dictionary.sparkSession.createDataFrame(names, "table_name string, column_name string, part int")
    dictionary.join(F.broadcast(folders), ["table_name", "column_name"]).write.partitionBy("part").parquet(path)


@dataclass(frozen=True)
class CategoryCodes:
    """A fitted dictionary for some string columns of one table."""

    dictionary: DataFrame | None
    columns: list[str]
    # Per column, the code of null and of values that the fitted table did not have.
    missing: dict[str, int]
    # Per column, the folder of its part of the dictionary.
    folders: dict[str, str]
    suffix: str = "_indexed"

    @classmethod
    def fit(cls, df: DataFrame, table_name: str = "t", cols=None, suffix: str = "_indexed") -> "CategoryCodes":
        cols = string_columns(df) if cols is None else list(cols)
        return cls.fit_tables({table_name: (df, cols)}, suffix)[table_name]

    @classmethod
    def fit_tables(cls, frames: dict, suffix: str = "_indexed", path: str | None = None) -> dict[str, "CategoryCodes"]:
        """Codes of several tables, given as for ``fit_dictionaries``, from one written dictionary.

        The dictionary goes to ``path``, from which ``load`` gives the same codes again, or to a new
        folder under the checkpoint root.
        """
        codes = {name: cls(None, [], {}, {}, suffix) for name in frames}
        if not any(cols for _, cols in frames.values()):
            return codes
        spark = next(df for df, _ in frames.values()).sparkSession
        path = path or run_dir(spark, "dictionary")
        _write_dictionary(frames, path)
        return codes | cls.load(spark, path, suffix)

    @classmethod
    def load(cls, spark: SparkSession, path: str, suffix: str = "_indexed") -> dict[str, "CategoryCodes"]:
        """The codes that ``fit_tables`` wrote to ``path``, for each table that has any."""
        if not exists(spark, path):
            return {}
        names = [c.split()[0] for c in DICTIONARY_SCHEMA.split(", ")]
        dictionary = spark.read.schema(f"{DICTIONARY_SCHEMA}, part int").parquet(path)
        tables: dict[str, dict[str, tuple[int, str]]] = {}
        # One row per column reaches the driver.
        for r in sorted(dictionary.where("category IS NULL").collect(), key=lambda r: r["part"]):
            tables.setdefault(r["table_name"], {})[r["column_name"]] = (r["code"], join(path, f"part={r['part']}"))
        return {
            name: cls(
                dictionary.where(F.col("table_name") == name).select(names),
                list(cols),
                {c: code for c, (code, _) in cols.items()},
                {c: folder for c, (_, folder) in cols.items()},
                suffix,
            )
            for name, cols in tables.items()
        }

    def code_columns(self) -> list[str]:
        return [c + self.suffix for c in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each string column ``c`` by an int column ``c + suffix`` appended at the end.

        A column is joined with its own folder alone, so the size of one column's dictionary does not
        change how the others are joined.
        """
        out = df
        for i, c in enumerate(self.columns):
            codes = df.sparkSession.read.schema("category string, code int").parquet(self.folders[c]).where("category IS NOT NULL")
            codes = codes.select(F.col("category").alias(f"__value_{i}"), F.col("code").alias(f"__code_{i}"))
            out = out.join(codes, F.col(quote(c)) == F.col(f"__value_{i}"), "left")
        return out.select(
            *[F.col(quote(c)) for c in df.columns if c not in self.columns],
            *[
                F.coalesce(F.col(f"__code_{i}"), F.lit(self.missing[c])).alias(c + self.suffix)
                for i, c in enumerate(self.columns)
            ],
        )
