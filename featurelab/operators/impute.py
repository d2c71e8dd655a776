"""Fill missing feature values by column role.

Key and label are never touched. For every other column the first matching rule wins:

1. a category code column gets the column's largest code present (``max``);
2. an integral column of the entity table gets its most frequent value, ties to the smallest
   (``mode``);
3. any other entity-table column gets its mean (``mean``);
4. a column joined from a child table gets 0 (``zero``): no child row means nothing happened.

All statistics ignore nulls; a column without any non-null value falls back to 0. Largest values
and means come from one aggregation over the whole table, modes from counts per column and value.
NaN values are filled like nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from featurelab.functions.columns import is_integral, quote, sql_string, stack_expr


def fill_rules(df: DataFrame, key: str, label: str | None, code_cols, entity_cols) -> dict[str, str]:
    """The rule of every feature column, in table order."""
    code_cols, entity_cols = set(code_cols), set(entity_cols)
    rules = {}
    for f in df.schema.fields:
        if f.name in (key, label):
            continue
        if f.name in code_cols:
            rules[f.name] = "max"
        elif f.name in entity_cols:
            rules[f.name] = "mode" if is_integral(f.dataType) else "mean"
        else:
            rules[f.name] = "zero"
    return rules


def fill_values(df: DataFrame, key: str, label: str | None, code_cols, entity_cols) -> DataFrame:
    """One row per feature: ``feature, rule, fill_value`` (double)."""
    rules = fill_rules(df, key, label, code_cols, entity_cols)
    if not rules:
        return df.sparkSession.createDataFrame([], "feature string, rule string, fill_value double")
    agg = {"max": "max({})", "mean": "avg({})"}
    place = {c: f"__f_{i}" for i, (c, r) in enumerate(rules.items()) if r in agg}
    stats = [f"CAST({agg[rules[c]].format(quote(c))} AS DOUBLE) AS {name}" for c, name in place.items()]
    rows = [(sql_string(c), sql_string(r), place.get(c, "CAST(NULL AS DOUBLE)")) for c, r in rules.items()]
    found = df.selectExpr("count(1) AS __n", *stats).selectExpr(stack_expr(rows, ("feature", "rule", "value")))
    if "mode" in rules.values():
        modes = most_frequent(df, [c for c, r in rules.items() if r == "mode"])
        found = found.join(modes, "feature", "left").withColumn("value", F.coalesce("value", "mode"))
    return found.select("feature", "rule", F.coalesce("value", F.lit(0.0)).alias("fill_value"))


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """The most frequent non-null value of integral columns, ties to the smallest: ``feature, mode``.

    Columns without any value are absent. Values are counted per column before and after the
    shuffle, so no task holds all values of a column.
    """
    long = df.selectExpr(stack_expr([(sql_string(c), f"CAST({quote(c)} AS BIGINT)") for c in cols], ("feature", "v")))
    counts = long.where("v IS NOT NULL").groupBy("feature", "v").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "v"))["v"]
    return counts.groupBy("feature").agg(best.cast("double").alias("mode"))


def impute(df: DataFrame, fills: DataFrame | dict) -> DataFrame:
    """Fill nulls (and NaN in floating columns) from a ``fill_values`` table or a dict.

    The fill table has one row per column, so collecting it is bounded by the table's width.
    A fractional fill for an integral column is truncated, as a cast would.
    """
    if isinstance(fills, DataFrame):
        fills = {r["feature"]: r["fill_value"] for r in fills.select("feature", "fill_value").collect()}
    out = []
    for f in df.schema.fields:
        c = quote(f.name)
        if f.name not in fills:
            out.append(c)
            continue
        v = f"CAST({sql_string(repr(float(fills[f.name])))} AS DOUBLE)"
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = f"nanvl({c}, NULL)"
        out.append(f"coalesce({c}, CAST({v} AS {f.dataType.simpleString()})) AS {quote(f.name)}")
    return df.selectExpr(*out)
