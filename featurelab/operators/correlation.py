"""Pearson correlations of all pairs of numeric columns, each over the rows where both have values.

Every batch of rows is reduced to one small matrix of sums per statistic, so the shuffle carries a
row per pair and task however many rows there are. Values are centred on their column's mean first,
which keeps the sums exact enough for columns far from zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import quote

_SUMS = ("n_rows", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_ENDS = ("low_a", "high_a", "low_b", "high_b")
#: Coefficients closer to zero than this are rounding noise.
NOISE = 1e-6


def _pair_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        x = frame.to_numpy(np.float64, na_value=np.nan)
        if not len(x):
            continue
        has = ~np.isnan(x)
        zeroed, one = np.where(has, x, 0.0), has.astype(np.float64)
        a, b = np.triu_indices(x.shape[1], 1)
        sums, squares = zeroed.T @ one, (zeroed**2).T @ one
        # low[i, j]: the smallest value of column i in rows where column j has one.
        low = np.stack([np.where(has & has[:, [j]], x, np.inf).min(axis=0) for j in range(x.shape[1])], axis=1)
        high = np.stack([np.where(has & has[:, [j]], x, -np.inf).max(axis=0) for j in range(x.shape[1])], axis=1)
        yield pd.DataFrame({
            "a": a, "b": b, "n_rows": (one.T @ one)[a, b], "sum_a": sums[a, b], "sum_b": sums[b, a],
            "squares_a": squares[a, b], "squares_b": squares[b, a], "products": (zeroed.T @ zeroed)[a, b],
            "low_a": low[a, b], "high_a": high[a, b], "low_b": low[b, a], "high_b": high[b, a],
        })


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per pair of columns: ``column_a, column_b`` (in binary order), ``n_rows, correlation``.

    Null and NaN don't count as values. ``correlation`` is null for fewer than two rows and where a
    column has a single distinct value in them.
    """
    cols = sorted(cols)
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], schema)
    values = df.select(*[F.nanvl(F.col(quote(c)).cast("double"), F.lit(None)).alias(f"v{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    centred = values.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in values.columns])
    parts = centred.mapInPandas(_pair_sums, "a int, b int, " + ", ".join(f"{c} double" for c in _SUMS + _ENDS))
    sums = parts.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        *[(F.min(c) if c.startswith("low") else F.max(c)).alias(c) for c in _ENDS],
    )
    pairs = [(i, j, cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    names = df.sparkSession.createDataFrame(pairs, "a int, b int, column_a string, column_b string")
    r = F.expr(
        "(n_rows * products - sum_a * sum_b)"
        " / sqrt((n_rows * squares_a - sum_a * sum_a) * (n_rows * squares_b - sum_b * sum_b))"
    )
    r = F.when(F.abs(r) < NOISE, 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    varied = (F.col("n_rows") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return names.join(sums, ["a", "b"], "left").select(
        "column_a", "column_b",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(varied, r).alias("correlation"),
    )
