"""Invented minority rows between real ones (SMOTE).

Each invented row lies on the line from a minority row to one of its nearest minority neighbours.
Neighbours are exact: rows are dealt into blocks, each pair of blocks is compared in one task by a
matrix product, and only the nearest few of each row leave it. So work grows with the square of the
minority class, while no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import feature_columns, quote
from featurelab.functions.random import seeded_uniform
from featurelab.operators.sampling import Balance, balance_of
from featurelab.workspace import saved

NEIGHBOURS = 5
#: Rows of a block, and distances that a task computes at once.
BLOCK_ROWS, DISTANCES = 16_384, 1 << 22
NEIGHBOUR_SALT, WEIGHT_SALT = "neighbour", "weight"


def _nearest(rows: np.ndarray, others: np.ndarray, ids: np.ndarray, other_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance and id of the ``k`` nearest others of each row, itself excluded."""
    squared = (others * others).sum(axis=1)
    found, at = [], []
    step = max(1, DISTANCES // len(others))
    for i in range(0, len(rows), step):
        part = rows[i : i + step]
        distance = np.maximum((part * part).sum(axis=1)[:, None] + squared - 2 * part @ others.T, 0)
        distance[ids[i : i + step, None] == other_ids] = np.inf
        near = np.argpartition(distance, k - 1, axis=1)[:, :k] if k < len(others) else np.tile(np.arange(len(others)), (len(part), 1))
        found.append(np.take_along_axis(distance, near, axis=1))
        at.append(other_ids[near])
    return np.concatenate(found), np.concatenate(at)


def _compare(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("row")
        ids, block = cell["row"].to_numpy(), cell["block"].to_numpy()
        vectors = cell["vector"].combine_chunks()
        vectors = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        low, high = (np.flatnonzero(block == cell[side][0].as_py()) for side in ("low", "high"))
        out = []
        for own, other in [(low, high)] if cell["low"][0] == cell["high"][0] else [(low, high), (high, low)]:
            if len(own) and len(other):
                distance, near = _nearest(vectors[own], vectors[other], ids[own], ids[other], k)
                real = np.isfinite(distance)
                row = np.repeat(ids[own], real.sum(axis=1))
                out.append(pa.table({"row": row, "distance": distance[real], "near": near[real]}))
        return pa.concat_tables(out) if out else pa.table({"row": ids[:0], "distance": np.zeros(0), "near": ids[:0]})

    return run


def nearest_rows(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For rows ``(row, vector)``, the ids of the ``k`` nearest others, nearest first: ``row, near``.

    ``row`` is a unique number and all vectors have the same length. If there are fewer others, all
    of them are returned.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = dealt.select("row", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = cells.groupBy("low", "high").applyInArrow(_compare(k), "row bigint, distance double, near bigint")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "near"))), 1, k)
    return found.groupBy("row").agg(nearest["near"].alias("near"))


def _scaled(rows: DataFrame, features: list[str]) -> DataFrame:
    """``(row, vector)``: the features that vary, centred and divided by their standard deviation."""
    spread = rows.agg(*[F.struct(F.avg(quote(c)), F.stddev_pop(quote(c))).alias(f"f{i}") for i, c in enumerate(features)]).first()
    varying = [(c, *spread[i]) for i, c in enumerate(features) if spread[i][1]]
    values = [(F.col(quote(c)) - F.lit(float(mean))) / F.lit(float(deviation)) for c, mean, deviation in varying]
    return rows.select(F.col("__row").alias("row"), F.array(*(values or [F.lit(0.0)])).alias("vector"))


def smote(table: DataFrame, key: str, label: str, seed: int = 0, neighbours: int = NEIGHBOURS, balance: Balance | None = None) -> DataFrame:
    """The labelled rows of a numeric table, and invented ones of the smaller class.

    Each row of the smaller class yields floor(larger / smaller) - 1 invented rows: it draws one of
    its nearest ``neighbours`` and a weight, and every feature becomes ``a + weight * (b - a)``.
    Features are compared by standard deviations within the class; constant ones don't count.

    Returns the columns of ``table``, features as doubles, with ``neighbour_id`` and ``weight``, which
    are null in real rows. Rows without a label of 0 or 1 go. Fails when a class is empty. A row that
    is alone in its class yields none.
    """
    b = (balance or balance_of(table, label)).check()
    features = feature_columns(table, key, label)
    rows = table.select(key, label, *[F.col(quote(c)).cast("double").alias(c) for c in features]).where(F.col(label).isin(0, 1))
    real = rows.withColumns({"neighbour_id": F.lit(None).cast(table.schema[key].dataType), "weight": F.lit(None).cast("double")})
    if b.factor < 2:
        return real
    smaller = saved(rows.where(F.col(label) == b.minority).withColumn("__row", F.monotonically_increasing_id()), "smaller_class")
    near = nearest_rows(_scaled(smaller, features), neighbours).withColumnsRenamed({"row": "__row", "near": "__near"})
    drawn = smaller.select("__row", key).join(near, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(b.factor - 1))))
    place = F.floor(seeded_uniform(seed, NEIGHBOUR_SALT, key, "__copy") * F.size("__near")).cast("int")
    drawn = drawn.select("__row", F.get("__near", place).alias("__near"), seeded_uniform(seed, WEIGHT_SALT, key, "__copy").alias("weight"))
    # Numbers stand for rows on both sides, so that the wide rows are joined only after the draw.
    other = smaller.select(F.col("__row").alias("__near"), F.col(key).alias("neighbour_id"), F.struct(*map(quote, features)).alias("__other"))
    pairs = smaller.join(drawn, "__row").join(other, "__near")
    between = [(F.col(quote(c)) + F.col("weight") * (F.col("__other")[c] - F.col(quote(c)))).alias(c) for c in features]
    return real.unionByName(pairs.select(key, label, *between, "neighbour_id", "weight"))
