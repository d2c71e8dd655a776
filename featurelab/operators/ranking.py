"""Gap-free global row numbers without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. Here
the rows are sorted with a range-partitioned distributed sort, tagged with their partition
and position inside it, and written once (a reliable checkpoint, so later reads see the same
layout). The only data that is brought together is one count per partition, from which each
partition's starting offset follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.workspace import checkpoint_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def row_ranks(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """``df`` with ``out`` = 1, 2, 3, ... following ``order`` (column expressions or names).

    The order must be total (break ties explicitly) for the numbering to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("__id"), _LOW_BITS)
    pos = F.col("__id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition: small by construction, so it is broadcast.
    ranked = tagged.withColumn("__part", part).withColumn("__pos", pos).join(
        F.broadcast(offsets), "__part"
    )
    cols = [c for c in df.columns]
    return ranked.select((F.col("__offset") + F.col("__pos") + 1).alias(out), *cols)
