"""Seeded pseudo-random numbers that depend on a row's key, not on partitioning.

``randomSplit`` and ``sample`` draw from a per-partition stream, so their choice changes when the
input is laid out differently. Hashing the seed, a per-use salt and the key instead gives each
row the same number on any layout, on any engine: the first eight hex digits of
``md5('<seed>:<salt>:<key>')`` read as an unsigned 32-bit integer and divided by 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def seeded_uniform(seed: int, salt: str, *keys: str) -> Column:
    """A number in [0, 1) fixed by the seed, the salt and the key columns of the row."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[F.col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def seeded_uniform_sql(seed: int, salt: str, key_sql: str) -> str:
    """The same number as DuckDB SQL, for oracle queries."""
    return (
        f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / {_TWO_POW_32})"
    )
