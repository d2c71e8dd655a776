"""Column roles and row-level expressions shared by the operators.

Roles come from Spark data types, never from name patterns: integral columns are discrete
(summarised by their mode), fractional ones continuous (summarised by their mean), strings are
categories to be encoded.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def is_integral(dt: DataType) -> bool:
    return isinstance(dt, _INTEGRAL)


def is_fractional(dt: DataType) -> bool:
    return isinstance(dt, _FRACTIONAL)


def is_string(dt: DataType) -> bool:
    return isinstance(dt, StringType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def feature_columns(df: DataFrame, key: str, label: str | None = None, types=None) -> list[str]:
    """Every column except the key and the label, in table order, optionally of given types."""
    skip = {key, label}
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if types is not None and not isinstance(f.dataType, tuple(types)):
            continue
        out.append(f.name)
    return out


def combine_flags(cols: list[str]) -> Column:
    """Row-wise sum of flag columns; null when any input is null."""
    return reduce(add, [F.col(c) for c in cols])


def missed_payment(due_at: str, paid_at: str, amount_due: str, amount_paid: str) -> Column:
    """1 when a payment came after its due day or paid less than due, else 0.

    Comparisons are strict; a comparison with a null is not true, so a row with no payment day
    and no amount counts as not missed.
    """
    late = F.col(paid_at) > F.col(due_at)
    short = F.col(amount_due) > F.col(amount_paid)
    return F.when(late | short, F.lit(1)).otherwise(F.lit(0))


def suffix_collisions(right: DataFrame, taken, keys, suffix: str) -> DataFrame:
    """Rename right-side columns whose names are already taken, except the join keys."""
    taken = set(taken)
    keys = set(keys)
    return right.select(
        *[
            F.col(c).alias(c + suffix) if (c in taken and c not in keys) else F.col(c)
            for c in right.columns
        ]
    )


def tag_shared_columns(frames: dict[str, DataFrame], tags: dict[str, str], keys) -> dict[str, DataFrame]:
    """Give every column name that occurs in more than one frame the frame's tag as suffix.

    Used before joining sibling tables so that, for example, the month of a cash balance and
    the month of a card balance stay apart.
    """
    keys = set(keys)
    seen: dict[str, int] = {}
    for df in frames.values():
        for c in df.columns:
            if c not in keys:
                seen[c] = seen.get(c, 0) + 1
    out = {}
    for name, df in frames.items():
        tag = tags[name]
        out[name] = df.select(
            *[F.col(c).alias(c + tag) if seen.get(c, 0) > 1 else F.col(c) for c in df.columns]
        )
    return out


# Wide per-column work (one expression per column of a table) is written as SQL expression
# strings: a single call builds the whole projection, which keeps planning time flat as
# tables widen.


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack_expr(rows: list[tuple[str, ...]], names: tuple[str, ...]) -> str:
    """A ``stack`` generator turning one wide row into ``len(rows)`` rows of ``names``;
    each row is a tuple of SQL expressions."""
    body = ", ".join(e for row in rows for e in row)
    return f"stack({len(rows)}, {body}) AS ({', '.join(names)})"
