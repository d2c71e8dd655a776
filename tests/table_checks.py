"""Where the test tables are, DuckDB views over them, and comparisons of results."""

from __future__ import annotations

import math
import os
from decimal import Decimal

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = (
    "application_train", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "credit_card_balance", "installments_payments", "selection_log",
)


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def odd_dir() -> str | None:
    """The small copy of the tables with nulls, repeated rows and repeated keys, if present."""
    for cand in (os.path.join(DATA_ROOT, "odd"), os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")):
        if os.path.isdir(cand):
            return cand
    return None


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mism = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
