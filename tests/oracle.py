"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "airline", "airport", "leg", "airplane", "route_path", "flight", "person", "pilot",
    "passenger", "ticket", "change_requests", "result_rows",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    scols, srows = rows_of_spark(df)
    ocols, orows = rows_of_sql(con, sql)
    assert scols == ocols, f"columns differ: {scols} vs {ocols}"
    if srows != orows:
        only_spark = list((srows - orows).elements())[:5]
        only_sql = list((orows - srows).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(srows.values())} vs {sum(orows.values())}; "
            f"only in Spark {only_spark}; only in SQL {only_sql}"
        )
    return sum(srows.values())
