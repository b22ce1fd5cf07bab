"""Compare a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ledgerlake.schemas import RAW_SCHEMAS

SHEETS = tuple(RAW_SCHEMAS)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SHEETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, dt.datetime):
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(normalise(v) for v in r) for r in actual] == [tuple(normalise(v) for v in r) for r in expected]
    else:
        a, e = as_bag(actual), as_bag(expected)
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        assert a == e, f"missing={missing} extra={extra}"
