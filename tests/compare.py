"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    got = rows_of(df)
    assert df.columns == cols
    a, b = Counter(got), Counter(expected)
    assert a == b, f"only in Spark: {list((a - b).elements())[:3]}; only in SQL: {list((b - a).elements())[:3]}"
