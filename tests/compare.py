"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb

from tests.reading import add_classified

TABLES = [
    "trade_messages",
    "feed_lines",
    "inbox_files",
    "load_manifest",
    "rejection_log",
    "current_trades",
    "currency_codes",
]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    if re.search(r"\bclassified\b", sql):
        add_classified(con)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    cols, expected = duck_rows(sql, tables_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(map(_norm, r)) for r in got] == [tuple(map(_norm, r)) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
        missing = e - g
        extra = g - e
        assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
