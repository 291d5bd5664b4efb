"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import datetime

TABLES = ("obs_messages", "obs_store", "towns", "pop_messages", "demand_lines", "people")


def duckdb_result(tables_dir: str, sql: str):
    """Column names and rows (as Python values) of DuckDB SQL over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return [d[0] for d in cur.description], rows


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=10):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def rows_of_python(rows, digits=10):
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_df, tables_dir, sql, digits=10, ordered=False):
    """Spark rows equal DuckDB rows as multisets (or in order), floats to ``digits``."""
    columns, expected = duckdb_result(tables_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = rows_of_spark(spark_df, digits)
    want = rows_of_python(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
