"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

PROJECT_TABLES = [
    "menu_lines",
    "basket_lines",
    "vote_lines",
    "friend_edges",
    "points",
    "point_sample",
    "ratings",
    "movies",
]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(df, sql: str, root: str, digits: int = 6):
    """Rows of ``df`` equal rows of ``sql`` as multisets, floats to ``digits``."""
    got_cols = df.columns
    got = [_norm(tuple(r), digits) for r in df.collect()]
    cols, want = duckdb_rows(sql, root)
    want = [_norm(tuple(r), digits) for r in want]
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
