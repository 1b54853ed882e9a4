"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import re

import duckdb

TABLES = [
    "api_responses", "repo_messages", "corpus_repos", "catalog_log", "star_requests",
    "rating_lines", "posts", "daily_dumps", "tracked_keywords", "request_stars",
]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, sql: str, base_dir: str, digits: int = 6) -> int:
    """Assert that ``df`` and ``sql`` give the same multiset of rows and column names."""
    cols, expected = duckdb_rows(sql, base_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in SQL: {sorted(ws - gs, key=str)[:5]}"
        )
    return len(got)
