"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets. Values that are not floating point must be
equal; floating-point values may differ by a relative 1e-7 (different
summation orders), so rows are grouped by their other values and their floats
matched in sorted order.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import defaultdict

import duckdb

PROJECT_TABLES = ("flow_records", "traffic_stats", "captures", "flow_lines")
REL_TOL = 1e-7
ABS_TOL = 1e-9


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _split(v, floats: list):
    """The value with floats replaced by a marker; the floats are appended to ``floats``."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        floats.append(v + 0.0)
        return "<f>"
    if isinstance(v, (list, tuple)):
        return tuple(_split(x, floats) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _grouped(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        floats: list[float] = []
        key = tuple(_split(x, floats) for x in r)
        groups[key].append(tuple(floats))
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def diff(got_rows, want_rows) -> list[str]:
    got, want = _grouped(got_rows), _grouped(want_rows)
    problems = []
    for key in set(got) | set(want):
        g, w = got.get(key, []), want.get(key, [])
        if len(g) != len(w):
            problems.append(f"{key}: {len(g)} rows, expected {len(w)}")
        elif not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"{key}: floats {g[:2]} expected {w[:2]}")
    return problems


def assert_same(df, con, sql: str) -> None:
    cur = con.execute(sql)
    exp_names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert [n.lower() for n in df.columns] == [n.lower() for n in exp_names], (df.columns, exp_names)
    problems = diff([tuple(r) for r in df.collect()], want)
    assert not problems, f"{len(problems)} differences, e.g. {problems[:3]}"
