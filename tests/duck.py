"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables.

Rows are matched as multisets. Doubles compare with a relative tolerance,
because the engines sum and evaluate trigonometric functions in different
orders and may differ in the last bits.
"""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import duckdb

TABLES = ["met_obs", "mp_samples", "mp_particles", "osu_readings", "platforms", "legs", "upload_lines"]
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def flatten(v):
    """Nested values as a flat tuple; timestamps in naive UTC."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return (v.astimezone(datetime.timezone.utc).replace(tzinfo=None),)
    if isinstance(v, dict):
        return tuple(x for item in v.values() for x in flatten(item))
    if hasattr(v, "asDict"):
        return tuple(x for item in v for x in flatten(item))
    if isinstance(v, (list, tuple)):
        return tuple(x for item in v for x in flatten(item)) + (len(v),)
    return (v,)


def _split(row):
    flat = tuple(x for v in row for x in flatten(v))
    exact = tuple("NaN" if isinstance(x, float) and math.isnan(x) else (None if isinstance(x, float) else x) for x in flat)
    floats = tuple(x for x in flat if isinstance(x, float) and not math.isnan(x))
    return repr(exact), floats


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def same_multiset(got_rows, want_rows) -> bool:
    """Equal multisets of rows: exact on everything but doubles, doubles within tolerance."""
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in got_rows:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in want_rows:
        k, f = _split(r)
        groups_b[k].append(f)
    if groups_a.keys() != groups_b.keys():
        return False
    for k in groups_a:
        a, b = sorted(groups_a[k]), sorted(groups_b[k])
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False
    return True


def assert_same(df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == cols
    got = df.collect()
    assert len(got) == len(expected)
    assert same_multiset(got, expected)
