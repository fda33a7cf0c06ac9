"""Connected cell regions and track simplification against direct recursive versions."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from seagrid.operators import simplify
from seagrid.operators.grid import cell_key
from seagrid.operators.regions import connected_regions
from seagrid.operators.simplify import simplify_tracks
from seagrid.plans.workspace import materialize


def _bfs_regions(cells):
    cells = set(cells)

    def touch(a, b):
        dl = abs(a[1] - b[1]) % 360
        return abs(a[0] - b[0]) <= 1 and min(dl, 360 - dl) <= 1

    out = {}
    for c in sorted(cells):
        if c in out:
            continue
        comp, todo = {c}, [c]
        while todo:
            x = todo.pop()
            for y in cells:
                if y not in comp and touch(x, y):
                    comp.add(y)
                    todo.append(y)
        for y in comp:
            out[y] = min(comp)
    return out


def test_regions_wrap_the_antimeridian(spark):
    cells = [(10.0, 180.0), (10.0, -180.0), (11.0, -179.0), (10.0, 179.0), (-5.0, 0.0), (-6.0, 1.0), (-8.0, 1.0), (90.0, 0.0), (89.0, 1.0)]
    rnd = random.Random(1)
    cells += [(float(rnd.randint(-20, 20)), float(rnd.randint(-30, 30))) for _ in range(150)]
    cells = sorted(set(cells))
    df = spark.createDataFrame(cells, "cell_lat double, cell_lon double")
    df = df.withColumn("key", cell_key(F.col("cell_lat"), F.col("cell_lon"), 0))
    labelled = connected_regions(df)
    key_to_cell = {r["key"]: (r["cell_lat"], r["cell_lon"]) for r in df.collect()}
    got = {(r["cell_lat"], r["cell_lon"]): key_to_cell[r["label"]] for r in labelled.collect()}
    assert got == _bfs_regions(cells)
    assert got[(10.0, -180.0)] == got[(10.0, 180.0)] == got[(11.0, -179.0)] == got[(10.0, 179.0)]
    assert got[(-8.0, 1.0)] != got[(-5.0, 0.0)]


def _dp(points, tol):
    def dist(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        n = math.hypot(dx, dy)
        return math.hypot(p[0] - a[0], p[1] - a[1]) if n == 0 else abs(dx * (a[1] - p[1]) - (a[0] - p[0]) * dy) / n

    keep = {0, len(points) - 1}

    def rec(i, j):
        best, bi = -1.0, None
        for m in range(i + 1, j):
            d = dist(points[m], points[i], points[j])
            if d > best:
                best, bi = d, m
        if bi is not None and best > tol:
            keep.add(bi)
            rec(i, bi)
            rec(bi, j)

    rec(0, len(points) - 1)
    return keep


def _tracks(spark):
    rnd = random.Random(5)
    rows, expected = [], set()
    t0 = datetime.datetime(2022, 3, 1)
    for leg, boat, n in [(1, "RB-1", 300), (1, "RB-2", 1), (2, "RB-1", 2), (2, "RB-3", 120)]:
        x, y, pts = 0.0, 0.0, []
        for i in range(n):
            x += rnd.uniform(-0.05, 0.2)
            y += rnd.uniform(-0.1, 0.1)
            pts.append((round(x, 5), round(y, 5), 1000 * leg + i, t0 + datetime.timedelta(minutes=10 * i)))
        if n > 3:
            pts.append((pts[0][0], pts[0][1], 1000 * leg + n, t0 + datetime.timedelta(minutes=10 * n)))
        for k in _dp(pts, 0.05):
            expected.add((leg, boat, pts[k][2]))
        rows += [(leg, boat, p[2], p[3], p[0], p[1]) for p in pts]
    df = spark.createDataFrame(rows, "leg_no int, platform_code string, obs_id long, obs_time timestamp, x double, y double")
    return df, expected


def test_simplify_in_distributed_rounds(spark):
    df, expected = _tracks(spark)
    got = {(r["leg_no"], r["platform_code"], r["obs_id"]) for r in simplify_tracks(df, 0.05).collect()}
    assert got == expected


def test_simplify_keeps_the_same_points_wherever_segments_are_finished(spark):
    df, expected = _tracks(spark)
    for limit in (0, 50):
        got = {(r["leg_no"], r["platform_code"], r["obs_id"]) for r in simplify_tracks(df, 0.05, limit).collect()}
        assert got == expected


def test_simplify_needs_no_round_per_kept_point(spark, monkeypatch):
    written = []
    monkeypatch.setattr(simplify, "materialize", lambda df, purpose: written.append(purpose) or materialize(df, purpose))
    df, expected = _tracks(spark)
    assert simplify_tracks(df, 0.05).count() == len(expected)
    assert len(written) <= 4


def test_microplastic_regions_on_the_odd_tables(spark):
    from seagrid.operators.regions import OCCUPIED_MP_CELLS_SQL, cell_connected_regions_job
    from tests.conftest import data_root
    from tests.duck import duck_rows

    root = data_root("odd")
    out = cell_connected_regions_job(spark, root).collect()
    _, cells = duck_rows(root, OCCUPIED_MP_CELLS_SQL)
    got = {(r["cell_lat"], r["cell_lon"]): ((r["region_lat"], r["region_lon"]), r["region_cells"]) for r in out}
    assert set(got) == {(a + 0.0, b + 0.0) for a, b in cells}
    firsts = _bfs_regions(got)
    sizes = {}
    for c, f in firsts.items():
        sizes[f] = sizes.get(f, 0) + 1
    assert got == {c: (f, sizes[f]) for c, f in firsts.items()}
