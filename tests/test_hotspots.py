"""Hotspots of samples. Positions are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from seagrid.operators.hotspots import sample_hotspots
from seagrid.operators.positions import filter_valid_positions
from seagrid.sources import tables

SCHEMA = "sample_id bigint, Latitude double, Longitude double, particles_per_m3 double"


def expected(points):
    """Groups of sample ids per hotspot, by comparing every cell with every other one."""
    cell = {i: (round(la), round(lo)) for i, la, lo, _ in points}
    n = Counter(cell.values())

    def touch(a, b):
        turn = abs(a[1] - b[1]) % 360
        return abs(a[0] - b[0]) <= 1 and min(turn, 360 - turn) <= 1

    near = {c: sum(n[d] for d in n if touch(c, d)) for c in n}
    density = {c: near[c] / math.cos(math.radians(c[0])) for c in n}
    average = sum(n[c] * density[c] for c in n) / sum(n.values())
    dense, groups = {c for c in n if near[c] >= 3 and density[c] >= average}, []
    while dense:
        group, todo = set(), [dense.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            reached = {c for c in dense if touch(at, c)}
            dense -= reached
            todo += reached
        groups.append(frozenset(i for i, c in cell.items() if c in group))
    return set(groups)


def test_hotspots_match_a_search_over_all_cells(spark):
    rnd = random.Random(4)
    spots = [(40.2, 179.9, 60), (-20.1, 30.0, 40), (5.0, -60.0, 30)]
    points = [(la + rnd.gauss(0, 1), (lo + rnd.gauss(0, 1) + 180) % 360 - 180, 5.0) for la, lo, n in spots for _ in range(n)]
    points += [(rnd.uniform(-70, 70), rnd.uniform(-179, 179), None) for _ in range(80)] + [(88.0, 10.0, float("nan"))]
    points = [(i, *p) for i, p in enumerate(points)]
    rows = sample_hotspots(spark.createDataFrame([*points, (999, None, 1.0, 1.0), (998, 95.0, 1.0, 1.0)], SCHEMA)).collect()
    assert len(rows) == len(points)
    found = {}
    for r in rows:
        found.setdefault(r.cluster_id, []).append(r)
    assert {r.sample_id for r in found[None]} >= {len(points) - 1}
    assert all(r.centre_lat is None and r.distance_to_centre_nm is None for r in found.pop(None))
    assert {frozenset(r.sample_id for r in group) for group in found.values()} == expected(points)
    sizes = [len(found[i]) for i in sorted(found)]
    assert sizes == sorted(sizes, reverse=True) == [found[i][0].cluster_samples for i in sorted(found)]
    first = found[1][0]
    assert abs(first.centre_lat - 40.2) < 1 and 180 - abs(first.centre_lon) < 1 and first.cluster_mean_particles_per_m3 == 5.0


def test_more_samples_in_the_same_places_give_the_same_hotspots(spark, odd):
    samples = tables.mp_samples(spark, odd)
    once = sample_hotspots(samples).collect()
    assert len(once) == filter_valid_positions(samples, "Latitude", "Longitude").count()
    twice = sample_hotspots(samples.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))).where("cluster_id IS NOT NULL")
    assert {r.sample_id for r in once if r.cluster_id} <= {r.sample_id for r in twice.collect()}


def test_no_samples_no_hotspots(spark):
    empty = sample_hotspots(spark.createDataFrame([], SCHEMA))
    lone = sample_hotspots(spark.createDataFrame([(1, 10.0, 10.0, 1.0)], SCHEMA))
    assert empty.count() == 0 and empty.dtypes == lone.dtypes
    assert [(r.sample_id, r.cluster_id) for r in lone.collect()] == [(1, None)]
