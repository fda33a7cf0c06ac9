"""Spread of drifters launched together. Positions are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from seagrid.operators import dispersion
from tests.conftest import data_root
from tests.duck import assert_same


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_spread_matches_pairwise_query(spark, sf):
    root = data_root(sf)
    assert_same(dispersion.drifter_dispersion_job(spark, root), root, dispersion.DRIFTER_DISPERSION_SQL)


def distance(a, b):
    (la, lo), (mu, nu) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((mu - la) / 2) ** 2 + math.cos(la) * math.cos(mu) * math.sin((nu - lo) / 2) ** 2
    return 2 * 3440.065 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_every_pair_counts_once_however_a_group_is_split(spark, block):
    rnd = random.Random(3)
    points = [(g, i, rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for g, n in ((1, 60), (2, 2), (3, 1)) for i in range(n)]
    points += [(2, 9, *points[60][2:])]
    table = spark.createDataFrame(points, "g int, member int, lat double, lon double")
    got = {r.g: r for r in dispersion.pair_distances(table, ["g"], "member", block).collect()}
    assert set(got) == {1, 2}
    for g, row in got.items():
        want = [distance(a, b) for a, b in combinations([p[2:] for p in points if p[0] == g], 2)]
        assert math.isclose(row.mean_distance_nm, sum(want) / len(want)) and math.isclose(row.max_distance_nm, max(want))


def test_no_drifters(spark):
    root = data_root("odd")
    met, platforms = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("met_obs", "platforms"))
    assert dispersion.drifter_dispersion(met, platforms.limit(0)).count() == 0
    alone = dispersion.drifter_dispersion(met.limit(0), platforms).collect()
    assert alone and all(r.n_drifters == 0 and r.mean_distance_nm is None for r in alone)
