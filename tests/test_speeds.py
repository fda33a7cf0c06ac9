"""Speed quantiles per leg and boat against the ranks of all segment speeds."""

from __future__ import annotations

import math
from collections import defaultdict

from seagrid.operators import tracks
from seagrid.sources import tables


def test_quantiles_are_speeds_near_their_rank(spark, sf001):
    loaded = [t(spark, sf001) for t in (tables.met_obs, tables.platforms, tables.legs)]
    speeds = defaultdict(list)
    for r in tracks.leg_segments(*loaded).collect():
        speeds[r.leg_no, r.platform_code].append(r.v)
    got = tracks.boat_speed_quantiles_per_leg(*loaded).collect()
    assert {(r.leg_no, r.platform_code): r.n_segments for r in got} == {k: len(v) for k, v in speeds.items()}
    for r in got:
        own = sorted(speeds[r.leg_no, r.platform_code])
        for q, value in ((0.5, r.p50_kn), (0.9, r.p90_kn)):
            assert abs(own.index(value) + 1 - math.ceil(q * len(own))) <= max(0, 0.01 * len(own))
