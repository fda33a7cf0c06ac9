"""Drift forecast and barometer bias against plain loops and reference SQL."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from seagrid.operators import calibration, drift
from tests.conftest import data_root
from tests.duck import duck_rows


def test_forecast_equals_moving_amounts_step_by_step(spark):
    rng = random.Random(2)
    cells = [(float(a), float(b)) for a in range(4) for b in range(4)]
    moves = {c: [rng.choice(cells) for _ in range(rng.randrange(4))] for c in cells[:12]}
    rows = []
    for c, ends in moves.items():
        rows += [(c, e, ends.count(e) / len(ends)) for e in set(ends)]
    start = {c: rng.random() * 10 for c in rng.sample(cells, 9)} | {(80.0, 1.0): 5.0, (81.0, 1.0): 0.0}
    amounts = dict(start)
    for _ in range(12):
        moved = defaultdict(float)
        for c, x in amounts.items():
            for e in moves.get(c) or [c]:
                moved[e] += x / len(moves.get(c) or [c])
        amounts = moved
    cell = "struct<lat: double, lon: double>"
    got = drift.forecast_drift(
        spark.createDataFrame(list(start.items()), f"cell {cell}, amount double"),
        spark.createDataFrame(rows, f"from_cell {cell}, to_cell {cell}, share double"),
        steps=12,
    ).collect()
    want = {c: (start.get(c, 0.0), amounts.get(c, 0.0)) for c in {*start, *amounts}}
    want = {c: v for c, v in want.items() if max(v) > 0}
    assert {(r.cell_lat, r.cell_lon) for r in got} == set(want)
    assert all((r.start_amount, r.end_amount) == pytest.approx(want[r.cell_lat, r.cell_lon]) for r in got)


def test_buoys_move_by_their_last_position_of_a_day(spark):
    rows = [
        (1, "D1", "2022-01-01 01:00", "2022-01-01", 1.0, 1.0),
        (2, "D1", "2022-01-01 09:00", "2022-01-01", 2.4, 1.0),
        (3, "D1", "2022-01-11 23:00", "2022-01-11", 3.0, 1.0),
        (3, "D1", "2022-01-11 23:00", "2022-01-12", 4.0, 1.0),
        (4, "D1", "2022-01-12 23:00", "2022-01-12", 9.0, 1.0),
        (5, "B1", "2022-01-01 01:00", "2022-01-01", 1.0, 1.0),
        (6, "B1", "2022-01-11 01:00", "2022-01-11", 1.0, 1.0),
    ]
    met = spark.createDataFrame(rows, "obs_id long, platform_code string, t string, r string, LAT double, LONG double")
    met = met.selectExpr("obs_id", "platform_code", "CAST(t AS timestamp) obs_time", "CAST(r AS timestamp) received_at", "LAT", "LONG")
    platforms = spark.createDataFrame([("D1", "drifter"), ("B1", "race_boat")], "platform_code string, platform_type string")
    got = drift.buoy_moves(met, platforms).collect()
    assert [(tuple(r.from_cell), tuple(r.to_cell), r.share) for r in got] == [((2.0, 1.0), (4.0, 1.0), 1.0)]


def test_totals_stay_equal_on_the_tables(spark, sf001):
    got = drift.forecast_microplastic_drift_job(spark, sf001).collect()
    assert math.isclose(sum(r.start_amount for r in got), sum(r.end_amount for r in got), rel_tol=1e-9)
    assert sum(r.start_amount for r in got) > 0


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_pressure_bias_equals_comparing_platforms(spark, sf):
    columns, rows = duck_rows(data_root(sf), calibration.PLATFORM_PRESSURE_BIAS_SQL)
    got = calibration.platform_pressure_bias_job(spark, data_root(sf))
    assert got.columns == columns
    want = {r[0]: r[1:] for r in rows}
    found = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(found[p] == pytest.approx(want[p], abs=1e-7) for p in want)
