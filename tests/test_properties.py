"""Properties of validation and snapping over generated coordinates."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seagrid.operators.audit import audit_removed_rows
from seagrid.operators.positions import enrich_with_grid, filter_valid_positions

coords = st.one_of(
    st.floats(min_value=-200, max_value=400, allow_nan=False, allow_infinity=False),
    st.sampled_from([90.0, -90.0, 180.0, -180.0, 2.5, -2.5, 0.25, -0.25, 1.45, -0.04, -999.0, float("nan"), float("inf")]),
    st.integers(min_value=-1800000, max_value=1800000).map(lambda i: i / 10000),
    st.none(),
)


def _half_up(x: float, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)) + 0.0


def _valid(lat, lon) -> bool:
    ok = lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
    return ok and -90 <= lat <= 90 and -180 <= lon <= 180


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=120))
def test_snapping_and_audit_properties(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    out = enrich_with_grid(filter_valid_positions(df, "lat", "lon"), "lat", "lon").collect()
    kept = {r["id"] for r in out}
    assert kept == {i for i, a, b in rows if _valid(a, b)}
    for r in out:
        assert (r["r_lat"], r["r_lon"]) == (_half_up(r["lat"], 0), _half_up(r["lon"], 0))
        assert (r["1r_lat"], r["1r_lon"]) == (_half_up(r["lat"], 1), _half_up(r["lon"], 1))
        assert all(r[c] != 0 or math.copysign(1.0, r[c]) > 0 for c in ("r_lat", "r_lon", "1r_lat", "1r_lon"))
    a = audit_removed_rows(df, "lat", "lon").first()
    assert a["kept_rows"] + a["removed_rows"] == a["total_rows"] == len(rows)
    assert a["kept_rows"] == len(kept)
