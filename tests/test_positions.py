"""Position checks and grid snapping on hand-built edge rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.operators.audit import audit_removed_rows
from seagrid.operators.positions import (
    enrich_with_grid,
    filter_latitude_range,
    filter_longitude_range,
    filter_valid_positions,
    in_bounding_box,
    invalid_position_reason,
    snap_to_degree,
    swap_coordinates,
)

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
NAN, INF = float("nan"), float("inf")

# id, lat, lon, expected (r_lat, r_lon, 1r_lat, 1r_lon) or None when the row is removed
EDGE_ROWS = [
    (1, 90.0, 180.0, (90.0, 180.0, 90.0, 180.0)),
    (2, -90.0, -180.0, (-90.0, -180.0, -90.0, -180.0)),
    (3, 90.0001, 0.0, None),
    (4, 0.0, -180.0001, None),
    (5, None, 10.0, None),
    (6, 10.0, None, None),
    (7, NAN, 0.0, None),
    (8, 0.0, INF, None),
    (9, -999.0, -999.0, None),
    (10, 2.5, -2.5, (3.0, -3.0, 2.5, -2.5)),
    (11, 0.25, -0.25, (0.0, 0.0, 0.3, -0.3)),
    (12, -0.04, -0.4, (0.0, 0.0, 0.0, -0.4)),
    (13, 1.45, 179.96, (1.0, 180.0, 1.5, 180.0)),
    (14, 1.45, -179.96, (1.0, -180.0, 1.5, -180.0)),
    (15, 0.0, 0.0, (0.0, 0.0, 0.0, 0.0)),
    (15, 0.0, 0.0, (0.0, 0.0, 0.0, 0.0)),
    (16, 10.0, 350.0, None),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame([r[:3] for r in EDGE_ROWS], SCHEMA)


def test_filter_and_snap_edge_rows(edges):
    out = enrich_with_grid(filter_valid_positions(edges, "lat", "lon"), "lat", "lon")
    got = sorted((r["id"], r["r_lat"], r["r_lon"], r["1r_lat"], r["1r_lon"]) for r in out.collect())
    want = sorted((r[0], *r[3]) for r in EDGE_ROWS if r[3] is not None)
    assert got == want


def test_no_negative_zero(edges):
    out = enrich_with_grid(filter_valid_positions(edges, "lat", "lon"), "lat", "lon")
    for r in out.collect():
        for c in ("r_lat", "r_lon", "1r_lat", "1r_lon"):
            assert math.copysign(1.0, r[c]) == 1.0 or r[c] != 0.0


def test_audit_counts_null_positions_as_removed(edges):
    row = audit_removed_rows(edges, "lat", "lon").first()
    assert (row["total_rows"], row["kept_rows"], row["removed_rows"]) == (17, 9, 8)


def test_single_axis_filters(edges):
    lat_ids = sorted(r["id"] for r in filter_latitude_range(edges, "lat").collect())
    lon_ids = sorted(r["id"] for r in filter_longitude_range(edges, "lon").collect())
    assert lat_ids == [1, 2, 4, 6, 8, 10, 11, 12, 13, 14, 15, 15, 16]
    assert lon_ids == [1, 2, 3, 5, 7, 10, 11, 12, 13, 14, 15, 15]


def test_filters_are_idempotent(edges):
    once = filter_valid_positions(edges, "lat", "lon")
    twice = filter_valid_positions(once, "lat", "lon")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_whole_number_input_gives_double_columns(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, -5, 179)], "id int, lat int, lon int")
    out = snap_to_degree(df, "lat", "lon")
    assert dict(out.dtypes)["r_lat"] == "double" and dict(out.dtypes)["r_lon"] == "double"


def test_existing_grid_column_is_replaced_in_place(spark):
    df = spark.createDataFrame([(1, 2.6, 3.4, 99.0)], "id int, lat double, lon double, R_LAT double")
    out = snap_to_degree(df, "lat", "lon")
    assert out.columns == ["id", "lat", "lon", "r_lat", "r_lon"]
    assert out.first()["r_lat"] == 3.0


def test_swap_twice_is_identity(edges):
    twice = swap_coordinates(swap_coordinates(edges, "lat", "lon"), "lat", "lon")
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, edges.collect()))


def test_swap_moves_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, None, NAN)], SCHEMA)
    r = swap_coordinates(df, "lat", "lon").first()
    assert math.isnan(r["lat"]) and r["lon"] is None


def test_bounding_box_across_antimeridian(spark):
    rows = [(1, -40.0, 175.0), (2, -40.0, -175.0), (3, -40.0, 0.0), (4, -40.0, 170.0), (5, -40.0, -170.0), (6, -20.0, 175.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    ids = sorted(r["id"] for r in df.where(in_bounding_box("lat", "lon", -50, -30, 170, -170)).collect())
    assert ids == [1, 2, 4, 5]
    plain = sorted(r["id"] for r in df.where(in_bounding_box("lat", "lon", -50, -30, -10, 10)).collect())
    assert plain == [3]


def test_reason_codes(edges):
    reasons = {r["id"]: r["r"] for r in edges.select("id", invalid_position_reason("lat", "lon").alias("r")).collect()}
    assert reasons[3] == "lat_range" and reasons[4] == "lon_range"
    assert reasons[5] == reasons[6] == reasons[7] == "missing"
    assert reasons[9] == "sentinel" and reasons[16] == "lon_range" and reasons[8] == "lon_range"
    assert reasons[1] is None and reasons[15] is None


def test_dirty_text_coordinates_never_raise(spark):
    from seagrid.plans.datasets import DatasetSpec
    from seagrid.plans.ingest import enrich, prepare

    spec = DatasetSpec("t", "t", "lat", "lon", "t_data", T.StructType([]))
    df = spark.createDataFrame([("12.5", "1"), ("90.7", "1"), ("n/a", "1"), ("91.0", "1"), ("1e1", "1")], "lat string, lon string")
    out = enrich(prepare(df, spec), spec)
    assert sorted(r["lat"] for r in out.collect()) == [10.0, 12.5]
    assert F is not None
