"""Held-out quality of the concentration model, sketch accuracy, anomaly scores, surface."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from seagrid.operators.grid import approx_cells_per_platform, cell_coverage_per_platform
from seagrid.operators.models import (
    ANOMALY_SENSORS,
    interpolate_surface,
    predict_concentration,
    sensor_anomaly_scores,
)
from seagrid.sources import tables
from tests.conftest import data_root


def test_prediction_beats_the_training_median_on_held_out_samples(spark):
    root = data_root("sf0.1")
    samples = tables.mp_samples(spark, root)
    pred = predict_concentration(samples)
    start = F.to_timestamp(F.lit("2022-04-01 00:00:00"))
    ok = ~F.isnan("particles_per_m3") & F.col("particles_per_m3").isNotNull()
    valid = (F.col("Latitude").between(-90, 90)) & (F.col("Longitude").between(-180, 180)) & ~F.isnan("Latitude") & ~F.isnan("Longitude")
    used = samples.where(valid & F.col("sampled_at").isNotNull())
    scored = used.where(F.col("sampled_at") >= start)
    assert pred.count() == scored.count()
    assert pred.where(F.col("predicted_particles_per_m3") < 0).count() == 0
    train = used.where((F.col("sampled_at") < start) & ok)
    median = train.select(F.percentile(F.log1p("particles_per_m3"), 0.5).alias("m")).first()["m"]
    joined = scored.where(ok).join(pred, "sample_id")
    err = joined.select(
        F.avg(F.abs(F.log1p("predicted_particles_per_m3") - F.log1p("particles_per_m3"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.log1p("particles_per_m3"))).alias("median"),
    ).first()
    assert err["model"] <= err["median"] + 1e-9


def test_approximate_cells_within_bounds(spark, odd):
    met = tables.met_obs(spark, odd)
    exact = {r["platform_code"]: r["cells_tenth"] for r in cell_coverage_per_platform(met).collect()}
    approx = {r["platform_code"]: (r["n_obs"], r["approx_cells"]) for r in approx_cells_per_platform(met).collect()}
    assert set(exact) == set(approx)
    for p, true in exact.items():
        est = approx[p][1]
        if true < 100:
            assert est == true
        assert abs(est - true) <= 0.05 * true


def test_anomaly_scores_flag_injected_faults(spark):
    rows = [(i, "RB-1", None, None, 10.0, 10.0, 15.0 + (i % 5) * 0.1, 1010.0 + (i % 7), 10.0 + (i % 3), 90.0, 70.0, "good", "f", None) for i in range(200)]
    rows.append((999, "RB-1", None, None, 10.0, 10.0, 15.2, 400.0, 11.0, 90.0, 70.0, "good", "f", None))
    df = spark.createDataFrame(rows, tables.MET_OBS_SCHEMA)
    out = {r["obs_id"]: r for r in sensor_anomaly_scores(df).collect()}
    assert out[999]["is_anomaly"] and out[999]["worst_sensor"] == "pressure_hpa"
    assert sum(1 for r in out.values() if r["is_anomaly"]) == 1


def test_surface_reproduces_a_linear_field_near_the_readings(spark):
    rows = [(i, "RV-1", None, float(la) + 0.2, float(lo) - 0.3, 20.0 - 0.5 * la, 35.0, None, None, None, "ok")
            for i, (la, lo) in enumerate((a, b) for a in range(-5, 6) for b in range(-5, 6))]
    df = spark.createDataFrame(rows, tables.OSU_READINGS_SCHEMA)
    surf = {(r["grid_lat"], r["grid_lon"]): r for r in interpolate_surface(df).collect()}
    centre = surf[(0.0, 0.0)]
    assert abs(centre["sea_temp_c_interpolated"] - 20.0) < 0.5
    assert all(not math.isnan(r["sea_temp_c_interpolated"]) for r in surf.values())


def test_surface_covers_the_whole_grid(spark):
    rows = [(i, "RV-1", None, la, lo, t, 35.0, None, None, None, "ok") for i, (la, lo, t) in enumerate([(50.0, 179.0, 10.0), (-40.0, -30.0, 20.0)])]
    surf = interpolate_surface(spark.createDataFrame(rows, tables.OSU_READINGS_SCHEMA)).collect()
    assert len(surf) == len({(r["grid_lat"], r["grid_lon"]) for r in surf}) == 181 * 360
    assert all(10.0 - 1e-9 <= r["sea_temp_c_interpolated"] <= 20.0 + 1e-9 for r in surf)
    assert sum(r["n_readings"] > 0 for r in surf) == 50
    assert interpolate_surface(spark.createDataFrame([], tables.OSU_READINGS_SCHEMA)).count() == 0


def test_a_spike_of_an_otherwise_constant_sensor_is_scored(spark):
    # Made-up messages of a sensor that reports one value but for a single spike.
    at = datetime.datetime(2022, 1, 1)
    rows = [(i, at, "RB-1", at, 900.0 if i == 7 else 1000.0) for i in range(100)]
    met = spark.createDataFrame(rows, "obs_id long, received_at timestamp, platform_code string, obs_time timestamp, pressure_hpa double")
    met = met.withColumns({s: F.lit(None).cast("double") for s in ANOMALY_SENSORS if s != "pressure_hpa"})
    flagged = sensor_anomaly_scores(met).where("is_anomaly").collect()
    assert [(r["obs_id"], r["worst_sensor"]) for r in flagged] == [(7, "pressure_hpa")]
