"""Physical plans: filters reach the scan, no Python in the hot path, no shuffle between scan and write."""

from __future__ import annotations

from seagrid.operators import grid, positions, temporal, tracks
from seagrid.plans.datasets import MET
from seagrid.plans.ingest import enrich, prepare
from seagrid.sources import tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_position_filters_are_pushed_to_the_parquet_scan(spark):
    plan = _plan(grid.grid_rollup_met_tenth_degree_job(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(LAT), GreaterThanOrEqual(LAT,-90.0), LessThanOrEqual(LAT,90.0)" in plan
    assert "ReadSchema: struct<LAT:double,LONG:double,wind_speed_kn:double>" in plan


def test_enrichment_has_no_shuffle_and_no_python(spark):
    plan = _plan(enrich(prepare(tables.met_obs(spark, data_root("sf0.01")), MET), MET))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_track_jobs_read_only_needed_columns_and_stay_in_the_jvm(spark):
    for df in (
        tracks.daily_distance_per_boat_job(spark, data_root("sf0.01")),
        temporal.colocate_met_osu_readings_job(spark, data_root("sf0.01")),
        positions.snap_to_degree_job(spark, data_root("sf0.01")),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(tracks.daily_distance_per_boat_job(spark, data_root("sf0.01")))
    assert "remarks" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_receipt_is_reduced_before_the_shuffle(spark):
    plan = _plan(tracks.pressure_drop_alerts_job(spark, data_root("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
