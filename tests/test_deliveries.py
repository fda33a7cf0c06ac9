"""Applying delivered files to all datasets, against a plain reading of the same lines."""

from __future__ import annotations

import uuid

import pytest

from seagrid.plans import catalog, deliveries
from seagrid.plans.datasets import ALL_DATASETS
from seagrid.sources import tables


@pytest.fixture(scope="module")
def inputs(spark):
    """Observations and delivered files, made up for the test, with rejected lines and a corrected correction."""
    met = [(1, "RB-1", "2022-01-01", 10.0, 20.0), (1, "RB-1", "2022-01-02", 11.0, 20.0), (2, "RB-1", "2022-01-01", -999.0, 5.0)]
    mp = [(7, "S7", 95.0, 1.0, 3.5), (8, "S8", 1.0, 1.0, 2.0)]
    osu = [(5, 1.0, 2.0, 14.5)]

    def table(rows, columns, schema):
        df = spark.createDataFrame(rows, columns)
        return df.selectExpr(*[f"CAST({f.name if f.name in df.columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields])

    observations = {
        "met": table(met, "obs_id bigint, platform_code string, received_at string, LAT double, LONG double", tables.MET_OBS_SCHEMA),
        "mp": table(mp, "sample_id bigint, sample_code string, Latitude double, Longitude double, particles_per_m3 double", tables.MP_SAMPLES_SCHEMA),
        "osu": table(osu, "reading_id bigint, Latitude double, Longitude double, sea_temp_c double", tables.OSU_READINGS_SCHEMA),
    }
    files = {
        "incoming/met/a.csv": ["﻿obs_id,LONG,LAT\r", "2,n/a, 12.5\r", "\r", "3,4,5", "x,1,1", "4,1"],
        "incoming/met/_b.csv": ["obs_id,LAT", "9,1"],
        "incoming/mp/a.csv": ["sample_id,Latitude,particles_per_m3", "7,45,NaN", "8,oops,"],
        "incoming/mp/b.csv": ["sample_id,Latitude", "7,46"],
    }
    lines = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    return observations, spark.createDataFrame(lines, "file_path string, line_no bigint, line string")


def test_deliveries_correct_and_add_rows(spark, inputs):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    report = {tuple(r) for r in deliveries.apply_deliveries(spark, *inputs, ns).collect()}
    assert report == {("met", 2, 2, 1, 1, 3, 0), ("mp", 3, 0, 2, 0, 2, 0), ("osu", 0, 0, 0, 0, 1, 0)}
    met = {r.obs_id: (r.LAT, r.LONG, r.r_lat) for r in catalog.read_table(spark, ns, "met_data").collect()}
    assert met == {1: (11.0, 20.0, 11.0), 2: (12.5, 5.0, 13.0), 3: (5.0, 4.0, 5.0)}
    # The last line of an id counts alone: the NaN of the earlier file isn't taken over.
    mp = {r.sample_id: (r.Latitude, r.particles_per_m3) for r in catalog.read_table(spark, ns, "mp_data").collect()}
    assert mp == {7: (46.0, 3.5), 8: (1.0, 2.0)}
    rejected = {(r.line_no, r.reason) for r in catalog.read_table(spark, ns, deliveries.REJECTED_TABLE).collect()}
    assert rejected == {(5, "bad_id"), (6, "field_count")}

    versions = [catalog.current_version(spark, ns, s.table) for s in ALL_DATASETS]
    assert {tuple(r) for r in deliveries.apply_deliveries(spark, *inputs, ns).collect()} == report
    assert versions == [catalog.current_version(spark, ns, s.table) for s in ALL_DATASETS]


def test_a_failure_between_tables_leaves_no_mix(spark, inputs, monkeypatch):
    observations, lines = inputs
    ns = f"t_{uuid.uuid4().hex[:8]}"
    deliveries.apply_deliveries(spark, observations, lines.limit(0), ns)
    before = {s.table: sorted(map(str, catalog.read_table(spark, ns, s.table).collect())) for s in ALL_DATASETS}
    point = catalog._point

    def fail_at_samples(spark, namespace, table, version, properties):
        if table == "mp_data" and version != old:
            raise RuntimeError("stopped")
        point(spark, namespace, table, version, properties)

    old = catalog.current_version(spark, ns, "mp_data")
    monkeypatch.setattr(catalog, "_point", fail_at_samples)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.apply_deliveries(spark, observations, lines, ns)
    assert before == {s.table: sorted(map(str, catalog.read_table(spark, ns, s.table).collect())) for s in ALL_DATASETS}
