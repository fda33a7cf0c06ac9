"""Published tables under replacement and appends, inferred schemas, repeatable samples and line splitting."""

from __future__ import annotations

import datetime
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from seagrid.functions.text import csv_fields
from seagrid.plans import catalog, incremental, ingest, publish
from seagrid.plans.datasets import DatasetSpec
from seagrid.sources import tables
from seagrid.sources.csv import infer_csv_schema
from seagrid.streaming import met as met_stream


@pytest.fixture()
def namespace(spark):
    name = f"pub_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, name)
    return name


def test_readers_always_find_the_old_or_the_new_content(spark, namespace):
    catalog.write_table_overwrite(spark.range(10), namespace, "t")
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.append(catalog.read_table(spark, namespace, "t").count())
            except Exception as e:  # collected and checked below
                seen.append(repr(e))

    reader = threading.Thread(target=read)
    reader.start()
    for n in (20, 30):
        catalog.write_table_overwrite(spark.range(n), namespace, "t")
    done.set()
    reader.join()
    assert set(seen) <= {10, 20, 30}


def test_failure_at_the_switch_keeps_the_old_content(spark, namespace, monkeypatch):
    catalog.write_table_overwrite(spark.range(4), namespace, "t")

    def fail(*_):
        raise RuntimeError("no catalog")

    monkeypatch.setattr(catalog, "_point", fail)
    with pytest.raises(RuntimeError):
        catalog.write_table_overwrite(spark.range(9), namespace, "t")
    assert catalog.read_table(spark, namespace, "t").count() == 4


def test_streams_add_to_what_is_published(spark, sf001, scratch, namespace):
    met = tables.met_obs(spark, sf001).limit(300)
    valid = ingest.enrich(met, ingest.MET)
    catalog.write_table_overwrite(valid, namespace, "met_data")
    n = valid.count()
    met.coalesce(1).write.parquet(f"{scratch}/in")
    for run, times in (("a", 1), ("b", 2), ("b", 2)):
        stream = met_stream.read_met_stream(spark, f"{scratch}/in")
        met_stream.start_ingest(stream, namespace, f"{scratch}/{run}").awaitTermination()
        assert met_stream.ingested_rows(spark, namespace).count() == n * (1 + times)
    assert met_stream.running_counts(spark, namespace).first()["total_rows"] == 600


def test_columns_without_a_declared_schema_are_inferred_and_ingested(spark, scratch, namespace):
    with open(f"{scratch}/buoys.csv", "w", encoding="utf-8") as f:
        f.write("at,lat,lon,depth\n2022-01-01 00:00:00,10.5,20,3\n2022-01-02 01:00:00,95,20,4\n")
    types = {f.name: f.dataType.simpleString() for f in infer_csv_schema(spark, f"{scratch}/buoys.csv")}
    assert types == {"at": "timestamp", "lat": "double", "lon": "int", "depth": "int"}
    audit = ingest.ingest(spark, DatasetSpec("buoys", "buoys", "lat", "lon", "buoy_data"), scratch, namespace)
    assert (audit.total_rows, audit.kept_rows) == (2, 1)
    row = catalog.read_table(spark, namespace, "buoy_data").first()
    assert row["at"] == datetime.datetime(2022, 1, 1) and row["1r_lat"] == 10.5


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for most in ("128m", "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", most)
            found.append(sorted(map(str, incremental.sample_met_for_preview_job(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] == found[1] and found[0]


def test_fingerprint_sees_a_value_move_to_another_column(spark):
    one, other = (spark.createDataFrame([r], "a double, b double") for r in ((None, 5.0), (5.0, None)))
    assert one.agg(ingest.content_fingerprint(one)).first() != other.agg(ingest.content_fingerprint(other)).first()


def test_rejected_lines_are_not_published_as_rows(spark, namespace):
    lines = ["obs_id,LAT,LONG", "1,2,3", "x7,2,3", "1,2"]
    table = spark.createDataFrame([("incoming/met/a.csv", i + 1, t) for i, t in enumerate(lines)], "file_path string, line_no long, line string")
    rejected = publish.publish_delivered_lines(spark, table, namespace)
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(3, "bad_id"), (4, "field_count")]
    assert [r.line_no for r in catalog.read_table(spark, namespace, "met_delivered").collect()] == [2]


def test_counts_per_quarantine_reason_are_published(spark, sf001, namespace):
    publish.publish_position_quarantine(spark, tables.met_obs(spark, sf001), namespace)
    total = catalog.read_table(spark, namespace, "met_quarantine_audit").agg(F.sum("n_rows")).first()[0]
    assert total == catalog.read_table(spark, namespace, "met_quarantine").count() > 0


def test_lines_are_split_outside_quotes(spark):
    # Made up for the test: an unclosed quote, doubled quotes and a very long line.
    lines = ['a,"b,c', '1, "x, ""y""" ,,', "", ",".join(['"q,r"'] * 100_000)]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in lines], "t string").select(csv_fields("t")).collect()]
    assert got[:3] == [["a", "b,c"], ["1", "x, y", "", ""], [""]]
    assert len(got[3]) == 100_000 and set(got[3]) == {"q,r"}
