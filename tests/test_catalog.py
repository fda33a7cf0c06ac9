"""Namespaces, atomic table replacement, dataset ingests and refreshes."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from seagrid.plans import catalog, ingest
from seagrid.plans.datasets import ALL_DATASETS, MET, MP, OSU
from seagrid.sources import tables
from seagrid.sources.csv import write_csv


def _ns(prefix: str = "t") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("bad", ["a-b", "a; b", "default", "DEFAULT", "", "x y"])
def test_unsafe_namespace_names_are_rejected(spark, bad):
    with pytest.raises(ValueError):
        catalog.reset_namespace(spark, bad)


def test_reset_drops_unrelated_tables(spark):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.range(3), ns, "other")
    catalog.reset_namespace(spark, ns)
    assert catalog.list_tables(spark, ns) == []


def test_failed_overwrite_keeps_old_table(spark):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.range(5), ns, "t")
    failing = spark.range(10).select(F.assert_true(F.col("id") < 3).alias("id"))
    with pytest.raises(Exception):
        catalog.write_table_overwrite(failing, ns, "t")
    assert catalog.read_table(spark, ns, "t").count() == 5
    assert catalog.list_tables(spark, ns) == ["t"]


def test_overwrite_replaces_schema_and_keeps_digit_names(spark):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.range(2), ns, "t")
    catalog.write_table_overwrite(spark.createDataFrame([(1.0, 2.0)], "`1r_lat` double, `1r_lon` double"), ns, "t")
    assert catalog.read_table(spark, ns, "t").columns == ["1r_lat", "1r_lon"]


def test_ingest_requires_existing_namespace(spark, scratch):
    with pytest.raises(LookupError):
        ingest.ingest(spark, MET, scratch, _ns("missing"))


def _stage(spark, root: str, dest: str) -> str:
    for spec in ALL_DATASETS:
        df = tables.load_table(spark, root, spec.source)
        write_csv(df.repartition(3) if spec.folder else df.coalesce(1), spec.input_path(dest))
    return dest


def test_ingest_publishes_valid_rows_and_audits(spark, odd, scratch):
    root = _stage(spark, odd, f"{scratch}/in")
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.range(1), ns, "sibling")
    a = ingest.ingest(spark, OSU, root, ns)
    raw = tables.osu_readings(spark, odd)
    assert a.total_rows == raw.count()
    assert a.kept_rows == catalog.read_table(spark, ns, OSU.table).count()
    assert a.removed_rows == a.total_rows - a.kept_rows
    assert catalog.read_table(spark, ns, OSU.table).columns == raw.columns + ["r_lat", "r_lon", "1r_lat", "1r_lon"]
    assert "sibling" in catalog.list_tables(spark, ns)
    again = ingest.ingest(spark, OSU, root, ns)
    assert again == a


def test_refresh_all_twice_equals_once_and_missing_input_keeps_tables(spark, odd, scratch):
    root = _stage(spark, odd, f"{scratch}/in")
    ns = _ns()
    first = sorted(tuple(r) for r in ingest.refresh_all(spark, root, ns).collect())
    counts = {s.table: catalog.read_table(spark, ns, s.table).count() for s in ALL_DATASETS}
    second = sorted(tuple(r) for r in ingest.refresh_all(spark, root, ns).collect())
    assert first == second
    assert counts == {s.table: catalog.read_table(spark, ns, s.table).count() for s in ALL_DATASETS}
    with pytest.raises(Exception):
        ingest.refresh_all(spark, f"{scratch}/nowhere", ns)
    assert counts == {s.table: catalog.read_table(spark, ns, s.table).count() for s in ALL_DATASETS}
    with pytest.raises(ValueError):
        ingest.refresh_all(spark, root, "default")


def test_split_route_equals_one_run(spark, odd, scratch):
    root = _stage(spark, odd, f"{scratch}/in")
    a, b = _ns(), _ns()
    one = sorted(tuple(r) for r in ingest.refresh_all(spark, root, a).collect())
    split = sorted(tuple(r) for r in ingest.refresh_split_route(spark, root, b).collect())
    assert one == split
    for s in ALL_DATASETS:
        x, y = catalog.read_table(spark, a, s.table), catalog.read_table(spark, b, s.table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_resume_rebuilds_only_missing_or_stale(spark, odd, scratch):
    root = _stage(spark, odd, f"{scratch}/in")
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    ingest.ingest(spark, MET, root, ns)
    catalog.write_table_overwrite(spark.range(1), ns, MP.table)
    first = {r["dataset"]: r["rebuilt"] for r in ingest.resume_refresh(spark, root, ns).collect()}
    assert first == {"met": False, "mp": True, "osu": True}
    second = {r["dataset"]: r["rebuilt"] for r in ingest.resume_refresh(spark, root, ns).collect()}
    assert second == {"met": False, "mp": False, "osu": False}
    full = _ns()
    ingest.refresh_all(spark, root, full)
    for s in ALL_DATASETS:
        x, y = catalog.read_table(spark, ns, s.table), catalog.read_table(spark, full, s.table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_an_ordinary_table_is_replaced_and_restored_on_failure(spark, monkeypatch):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    spark.range(5).write.saveAsTable(f"{ns}.met_data")
    spark.range(1).write.saveAsTable(f"{ns}.sibling")
    failing = spark.range(10).select(F.assert_true(F.col("id") < 3).alias("id"))
    with pytest.raises(Exception):
        catalog.write_table_overwrite(failing, ns, "met_data")
    assert catalog.read_table(spark, ns, "met_data").count() == 5

    point = catalog._point

    def no_view(spark, namespace, table, version, properties):
        if table == "met_data":
            raise RuntimeError("no view")
        point(spark, namespace, table, version, properties)

    with monkeypatch.context() as m:
        m.setattr(catalog, "_point", no_view)
        with pytest.raises(RuntimeError, match="no view"):
            catalog.write_table_overwrite(spark.range(7), ns, "met_data")
    assert catalog.read_table(spark, ns, "met_data").count() == 5
    for rows in (7, 8, 9):
        catalog.write_table_overwrite(spark.range(rows), ns, "met_data")
        assert catalog.read_table(spark, ns, "met_data").count() == rows
    assert catalog.list_tables(spark, ns) == ["met_data", "sibling"]


def test_tables_written_together_change_together(spark, monkeypatch):
    ns = _ns()
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.range(1), ns, "a", {"seagrid.note": "old"})
    spark.range(2).write.saveAsTable(f"{ns}.b")
    point, calls = catalog._point, []

    def fail_at_last(spark, namespace, table, version, properties):
        calls.append(table)
        if calls == ["a", "b", "c"]:
            raise RuntimeError("catalog gone for a moment")
        point(spark, namespace, table, version, properties)

    contents = {t: (spark.range(9), None) for t in "abc"}
    with monkeypatch.context() as m:
        m.setattr(catalog, "_point", fail_at_last)
        with pytest.raises(RuntimeError, match="for a moment"):
            catalog.write_tables_together(spark, ns, contents)
    assert [catalog.read_table(spark, ns, t).count() for t in "ab"] == [1, 2]
    assert catalog.table_properties(spark, ns, "a")["seagrid.note"] == "old"
    assert catalog.list_tables(spark, ns) == ["a", "b"]
    catalog.write_tables_together(spark, ns, contents)
    assert [catalog.read_table(spark, ns, t).count() for t in "abc"] == [9, 9, 9]
