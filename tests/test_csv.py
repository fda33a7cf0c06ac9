"""CSV reads: declared schemas, inference, header checks, folder listing rules and round trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from seagrid.sources.csv import (
    infer_csv_schema,
    scan_csv_by_name,
    scan_csv_directory,
    scan_csv_file,
    scan_undeclared_csv,
    write_csv,
)
from seagrid.sources.tables import MET_OBS_SCHEMA, MP_SAMPLES_SCHEMA, met_obs, mp_samples

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_read_skips_underscore_files_and_subfolders(spark, scratch):
    _write(f"{scratch}/in/a.csv", "id,lat,lon\n1,1.0,2.0\n")
    _write(f"{scratch}/in/b.txt", "id,lat,lon\n2,3.0,4.0\n")
    _write(f"{scratch}/in/_c.csv", "id,lat,lon\n3,5.0,6.0\n")
    _write(f"{scratch}/in/sub/d.csv", "id,lat,lon\n4,7.0,8.0\n")
    ids = sorted(r["id"] for r in scan_csv_directory(spark, f"{scratch}/in", SCHEMA).collect())
    assert ids == [1, 2]


def test_reordered_header_fails_the_read(spark, scratch):
    _write(f"{scratch}/in/a.csv", "id,lat,lon\n1,1.0,2.0\n")
    _write(f"{scratch}/in/b.csv", "id,lon,lat\n2,4.0,3.0\n")
    with pytest.raises(Exception) as e:
        scan_csv_directory(spark, f"{scratch}/in", SCHEMA).collect()
    assert "FAILED_READ_FILE" in str(e.value) or "header" in str(e.value).lower()


def test_ragged_rows_are_padded_or_cut_and_blank_lines_skipped(spark, scratch):
    _write(f"{scratch}/r.csv", "id,lat,lon\n1,1.0\n2,2.0,3.0,4.0\n\n3,5.0,6.0\n")
    rows = sorted(tuple(r) for r in scan_csv_file(spark, f"{scratch}/r.csv", SCHEMA).collect())
    assert rows == [(1, 1.0, None), (2, 2.0, 3.0), (3, 5.0, 6.0)]


def test_header_only_file_and_missing_path(spark, scratch):
    _write(f"{scratch}/h.csv", "id,lat,lon\n")
    assert scan_csv_file(spark, f"{scratch}/h.csv", SCHEMA).count() == 0
    with pytest.raises(AnalysisException):
        scan_csv_file(spark, f"{scratch}/missing.csv", SCHEMA)


def test_inference_reads_all_values(spark, scratch):
    _write(f"{scratch}/i.csv", "id,lat,flag,when\n1,1.5,true,2022-01-01\n2,n/a,false,2022-01-02\n")
    types = {f.name: f.dataType.simpleString() for f in infer_csv_schema(spark, f"{scratch}/i.csv").fields}
    assert types == {"id": "int", "lat": "string", "flag": "boolean", "when": "date"}


def _same_rows(a, b) -> bool:
    def key(r):
        return repr(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))

    return sorted(map(key, a)) == sorted(map(key, b))


def test_weather_round_trip_loses_no_values(spark, odd, scratch):
    src = met_obs(spark, odd)
    write_csv(src.repartition(3), f"{scratch}/met")
    back = scan_csv_directory(spark, f"{scratch}/met", MET_OBS_SCHEMA)
    assert back.schema == MET_OBS_SCHEMA
    assert _same_rows(back.collect(), src.collect())


def test_microplastic_round_trip_keeps_polymer_lists(spark, odd, scratch):
    src = mp_samples(spark, odd)
    write_csv(src.coalesce(1), f"{scratch}/mp")
    back = scan_csv_file(spark, f"{scratch}/mp", MP_SAMPLES_SCHEMA)
    assert _same_rows(back.collect(), src.collect())


def test_reordered_files_fail_without_a_schema_too(spark, scratch):
    _write(f"{scratch}/in/a.csv", "id,lat,lon\n1,1.0,2.0\n")
    _write(f"{scratch}/in/b.csv", "id,lon,lat\n2,4.0,3.0\n")
    with pytest.raises(Exception) as e:
        scan_csv_directory(spark, f"{scratch}/in").collect()
    assert "FAILED_READ_FILE" in str(e.value) or "header" in str(e.value).lower()


def test_columns_are_matched_by_name(spark, scratch):
    _write(f"{scratch}/a.csv", "lon,extra,id\n4.5, x,1\n")
    df = scan_csv_by_name(spark, f"{scratch}/a.csv", SCHEMA)
    assert df.dtypes == [("lon", "double"), ("extra", "string"), ("id", "int")]
    assert [tuple(r) for r in df.collect()] == [(4.5, " x", 1)]


def test_types_of_undeclared_columns_follow_from_all_values(spark, scratch):
    header = "small,big,part,nan,when,day,mixed,none,code,clock"
    rows = [
        "1,12345678901,0.5,NaN,2022-01-01T10:00:00.000001Z,2022-01-01,1,,a,10:30",
        "2,3,7,-1e3,2022-01-01 12:00:00+02:00,2022-01-02,x,,b ,11:30",
        ",,,,,,,,,",
    ]
    _write(f"{scratch}/u.csv", "\n".join([header, *rows]) + "\n")
    df = scan_undeclared_csv(spark, f"{scratch}/u.csv")
    kinds = "bigint bigint double double timestamp timestamp string string string string".split()
    assert df.dtypes == list(zip(header.split(","), kinds, strict=True))
    second = df.where("small = 2").selectExpr("big", "nan", "unix_micros(when)", "unix_micros(day)", "mixed", "code").first()
    assert tuple(second) == (3, -1000.0, 1641031200000000, 1641081600000000, "x", "b ")
