"""Delivered CSV lines: listing, parsing by header name, quarantine and header drift.

The lines below are made up for the tests, including the damaged ones.
"""

from __future__ import annotations

import datetime
import math
import re

from seagrid.operators.uploads import delivered_file_audit, header_drift, list_readable_upload_files
from seagrid.plans.merges import merge_redeliveries
from seagrid.sources import tables
from seagrid.sources.uploads import EXPECTED_HEADERS, parse_uploads, rejected_uploads

MET_HEADER = ",".join(EXPECTED_HEADERS["met"])
FILES = {
    "incoming/met/a.csv": [
        "﻿" + MET_HEADER,
        '1,RB-1,2022-01-01 00:00:00,10.5,20.25,12.0,1010.0,5.0,90,80.0,good',
        '2,RB-1,2022-01-01 01:00:00,n/a,NaN,1e1,,5.0,90,80.0,"suspect, spike"\r',
        "",
        "3,RB-1,2022-01-01 02:00:00,1.0,2.0",
        "4,RB-1,2022-01-01 03:00:00,1.0,2.0,3,4,5,6,7,x,extra",
        "x5,RB-1,not a time,1.0,2.0,3,4,5,6,7, good ",
    ],
    "incoming/met/b.txt": [
        "obs_id,platform_code,obs_time,LONG,LAT,air_temp_c,pressure_hpa,wind_speed_kn,wind_dir_deg,humidity_pct,qc_flag,battery_v",
        "6,RB-2,2022-02-01 00:00:00,-170.0,-40.0,1,2,3,4,5,good,12.1",
    ],
    "incoming/met/header_only.csv": [MET_HEADER],
    "incoming/met/_skip.csv": [MET_HEADER, "7,RB-3,2022-01-01 00:00:00,1,1,1,1,1,1,1,good"],
    "incoming/met/archive/old.csv": [MET_HEADER, "8,RB-3,2022-01-01 00:00:00,1,1,1,1,1,1,1,good"],
    "incoming/mp/m.csv": [
        ",".join(EXPECTED_HEADERS["mp"]),
        "1,MP-1,RB-1,2022-01-01 00:00:00,5.0,6.0,1.5,L01",
        "1,MP-1b,RB-1,2022-01-02 00:00:00,n/a,6.5,,L02",
        "99,MP-99,RB-9,2022-01-03 00:00:00,7.0,8.0,2.5,L03",
    ],
}


def _lines(spark):
    rows = [(p, i + 1, line) for p, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_readable_files_and_line_counts(spark):
    got = {(r["dataset"], r["file_path"], r["line_count"]) for r in list_readable_upload_files(_lines(spark)).collect()}
    assert got == {
        ("met", "incoming/met/a.csv", 7),
        ("met", "incoming/met/b.txt", 2),
        ("met", "incoming/met/header_only.csv", 1),
        ("mp", "incoming/mp/m.csv", 4),
    }


def _quote_split(line: str) -> list[str]:
    out, cur, q = [], "", False
    for ch in line:
        if ch == '"':
            q = not q
            continue
        if ch == "," and not q:
            out.append(cur)
            cur = ""
            continue
        cur += ch
    out.append(cur)
    return [t.strip() for t in out]


def _brute_force_met():
    rows = {}
    for path, lines in FILES.items():
        if not re.fullmatch(r"incoming/met/[^/_.][^/]*", path):
            continue
        clean = [ln.lstrip("﻿").removesuffix("\r") for ln in lines]
        header = _quote_split(clean[0])
        for no, ln in enumerate(clean[1:], start=2):
            if ln == "":
                continue
            f = _quote_split(ln)
            if len(f) != len(header):
                continue
            d = dict(zip(header, f))

            def num(t):
                try:
                    return float(t)
                except (TypeError, ValueError):
                    return None

            def ts(t):
                try:
                    return datetime.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
                except (TypeError, ValueError):
                    return None

            rows[(path, no)] = (
                int(d["obs_id"]) if re.fullmatch(r"[+-]?\d+", d["obs_id"]) else None,
                d["platform_code"] or None,
                ts(d["obs_time"]),
                num(d["LAT"]), num(d["LONG"]), num(d["air_temp_c"]), num(d["pressure_hpa"]),
                num(d["wind_speed_kn"]), num(d["wind_dir_deg"]), num(d["humidity_pct"]),
                d["qc_flag"] or None,
            )
    return rows


def _eq(a, b) -> bool:
    return all((isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))


def test_parse_matches_brute_force(spark):
    got = {(r["file_path"], r["line_no"]): tuple(r)[2:] for r in parse_uploads(_lines(spark), "met").collect()}
    want = _brute_force_met()
    assert set(got) == set(want)
    for k in want:
        assert _eq(got[k], want[k]), k
    assert got[("incoming/met/b.txt", 2)][3:5] == (-40.0, -170.0)
    assert got[("incoming/met/a.csv", 3)][10] == "suspect, spike"


def test_quarantine_reasons(spark):
    got = {(r["file_path"], r["line_no"]): r["reason"] for r in rejected_uploads(_lines(spark)).collect()}
    assert got == {
        ("incoming/met/a.csv", 5): "field_count",
        ("incoming/met/a.csv", 6): "field_count",
        ("incoming/met/a.csv", 7): "bad_id",
    }


def test_header_drift(spark):
    got = {r["file_path"]: (r["status"], r["extra_columns"], r["missing_columns"]) for r in header_drift(_lines(spark)).collect()}
    assert got["incoming/met/a.csv"] == ("same", [], [])
    assert got["incoming/met/b.txt"] == ("changed", ["battery_v"], [])
    assert got["incoming/mp/m.csv"] == ("same", [], [])
    assert "incoming/met/_skip.csv" not in got and "incoming/met/archive/old.csv" not in got


def test_redelivery_merge(spark, odd):
    samples = tables.mp_samples(spark, odd).where("sample_id = 1")
    merged = merge_redeliveries(samples, _lines(spark))
    rows = {r["sample_id"]: r for r in merged.collect()}
    assert set(rows) == {1, 99}
    assert rows[1]["sample_code"] == "MP-1b" and rows[1]["lab_batch"] == "L02"
    assert rows[1]["Longitude"] == 6.5
    original = samples.first()
    assert rows[1]["Latitude"] == original["Latitude"] and rows[1]["notes"] == original["notes"]
    assert rows[99]["volume_l"] is None and rows[99]["particles_per_m3"] == 2.5
    again = merge_redeliveries(merged, _lines(spark))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def test_delivered_file_audit(spark):
    got = {r["file_path"]: tuple(r)[2:] for r in delivered_file_audit(_lines(spark)).collect()}
    assert got == {
        "incoming/met/a.csv": ("same", 5, 2, 2, 1),
        "incoming/met/b.txt": ("changed", 1, 1, 0, 0),
        "incoming/met/header_only.csv": ("same", 0, 0, 0, 0),
        "incoming/mp/m.csv": ("same", 3, 3, 0, 0),
    }
