"""Weather streams replayed from files, with a restart part way through.

The messages are made up for the tests: a few platforms, repeated and
corrected messages, and rows that arrive too late.
"""

from __future__ import annotations

import datetime
import math
import os
import random
import time
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from seagrid.sources.tables import MET_OBS_SCHEMA
from seagrid.streaming import met as met_stream
from seagrid.streaming.store import BatchStore

T0 = datetime.datetime(2022, 1, 10, 0, 0, 0)


def _messages():
    rnd = random.Random(11)
    rows, rid = [], 0
    for i in range(240):
        obs = T0 + datetime.timedelta(minutes=20 * i + rnd.randint(0, 15))
        delay = datetime.timedelta(minutes=rnd.choice([1, 2, 3, 5, 200, 400]))
        rid += 1
        lat = rnd.choice([rnd.uniform(-60, 60), float("nan"), None, 95.0])
        row = [rid, rnd.choice(["RB-1", "RB-2", "DB-9"]), obs, obs + delay, lat, rnd.uniform(-180, 180),
               rnd.choice([None, float("nan"), rnd.uniform(0, 30)]), 1000.0, 5.0, 90.0, 70.0, "good", "f.csv", None]
        rows.append(row)
        if i % 17 == 0:
            rows.append(list(row))
        if i % 23 == 0:
            fix = list(row)
            fix[3] = row[3] + datetime.timedelta(hours=2)
            fix[6] = 99.0
            rows.append(fix)
    rows.append([9999, "RB-1", None, T0 + datetime.timedelta(days=5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "x", "f.csv", None])
    return [tuple(r) for r in rows]


def _deliver(spark, rows, folder, parts):
    rows = sorted(rows, key=lambda r: r[3])
    step = math.ceil(len(rows) / parts)
    chunks = [rows[i : i + step] for i in range(0, len(rows), step)]
    # Keep equal received_at values inside one file.
    fixed, carry = [], []
    for c in chunks:
        c = carry + c
        carry = []
        while len(c) > 1 and fixed is not None and c[-1][3] == c[-2][3]:
            carry.insert(0, c.pop())
        fixed.append(c)
    if carry:
        fixed[-1] += carry
    return fixed


def _write_file(spark, rows, folder, i):
    tmp = f"{folder}_tmp_{i}"
    spark.createDataFrame(rows, MET_OBS_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{tmp}/{part}", f"{folder}/chunk_{i:03d}.parquet")
    time.sleep(0.05)


def _replay(spark, scratch, start):
    rows = _messages()
    chunks = _deliver(spark, rows, f"{scratch}/src", 4)
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    for i, c in enumerate(chunks[:2]):
        _write_file(spark, c, src, i)
    start(met_stream.read_met_stream(spark, src), ckpt).awaitTermination()
    for i, c in enumerate(chunks[2:], start=2):
        _write_file(spark, c, src, i)
    start(met_stream.read_met_stream(spark, src), ckpt).awaitTermination()
    start(met_stream.read_met_stream(spark, src), ckpt).awaitTermination()
    return rows


def _valid(r):
    return r[4] is not None and r[5] is not None and not math.isnan(r[4]) and -90 <= r[4] <= 90 and -180 <= r[5] <= 180


def test_ingest_appends_each_valid_row_once(spark, scratch):
    from seagrid.plans import catalog

    ns = "stream_" + os.path.basename(scratch).replace("-", "_")
    catalog.ensure_namespace(spark, ns)
    rows = _replay(spark, scratch, lambda s, c: met_stream.start_ingest(s, ns, c))
    got = met_stream.ingested_rows(spark, ns)
    assert got.count() == sum(1 for r in rows if _valid(r))
    counts = met_stream.running_counts(spark, ns).first()
    assert counts["total_rows"] == len(rows) and counts["kept_rows"] == got.count()


def test_hourly_windows_and_late_rows_follow_the_exact_rule(spark, scratch):
    hw = met_stream.HourlyWindows(spark, f"{scratch}/out")
    rows = _replay(spark, scratch, lambda s, c: hw.start(s, c))
    hw.flush()
    timed = sorted((r for r in rows if r[2] is not None), key=lambda r: r[3])
    late, counted = [], []
    for r in timed:
        before = [x[2] for x in timed if x[3] < r[3]]
        if before and r[2] < max(before) - datetime.timedelta(hours=2):
            late.append(r)
        else:
            counted.append(r)
    assert late, "the made-up messages include late rows"
    assert sorted(x["obs_id"] for x in hw.late_rows().collect()) == sorted(r[0] for r in late)
    want = {}
    for r in counted:
        k = (r[1], r[2].replace(minute=0, second=0, microsecond=0))
        n, s, m = want.get(k, (0, 0.0, 0))
        a = r[6]
        ok = a is not None and not math.isnan(a)
        want[k] = (n + 1, s + (a if ok else 0.0), m + (1 if ok else 0))
    got = {(r["platform_code"], r["window_start"]): r for r in hw.windows().collect()}
    assert set(got) == set(want)
    for k, (n, s, m) in want.items():
        assert got[k]["n_obs"] == n
        assert (got[k]["mean_air_temp_c"] is None) == (m == 0)
        if m:
            assert abs(got[k]["mean_air_temp_c"] - s / m) < 1e-9


def test_dedupe_keeps_first_receipt(spark, scratch):
    rows = _replay(spark, scratch, lambda s, c: met_stream.start_dedupe(s, f"{scratch}/out", c))
    found = met_stream.first_receipts(spark, f"{scratch}/out").collect()
    got = {r["obs_id"]: r for r in found}
    assert len(found) == len(got)
    first = {}
    for r in sorted(rows, key=lambda r: r[3]):
        first.setdefault(r[0], r)
    assert set(got) == set(first)
    for k, r in first.items():
        assert got[k]["received_at"] == r[3]


def test_latest_position_and_cell_counts(spark, scratch):
    rows = _replay(spark, scratch, lambda s, c: met_stream.start_latest_positions(s, f"{scratch}/pos", c))
    got = {r["platform_code"]: r["obs_id"] for r in met_stream.latest_positions(spark, f"{scratch}/pos").collect()}
    want = {}
    for r in rows:
        if _valid(r) and r[2] is not None:
            cur = want.get(r[1])
            if cur is None or (r[2], r[0], r[3]) > (cur[2], cur[0], cur[3]):
                want[r[1]] = r
    assert got == {k: v[0] for k, v in want.items()}


def test_cell_counts_hold_every_valid_row(spark, scratch):
    rows = _replay(spark, scratch, lambda s, c: met_stream.start_cell_counts(s, f"{scratch}/cells", c))
    want = Counter((math.floor(r[4] + 0.5), math.floor(r[5] + 0.5)) for r in rows if _valid(r))
    got = met_stream.cell_counts(spark, f"{scratch}/cells").collect()
    assert len(got) == len(want) and {(r["cell_lat"], r["cell_lon"]): r["n_obs"] for r in got} == want


def test_updates_of_a_kept_table_are_computed_in_their_own_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    updates = spark.range(0, 8, 1, 4).select(F.col("id").cast("double").alias("cell_lat"), F.lit(0.0).alias("cell_lon"), task("id").alias("n_obs"))
    store = BatchStore(spark, f"{scratch}/kept")
    upsert = met_stream._upsert_table(store, "cells", met_stream.CELL_SCHEMA, ["cell_lat"], lambda current, new: current.unionByName(new))
    upsert(updates, 0)
    kept = store.state("cells", 0, met_stream.CELL_SCHEMA)
    assert kept.count() == 8 and len(kept.inputFiles()) == 1
    assert kept.select("n_obs").distinct().count() == 4


def test_delivered_files_are_parsed_once_across_restarts(spark, scratch):
    from seagrid.sources.uploads import EXPECTED_HEADERS, parse_uploads
    from seagrid.streaming import uploads as upload_stream

    header = ",".join(EXPECTED_HEADERS["met"])
    files = {
        "a.csv": [header, "1,RB-1,2022-01-01 00:00:00,1.0,2.0,3,4,5,6,7,good", "2,RB-1,2022-01-01 01:00:00,n/a,2.0,3,4,5,6,7,"],
        "b.txt": ["﻿" + header + "\r", "3,RB-2,2022-01-02 00:00:00,1.5,2.5,3,4,5,6,7,ok\r", "4,RB-2,bad", ""],
        "_hidden.csv": [header, "5,RB-3,2022-01-01 00:00:00,1,1,1,1,1,1,1,x"],
        "c.csv": [header],
    }
    watched = f"{scratch}/root/incoming/met"
    os.makedirs(watched)
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    for wave in (["a.csv", "_hidden.csv"], ["b.txt", "c.csv"]):
        for name in wave:
            with open(f"{watched}/{name}", "w", encoding="utf-8", newline="") as f:
                f.write("\n".join(files[name]) + "\n")
        upload_stream.start_upload_ingest(upload_stream.read_delivered_files(spark, f"{scratch}/root"), out, ckpt).awaitTermination()
    upload_stream.start_upload_ingest(upload_stream.read_delivered_files(spark, f"{scratch}/root"), out, ckpt).awaitTermination()
    got = upload_stream.parsed_rows(spark, out)
    rows = [(f"incoming/met/{n}", i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    want = parse_uploads(lines, "met", text_nulls=("", "n/a"))
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejected = upload_stream.rejected_rows(spark, out).collect()
    assert [(r["file_path"], r["line_no"], r["reason"]) for r in rejected] == [("incoming/met/b.txt", 3, "field_count")]


def test_a_backlog_of_small_files_is_one_micro_batch(spark, scratch):
    from seagrid.streaming import uploads as upload_stream

    watched = f"{scratch}/root/incoming/met"
    os.makedirs(watched)
    for i in range(25):
        with open(f"{watched}/{i}.csv", "w", encoding="utf-8") as f:
            f.write(f"obs_id,platform_code\n{i},RB-1\n")
    stream = upload_stream.read_delivered_files(spark, f"{scratch}/root")
    upload_stream.start_upload_ingest(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert upload_stream.parsed_rows(spark, f"{scratch}/out").count() == 25
    assert BatchStore(spark, f"{scratch}/out").committed().count() == 1
