"""Bucketed predecessor and trailing-window helpers against a plain sort, across bucket edges."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seagrid.functions.timeparts import MICROS_PER_HOUR, micros
from seagrid.operators.sequences import bucket_col, latest_per_key, with_halo, with_previous

T0 = datetime.datetime(2022, 1, 1)


def _rows(n: int, seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["A", "A", "A", "B", "C"])
        # Clustered times with gaps of several hours and equal timestamps.
        t = T0 + datetime.timedelta(minutes=rnd.choice([0, 30, 59, 60, 61, 119, 240, 600, 1440, 2880]) + 7 * (i % 50))
        rows.append((key, t, i, rnd.uniform(990, 1030)))
    return rows


def test_with_previous_matches_sorted_lag(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v double")
    out = with_previous(df, "k", ["t", "id"], ["id", "t"], bucket_micros=MICROS_PER_HOUR)
    got = {r["id"]: r["prev_id"] for r in out.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for a, b in zip([None] + seq[:-1], seq):
            want[b[2]] = None if a is None else a[2]
    assert got == want


def test_halo_window_matches_global_window(spark):
    rows = _rows(300, seed=9)
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v double")
    span = 3 * MICROS_PER_HOUR
    halo = with_halo(df, "t", span, bucket_micros=6 * MICROS_PER_HOUR).withColumn("_t", micros("t"))
    w = Window.partitionBy("k", bucket_col()).orderBy("_t").rangeBetween(-span, -1)
    got = {r["id"]: r["m"] for r in halo.withColumn("m", F.max("v").over(w)).where(~F.col("_seq_halo")).collect()}
    full = df.withColumn("_t", micros("t"))
    w2 = Window.partitionBy("k").orderBy("_t").rangeBetween(-span, -1)
    want = {r["id"]: r["m"] for r in full.withColumn("m", F.max("v").over(w2)).collect()}
    assert got == want


def test_latest_per_key_takes_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, v int, s string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect()) == [(1, 3, "c"), (2, 5, "x")]
