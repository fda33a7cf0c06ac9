"""First receipts from messages that arrive out of order. The messages are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from seagrid.sources.tables import MET_OBS_SCHEMA
from seagrid.streaming import receipts
from seagrid.streaming.met import read_met_stream

START = datetime(2022, 1, 10)


def messages():
    """(obs_id, received_at) over three weeks, with copies and gaps just below and above a week."""
    rnd = random.Random(8)
    rows = [(rnd.randint(1, 150), START + timedelta(minutes=rnd.randint(0, 21 * 1440))) for _ in range(500)]
    week = timedelta(days=7)
    rows += [(900, START), (900, START + week), (901, START), (901, START + week + timedelta(microseconds=1))]
    rows += [(902, START + timedelta(days=20)), (902, START + timedelta(days=20, minutes=30))]
    return rows + rows[::9]


def first_of(rows):
    rows, kept = sorted(set(rows)), set()
    for i, (obs_id, at) in enumerate(rows):
        if not i or rows[i - 1][0] != obs_id or at - rows[i - 1][1] > timedelta(days=7):
            kept.add((obs_id, at))
    return kept


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_within_the_bound_gives_each_first_receipt_once(spark, scratch, seed):
    rnd = random.Random(seed)
    rows = messages()
    arrived = sorted(rows, key=lambda r: r[1] + timedelta(seconds=rnd.randint(0, 3600)))
    quarter = len(arrived) // 4 + 1
    names = MET_OBS_SCHEMA.fieldNames()
    for i in range(4):
        part = [[{"obs_id": r[0], "received_at": r[1], "remarks": "é"}.get(n) for n in names] for r in arrived[i * quarter : (i + 1) * quarter]]
        spark.createDataFrame(part, MET_OBS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i == 3:
            receipts.end_messages(spark, f"{scratch}/in")
        if i % 2:
            query = receipts.start_first_receipts(read_met_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/log")
            query.awaitTermination()
    # Everything is forgotten but for the row that ended the stream.
    assert sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) <= 3
    got = spark.read.parquet(f"{scratch}/out")
    assert got.columns == names
    found = [(r.obs_id, r.received_at) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == first_of(rows)
