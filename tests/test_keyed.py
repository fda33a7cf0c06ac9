"""Merges by key that rewrite only what changes. The rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from seagrid.plans import catalog, keyed
from seagrid.plans.workspace import new_namespace

SCHEMA = "id bigint, at int, note string"


@pytest.fixture()
def namespace(spark):
    name = new_namespace("keyed_test")
    catalog.ensure_namespace(spark, name)
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def merge(spark, namespace, rows):
    return keyed.merge_latest(spark.createDataFrame(rows, SCHEMA), namespace, "t", "id", "at")


def content(spark, namespace):
    return sorted(tuple(r) for r in catalog.read_table(spark, namespace, "t").collect())


def test_only_changed_parts_are_rewritten(spark, namespace):
    first = [(i, 1, "é'") for i in range(500)]
    assert len(merge(spark, namespace, first)) == keyed.PARTS
    before = keyed.part_copies(spark, namespace, "t")
    reader = catalog.read_table(spark, namespace, "t")
    assert len(merge(spark, namespace, [(7, 2, "new"), (8, 0, "old"), (9, 1, "é'")])) == 1
    after = keyed.part_copies(spark, namespace, "t")
    assert sum(before[p] != after[p] for p in before) == 1
    assert content(spark, namespace) == sorted([r for r in first if r[0] != 7] + [(7, 2, "new")])
    assert reader.count() == 500
    assert merge(spark, namespace, first) == [] and keyed.part_copies(spark, namespace, "t") == after


def test_any_order_gives_the_same_table(spark, namespace):
    rnd = random.Random(2)
    rows = sorted({(rnd.randint(0, 40), rnd.randint(0, 9)) for _ in range(200)})
    rows = [(i, at, f"{i} {at}") for i, at in rows]
    rnd.shuffle(rows)
    for a in range(0, len(rows), 60):
        merge(spark, namespace, rows[a : a + 60] + rows[:3])
    assert content(spark, namespace) == sorted({r[0]: r for r in sorted(rows)}.values())


def test_takes_over_tables_published_in_other_ways(spark, namespace):
    spark.createDataFrame([(1, 5, "kept"), (2, 1, "old")], SCHEMA).write.saveAsTable(f"{namespace}.t")
    merge(spark, namespace, [(2, 3, "new"), (3, 1, "added")])
    assert content(spark, namespace) == [(1, 5, "kept"), (2, 3, "new"), (3, 1, "added")]
    assert catalog.list_tables(spark, namespace) == ["t"]
