"""Published tables with one current row per key, of which a merge rewrites only the parts it changes.

Rows are dealt over parts by a hash of their key. A merge writes new copies of the
parts in which something changes, and the published view names the copy that
counts for each part. So one catalog call shows the whole merge, and a merge that
fails before it changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.operators.sequences import latest_per_key
from seagrid.plans import catalog
from seagrid.plans.workspace import materialize

#: Parts of a table. Each is a partition folder, in as many files as its size needs; the list of
#: all copies must fit a table property, which some catalogs limit to 4,000 characters.
PARTS = 64
COPIES_PROPERTY = "seagrid.copies"


def part_copies(spark: SparkSession, namespace: str, table: str) -> dict[int, str]:
    """The copy that counts for each part of a published table; empty for tables published in other ways."""
    if not catalog.table_exists(spark, namespace, table):
        return {}
    found = json.loads(catalog.table_properties(spark, namespace, table).get(COPIES_PROPERTY, "{}"))
    return {int(part): copy for part, copy in found.items()}


def _in_copies(copies: dict[int, str]) -> str:
    """SQL condition on the partition columns, so only these folders are read."""
    parts: dict[str, list[str]] = {}
    for part, copy in sorted(copies.items()):
        parts.setdefault(copy, []).append(str(part))
    return " OR ".join(f"(__copy = '{copy}' AND __part IN ({', '.join(own)}))" for copy, own in parts.items()) or "false"


def merge_latest(updates: DataFrame, namespace: str, table: str, key: str, version: str) -> list[int]:
    """Merge rows into a published table that keeps the row with the greatest version of each key.

    Returns the parts that were rewritten: none if the table knows all updates,
    so merging the same deliveries again, in any order or split, gives the same table. A
    table that was published in another way is taken over with its rows. One
    merge at a time may run on a table.
    """
    spark = updates.sparkSession
    catalog.require_namespace(spark, namespace)
    columns, copies = updates.columns, part_copies(spark, namespace, table)
    store = f"{table}{catalog.VERSION_MARK}_parts"
    exists = catalog.table_exists(spark, namespace, table)
    part: Column = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    if copies:
        held = spark.table(catalog.qualified(namespace, store)).where(_in_copies(copies))
        known = held.select("__part", F.col(key).alias("__key"), F.col(version).alias("__version"))
        same = (F.col("__part") == part) & F.col("__key").eqNullSafe(F.col(key))
        news = updates.join(known, same & (F.col("__version") >= F.col(version)), "left_anti")
    else:
        news = updates.unionByName(catalog.read_table(spark, namespace, table)) if exists else updates
    news = materialize(news.withColumn("__part", part), "merge_news")
    touched = sorted(r[0] for r in news.select("__part").distinct().collect())
    if exists and copies and not touched:
        return []
    rows = news
    if copies:
        old = {p: copies[p] for p in touched if p in copies}
        rows = rows.unionByName(held.where(_in_copies(old)).drop("__copy"))
    copy = uuid.uuid4().hex[:12]
    merged = latest_per_key(rows, key, version).select(*columns, "__part", F.lit(copy).alias("__copy"))
    # Large parts are split over several tasks and files, small ones share a task.
    writer = merged.hint("rebalance", "__part").write.format("parquet").partitionBy("__part", "__copy")
    writer.mode("append").saveAsTable(catalog.qualified(namespace, store))
    _show(spark, namespace, table, store, columns, copies | dict.fromkeys(touched, copy))
    return touched


def _show(spark: SparkSession, namespace: str, table: str, store: str, columns: list[str], copies: dict[int, str]) -> None:
    """Point the published name to the given copies; the ones before stay for readers until the next merge."""
    before = part_copies(spark, namespace, table)
    if not before:
        catalog.set_aside(spark, namespace, table)
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {catalog.qualified(namespace, table)} "
        f"TBLPROPERTIES ('{COPIES_PROPERTY}' = '{json.dumps(copies)}', '{catalog.VERSION_PROPERTY}' = '{store}') "
        f"AS SELECT {names} FROM {catalog.qualified(namespace, store)} WHERE {_in_copies(copies)}"
    )
    name = catalog.qualified(namespace, store)
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        part, copy = (item.split("=")[1] for item in row[0].split("/"))
        if copy not in (copies.get(int(part)), before.get(int(part))):
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (__part = {part}, __copy = '{copy}')")
