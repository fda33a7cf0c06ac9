"""Namespaces and published tables in the session catalog.

Names are checked before any SQL runs. A published name is a view on the
current version of its content, so replacing a table is one catalog call.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_MARK, APPENDED = "__v", "_appended"
VERSION_PROPERTY = "seagrid.version"
_SAFE_NAME = re.compile(r"[A-Za-z0-9_]+")


def check_namespace(namespace: str) -> str:
    """Return the namespace name, or raise ValueError if it is unsafe or 'default'."""
    if not isinstance(namespace, str) or not _SAFE_NAME.fullmatch(namespace):
        raise ValueError(f"namespace must match [A-Za-z0-9_]+, got {namespace!r}")
    if namespace.lower() == "default":
        raise ValueError("the default namespace cannot be reset or used for published tables")
    return namespace


def _check_table(table: str) -> str:
    if not _SAFE_NAME.fullmatch(table or ""):
        raise ValueError(f"table name must match [A-Za-z0-9_]+, got {table!r}")
    return table


def qualified(namespace: str, table: str) -> str:
    return f"`{check_namespace(namespace)}`.`{_check_table(table)}`"


def reset_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace with all its tables, if present, then create it empty."""
    ns = check_namespace(namespace)
    spark.sql(f"DROP DATABASE IF EXISTS `{ns}` CASCADE")
    spark.sql(f"CREATE DATABASE `{ns}`")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it does not exist; never drops anything."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{check_namespace(namespace)}`")


def require_namespace(spark: SparkSession, namespace: str) -> None:
    """Raise if the namespace does not exist."""
    ns = check_namespace(namespace)
    if not spark.catalog.databaseExists(ns):
        raise LookupError(f"namespace {ns!r} does not exist")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{check_namespace(namespace)}.{_check_table(table)}")


def _version_tables(spark: SparkSession, namespace: str, table: str) -> list[str]:
    """Managed tables that hold versions of a published table."""
    mark = f"{table}{VERSION_MARK}".lower()
    return [t.name for t in spark.catalog.listTables(check_namespace(namespace)) if t.name.lower().startswith(mark)]


def _point(spark: SparkSession, namespace: str, table: str, version: str, properties: dict[str, str]) -> None:
    """Make the public name show a version, and the rows appended to it, in one catalog call."""
    items = ", ".join(f"'{k}' = '{v}'" for k, v in sorted({**properties, VERSION_PROPERTY: version}.items()))
    source = f"SELECT * FROM {qualified(namespace, version)}"
    appended = f"{version}{APPENDED}"
    if table_exists(spark, namespace, appended):
        columns = ", ".join(f"`{c}`" for c in spark.table(qualified(namespace, version)).columns)
        source += f" UNION ALL SELECT {columns} FROM {qualified(namespace, appended)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, table)} TBLPROPERTIES ({items}) AS {source}")


def write_table_overwrite(df: DataFrame, namespace: str, table: str, properties=None) -> None:
    """Create or fully replace one published table, leaving its siblings alone.

    The content is written to a managed Parquet table of its own, a version, and
    the public name is a view that one catalog call then points to it. Readers
    see the old or the new content and never a missing table; if anything fails
    before that call, the old content stays. The version before stays too, for
    readers that have already planned on it, until the next replacement.

    An ordinary table under the public name, as other tools make it, becomes a
    version first. It is renamed only once the new content is written, and gets
    its name back if the view can't be made.

    `properties` may be a dict or a callable returning one; it is evaluated
    after the content is written (so it can report metrics observed during the
    write) and stored with the table when it becomes visible.
    """
    write_tables_together(df.sparkSession, namespace, {table: (df, properties)})


def write_tables_together(spark: SparkSession, namespace: str, contents: dict[str, tuple]) -> None:
    """Create or replace several published tables, {name: (content, properties)}, as `write_table_overwrite` does.

    All contents are written before the first name is switched, which takes one
    catalog call each. If anything fails, names that were switched show their
    old content again.
    """
    require_namespace(spark, namespace)
    written: dict[str, str] = {}
    undo = []
    before = {table: current_version(spark, namespace, table) for table in contents}
    try:
        records = {}
        for table, (df, properties) in contents.items():
            written[table] = f"{table}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
            df.write.format("parquet").mode("error").saveAsTable(qualified(namespace, written[table]))
            records[table] = (properties() if callable(properties) else properties) or {}
        for table, version in written.items():
            undo.append(_set_aside(spark, namespace, table, before))
            _point(spark, namespace, table, version, records[table])
    except Exception:
        for restore in reversed(undo):
            restore()
        for version in written.values():
            spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, version)}")
        raise
    for table, version in written.items():
        for old in _version_tables(spark, namespace, table):
            if not any(v and old.lower().startswith(v.lower()) for v in (version, before[table])):
                spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, old)}")


def _set_aside(spark: SparkSession, namespace: str, table: str, before: dict[str, str | None]):
    """Make room for a new view of a published name; returns a function that brings back what was there."""
    name = qualified(namespace, table)
    if not table_exists(spark, namespace, table):
        return lambda: spark.sql(f"DROP VIEW IF EXISTS {name}")
    if _is_view(spark, namespace, table):
        kept = {k: v for k, v in table_properties(spark, namespace, table).items() if k.startswith("seagrid.")}
        return lambda: _point(spark, namespace, table, before[table], kept)
    before[table] = f"{table}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
    aside = qualified(namespace, before[table])
    spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")

    def restore():
        spark.sql(f"DROP VIEW IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")

    return restore


def set_aside(spark: SparkSession, namespace: str, table: str) -> None:
    """Make room for a view under a published name: an ordinary table there becomes a version."""
    _set_aside(spark, namespace, table, {table: current_version(spark, namespace, table)})


def _is_view(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.getTable(f"{check_namespace(namespace)}.{_check_table(table)}").tableType == "VIEW"


def current_version(spark: SparkSession, namespace: str, table: str) -> str | None:
    """The managed table a published name shows, or None if nothing is published."""
    if not table_exists(spark, namespace, table):
        return None
    return table_properties(spark, namespace, table).get(VERSION_PROPERTY)


def append_batch(df: DataFrame, namespace: str, table: str, stream_id: str, batch_id: int) -> None:
    """Append one micro-batch of a stream to a published table, with the table's columns.

    The batch has a partition of its own, named by the stream and the batch, so
    writing it again after a restart replaces it and no other stream's rows are
    touched. Replacing the whole table later also replaces appended rows.
    """
    spark = df.sparkSession
    version = current_version(spark, namespace, table)
    columns = spark.table(qualified(namespace, version)).columns
    appended = f"{version}{APPENDED}"
    name = qualified(namespace, appended)
    if not table_exists(spark, namespace, appended):
        empty = spark.table(qualified(namespace, version)).limit(0)
        empty = empty.withColumns({"__stream": F.lit(""), "__batch": F.lit(0).cast("bigint")})
        empty.write.format("parquet").partitionBy("__stream", "__batch").saveAsTable(name)
        kept = table_properties(spark, namespace, table)
        _point(spark, namespace, table, version, {k: v for k, v in kept.items() if k.startswith("seagrid.")})
    view = f"seagrid_batch_{uuid.uuid4().hex[:12]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        partition = f"__stream = '{stream_id}', __batch = {int(batch_id)}"
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(qualified(namespace, table))


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the published tables in a namespace (catalog metadata only)."""
    return sorted(t.name for t in spark.catalog.listTables(check_namespace(namespace)) if VERSION_MARK not in t.name)


def table_properties(spark: SparkSession, namespace: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, table)}").collect()
    return {r["key"]: r["value"] for r in rows}
