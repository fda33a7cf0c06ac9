"""Row counts, removal audits, previews and missing-value profiles.

Counts are global aggregations: each task counts its split and only one
partial count per task crosses the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import valid_position
from seagrid.operators.positions import enrich_with_grid, filter_valid_positions
from seagrid.plans.datasets import ALL_DATASETS, MP
from seagrid.sources import tables


def count_rows(df: DataFrame) -> DataFrame:
    """Global COUNT(*) as one row with total_rows."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def audit_removed_rows(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """total_rows, kept_rows (valid positions) and removed_rows = total - kept, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(valid_position(lat, lon)).alias("kept_rows")
    ).withColumn("removed_rows", F.col("total_rows") - F.col("kept_rows"))


def _per_dataset(spark: SparkSession, root: str, fn) -> DataFrame:
    parts = [fn(tables.load_table(spark, root, spec.source), spec).select(F.lit(spec.name).alias("dataset"), "*") for spec in ALL_DATASETS]
    return reduce(DataFrame.unionByName, parts)


def count_rows_per_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count of each of the three datasets."""
    return _per_dataset(spark, root, lambda df, spec: count_rows(df))


def audit_removed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and removed by the position check, per dataset."""
    return _per_dataset(spark, root, lambda df, spec: audit_removed_rows(df, spec.lat, spec.lon))


COUNT_ROWS_PER_DATASET_SQL = """
SELECT 'met' AS dataset, count(*) AS total_rows FROM met_obs
UNION ALL SELECT 'mp', count(*) FROM mp_samples
UNION ALL SELECT 'osu', count(*) FROM osu_readings
"""

AUDIT_REMOVED_ROWS_SQL = f"""
SELECT dataset, total_rows, kept_rows, total_rows - kept_rows AS removed_rows FROM (
  SELECT 'met' AS dataset, count(*) AS total_rows, count(*) FILTER (WHERE {valid_sql('LAT', 'LONG')}) AS kept_rows FROM met_obs
  UNION ALL
  SELECT 'mp', count(*), count(*) FILTER (WHERE {valid_sql('Latitude', 'Longitude')}) FROM mp_samples
  UNION ALL
  SELECT 'osu', count(*), count(*) FILTER (WHERE {valid_sql('Latitude', 'Longitude')}) FROM osu_readings
)
"""


def preview_rows(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first n rows; with `order_by`, the n smallest by those columns (a distributed top-k)."""
    if order_by:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        return df.orderBy(*cols).limit(n)
    return df.limit(n)


def preview_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 grid-enriched valid microplastic rows with the smallest sample_id."""
    mp = filter_valid_positions(tables.mp_samples(spark, root), MP.lat, MP.lon)
    return preview_rows(enrich_with_grid(mp, MP.lat, MP.lon), 20, "sample_id")


PREVIEW_ROWS_SQL = f"""
SELECT *, {snap_sql('Latitude', 0)} AS r_lat, {snap_sql('Longitude', 0)} AS r_lon,
       {snap_sql('Latitude', 1)} AS "1r_lat", {snap_sql('Longitude', 1)} AS "1r_lon"
FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')}
ORDER BY sample_id LIMIT 20
"""


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row_count, null_count and nan_count (NaN only exists in float columns).

    All counts come from one aggregation pass; the wide result row is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan__{f.name}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`n__{f.name}`").alias("null_count"),
                F.col(f"`nan__{f.name}`").alias("nan_count"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.col("__rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "nan_count"
    )


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value profile of the three raw datasets."""
    parts = [column_null_profile(tables.load_table(spark, root, spec.source), spec.source) for spec in ALL_DATASETS]
    return reduce(DataFrame.unionByName, parts)
