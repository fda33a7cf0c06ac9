"""Keyed merges into published tables: corrected messages and re-delivered samples.

Merging corrections again, in any order or split, gives the same table, and only
the parts that they change are rewritten. Merging samples again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.plans import catalog
from seagrid.plans.keyed import merge_latest
from seagrid.plans.workspace import new_namespace
from seagrid.sources import tables
from seagrid.sources.uploads import UPLOAD_TYPES, parse_uploads

# Columns a delivered microplastic file carries besides sample_id.
MP_DELIVERED = [c for c in UPLOAD_TYPES["mp"] if c != "sample_id"]


def merge_met_corrections(spark: SparkSession, deliveries: DataFrame, namespace: str, table: str = "met_current") -> DataFrame:
    """Merge a delivery of weather messages into the table keyed by obs_id; the later receipt wins."""
    catalog.ensure_namespace(spark, namespace)
    merge_latest(deliveries, namespace, table, "obs_id", "received_at")
    return catalog.read_table(spark, namespace, table)


def upsert_met_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """The current row per message id after merging all deliveries (a second merge changes nothing)."""
    ns = new_namespace("corrections")
    met = tables.met_obs(spark, root)
    merge_met_corrections(spark, met, ns)
    return merge_met_corrections(spark, met, ns)


UPSERT_MET_CORRECTIONS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn FROM met_obs
) WHERE _rn = 1
"""


def delivered_samples(lines: DataFrame) -> DataFrame:
    """Accepted microplastic lines, one per sample_id: the greatest (file_path, line_no) wins."""
    parsed = parse_uploads(lines, "mp", text_nulls=("", "n/a")).where(F.col("sample_id").isNotNull())
    order = F.struct("file_path", "line_no")
    packed = F.struct(*[F.col(c) for c in MP_DELIVERED])
    return parsed.groupBy("sample_id").agg(F.max_by(packed, order).alias("_s")).select("sample_id", "_s.*")


def merge_redeliveries(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Samples updated from delivered files by sample_id, plus new samples.

    A matched sample takes the delivered non-null values; a new sample gets
    null for the columns a delivery does not carry.
    """
    src = delivered_samples(lines).select("sample_id", *[F.col(c).alias(f"_src_{c}") for c in MP_DELIVERED])
    merged = samples.join(src, "sample_id", "full_outer")
    cols = []
    for f in samples.schema.fields:
        if f.name in MP_DELIVERED:
            cols.append(F.coalesce(F.col(f"_src_{f.name}"), F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return merged.select(*cols)


def merge_mp_redeliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """The sample table after merging the delivered microplastic files, published and read back."""
    ns = new_namespace("mp_merge")
    catalog.ensure_namespace(spark, ns)
    lines = tables.upload_lines(spark, root)
    catalog.write_table_overwrite(tables.mp_samples(spark, root), ns, "mp_samples")
    for _ in range(2):
        current = catalog.read_table(spark, ns, "mp_samples")
        catalog.write_table_overwrite(merge_redeliveries(current, lines), ns, "mp_samples")
    return catalog.read_table(spark, ns, "mp_samples")
