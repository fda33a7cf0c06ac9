"""Dataset ingest: read, validate positions, snap to grids, publish, audit.

One pass over the input does all the work: the row counts and a content
fingerprint are observed (`DataFrame.observe`) while the published table is
written, so the input is scanned once when a schema is declared. The audit
counts are also stored as properties of the published table, which records
that the table is complete and which input it was built from.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.functions.positions import to_double, valid_position
from seagrid.operators.positions import enrich_with_grid, filter_valid_positions, swap_coordinates
from seagrid.plans import catalog
from seagrid.plans.datasets import ALL_DATASETS, MET, MP, OSU, DatasetSpec
from seagrid.plans.workspace import new_namespace
from seagrid.sources.csv import scan_csv_directory, scan_csv_file, scan_undeclared_csv

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("removed_rows", T.LongType()),
    ]
)

# Table properties that record a completed ingest.
PROP_TOTAL = "seagrid.total_rows"
PROP_KEPT = "seagrid.kept_rows"
PROP_FINGERPRINT = "seagrid.input_fingerprint"


@dataclass(frozen=True)
class Audit:
    dataset: str
    total_rows: int
    kept_rows: int

    @property
    def removed_rows(self) -> int:
        return self.total_rows - self.kept_rows

    def as_row(self) -> tuple:
        return (self.dataset, self.total_rows, self.kept_rows, self.removed_rows)


def audit_frame(spark: SparkSession, audits) -> DataFrame:
    return spark.createDataFrame([a.as_row() for a in audits], AUDIT_SCHEMA)


def open_input(spark: SparkSession, spec: DatasetSpec, input_root: str, fmt: str = "csv") -> DataFrame:
    """Open a dataset's input with its declared schema, if any; a missing path fails here."""
    path = spec.input_path(input_root, fmt)
    if fmt == "parquet":
        return (spark.read.schema(spec.schema) if spec.schema else spark.read).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported input format {fmt!r}")
    reader = scan_csv_directory if spec.folder else scan_csv_file
    return reader(spark, path, spec.schema)


def content_fingerprint(df: DataFrame) -> F.Column:
    """Order-independent fingerprint of all rows: the sum of per-row 64-bit hashes.

    A hash passes over nulls, so each column's null flag is hashed beside it.
    """
    parts = [part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return F.sum(F.xxhash64(*parts).cast("decimal(20,0)"))


def prepare(raw: DataFrame, spec: DatasetSpec, swap: bool = False) -> DataFrame:
    """Coordinates as doubles (unparseable text becomes null), optionally swapped."""
    fixed = raw
    for c in (spec.lat, spec.lon):
        if not isinstance(raw.schema[c].dataType, T.DoubleType):
            fixed = fixed.withColumn(c, to_double(c))
    return swap_coordinates(fixed, spec.lat, spec.lon) if swap else fixed


def enrich(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rows with a valid position, all columns kept, then r_lat, r_lon, 1r_lat, 1r_lon."""
    return enrich_with_grid(filter_valid_positions(df, spec.lat, spec.lon), spec.lat, spec.lon)


def ingest_frame(spark: SparkSession, spec: DatasetSpec, raw: DataFrame, namespace: str, swap: bool = False) -> Audit:
    """Publish `raw` as the dataset's table in an existing namespace and return its audit."""
    catalog.require_namespace(spark, namespace)
    prepared = prepare(raw, spec, swap)
    obs = Observation(f"ingest_{spec.name}_{uuid.uuid4().hex[:8]}")
    observed = prepared.observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid_position(spec.lat, spec.lon)).alias("kept_rows"),
        content_fingerprint(prepared).alias("fingerprint"),
    )

    def completion() -> dict[str, str]:
        m = obs.get
        return {
            PROP_TOTAL: str(m["total_rows"]),
            PROP_KEPT: str(m["kept_rows"]),
            PROP_FINGERPRINT: str(m["fingerprint"]),
        }

    catalog.write_table_overwrite(enrich(observed, spec), namespace, spec.table, completion)
    m = obs.get
    audit = Audit(spec.name, int(m["total_rows"]), int(m["kept_rows"]))
    log.info("ingest %s: total=%d kept=%d removed=%d", spec.name, audit.total_rows, audit.kept_rows, audit.removed_rows)
    return audit


def ingest(
    spark: SparkSession, spec: DatasetSpec, input_root: str, namespace: str, fmt: str = "csv", swap: bool = False
) -> Audit:
    """Read one dataset, drop invalid positions, add grid columns and replace its table."""
    catalog.require_namespace(spark, namespace)
    return ingest_frame(spark, spec, open_input(spark, spec, input_root, fmt), namespace, swap)


def ingest_undeclared(spark: SparkSession, path: str, lat: str, lon: str, namespace: str, table: str) -> DataFrame:
    """Publish a CSV file or folder of which only the coordinate columns are known; returns the audit row.

    Column types follow from all values (`scan_undeclared_csv`).
    """
    spec = DatasetSpec(table, table, lat, lon, table)
    return audit_frame(spark, [ingest_frame(spark, spec, scan_undeclared_csv(spark, path), namespace)])


def refresh_all(spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv", datasets=ALL_DATASETS) -> DataFrame:
    """Open all inputs, reset the namespace, rebuild every dataset table; return the audit rows.

    Inputs are opened before anything is dropped, so a missing input fails the
    run with the old tables intact. An unsafe namespace name fails before the
    catalog is touched.
    """
    catalog.check_namespace(namespace)
    opened = [(spec, open_input(spark, spec, input_root, fmt)) for spec in datasets]
    catalog.reset_namespace(spark, namespace)
    # The datasets are independent, so their jobs run concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=max(1, len(opened))) as pool:
        audits = list(pool.map(lambda item: ingest_frame(spark, item[0], item[1], namespace), opened))
    return audit_frame(spark, audits)


def refresh_split_route(
    spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv", datasets=ALL_DATASETS, parallel: bool = True
) -> DataFrame:
    """The scheduled route: a reset job, then one independent ingest job per dataset.

    Each ingest writes only its own table and can be rerun alone; here they run
    as concurrent Spark jobs of one application.
    """
    catalog.reset_namespace(spark, namespace)

    def one(spec: DatasetSpec) -> Audit:
        return ingest(spark, spec, input_root, namespace, fmt)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(datasets)) as pool:
            audits = list(pool.map(one, datasets))
    else:
        audits = [one(spec) for spec in datasets]
    return audit_frame(spark, audits)


def input_fingerprint(spark: SparkSession, spec: DatasetSpec, input_root: str, fmt: str = "csv") -> tuple[int, int, str]:
    """(total_rows, kept_rows, fingerprint) of a dataset's current input, in one aggregation pass."""
    prepared = prepare(open_input(spark, spec, input_root, fmt), spec)
    row = prepared.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid_position(spec.lat, spec.lon)).alias("kept_rows"),
        content_fingerprint(prepared).alias("fingerprint"),
    ).first()
    return int(row["total_rows"]), int(row["kept_rows"]), str(row["fingerprint"])


def completed_audit(spark: SparkSession, spec: DatasetSpec, namespace: str) -> dict[str, str] | None:
    """The completion record of a published table, or None if it is missing or incomplete."""
    if not catalog.table_exists(spark, namespace, spec.table):
        return None
    props = catalog.table_properties(spark, namespace, spec.table)
    if not all(k in props for k in (PROP_TOTAL, PROP_KEPT, PROP_FINGERPRINT)):
        return None
    return props


def resume_refresh(
    spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv", datasets=ALL_DATASETS
) -> DataFrame:
    """Rebuild only the dataset tables that are missing, incomplete or built from other input.

    A table is current when its completion record matches the input's row
    counts and content fingerprint and its row count equals the kept count.
    Tables are replaced through staging, so no partial table is ever visible.
    """
    catalog.check_namespace(namespace)
    opened = [(spec, open_input(spark, spec, input_root, fmt)) for spec in datasets]
    catalog.ensure_namespace(spark, namespace)
    rows = []
    for spec, raw in opened:
        props = completed_audit(spark, spec, namespace)
        current = False
        if props is not None:
            total, kept, fp = input_fingerprint(spark, spec, input_root, fmt)
            current = (
                props[PROP_FINGERPRINT] == fp
                and int(props[PROP_TOTAL]) == total
                and int(props[PROP_KEPT]) == kept
                and catalog.read_table(spark, namespace, spec.table).count() == kept
            )
        if current:
            rows.append((spec.name, total, kept, total - kept, False))
        else:
            a = ingest_frame(spark, spec, raw, namespace)
            rows.append((spec.name, a.total_rows, a.kept_rows, a.removed_rows, True))
    schema = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("rebuilt", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def ingest_meteorological(spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv") -> DataFrame:
    """Weather folder -> valid positions -> grid columns -> met_data; returns the audit row."""
    return audit_frame(spark, [ingest(spark, MET, input_root, namespace, fmt)])


def ingest_microplastic(spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv", swap: bool = False) -> DataFrame:
    """Microplastic file -> valid positions -> grid columns -> mp_data; returns the audit row.

    `swap=True` exchanges the coordinates of every row first, for a delivery
    known to be transposed as a whole.
    """
    return audit_frame(spark, [ingest(spark, MP, input_root, namespace, fmt, swap)])


def ingest_oceanographic(spark: SparkSession, input_root: str, namespace: str, fmt: str = "csv") -> DataFrame:
    """Ocean-surface file -> valid positions -> grid columns -> osu_data; returns the audit row."""
    return audit_frame(spark, [ingest(spark, OSU, input_root, namespace, fmt)])


def reset_namespace_job(spark: SparkSession, root: str) -> DataFrame:
    """Reset a namespace holding a stale table, publish osu_data, and list what the namespace holds.

    Returns one row per table: its name and row count (only osu_data remains).
    """
    ns = new_namespace("reset")
    catalog.ensure_namespace(spark, ns)
    catalog.write_table_overwrite(spark.read.parquet(OSU.input_path(root, "parquet")).limit(1), ns, "stale_table")
    catalog.reset_namespace(spark, ns)
    ingest(spark, OSU, root, ns, fmt="parquet")
    rows = [(t, catalog.read_table(spark, ns, t).count()) for t in catalog.list_tables(spark, ns)]
    return spark.createDataFrame(rows, "table_name string, row_count long")


# What the reset job leaves: only the freshly published ocean-surface table.
RESET_NAMESPACE_SQL = """
SELECT 'osu_data' AS table_name, count(*) AS row_count FROM osu_readings
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT isnan(Latitude) AND NOT isnan(Longitude)
  AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
"""
