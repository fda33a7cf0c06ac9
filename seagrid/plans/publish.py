"""Publishing map layers and the weather table for the dashboard."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap
from seagrid.operators.positions import filter_valid_positions, quarantine_invalid_positions
from seagrid.operators.quality import repair_swapped_batches
from seagrid.plans import catalog
from seagrid.plans.datasets import ALL_DATASETS, MET
from seagrid.plans.ingest import enrich, prepare
from seagrid.plans.workspace import materialize, new_namespace
from seagrid.sources import tables
from seagrid.sources.uploads import ID_COLUMNS, UPLOAD_FOLDERS, parse_uploads, rejected_uploads

log = logging.getLogger(__name__)

LAYER_DECIMALS = (0, 1)


def cell_layer(df: DataFrame, lat: str, lon: str, decimals: int) -> DataFrame:
    """Occupied cells of valid rows at one resolution, with their row counts."""
    return (
        filter_valid_positions(df, lat, lon)
        .groupBy(snap(lat, decimals).alias("cell_lat"), snap(lon, decimals).alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )


def layer_table(dataset: str, decimals: int) -> str:
    return f"{dataset}_cells_{decimals}"


def cell_layers(df: DataFrame, lat: str, lon: str, decimals=LAYER_DECIMALS) -> DataFrame:
    """Occupied cells at several resolutions from one scan and one aggregation: (decimals, cell_lat, cell_lon, n_obs)."""
    per_row = F.explode(
        F.array(*[F.struct(F.lit(d).cast("int").alias("d"), snap(lat, d).alias("a"), snap(lon, d).alias("b")) for d in decimals])
    )
    cells = filter_valid_positions(df, lat, lon).select(per_row.alias("c"))
    return cells.groupBy(
        F.col("c.d").alias("decimals"), F.col("c.a").alias("cell_lat"), F.col("c.b").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("n_obs"))


def publish_map_layers(spark: SparkSession, root: str, namespace: str) -> DataFrame:
    """Write the six layer tables <dataset>_cells_<decimals>, each replaced atomically; return all layers.

    Each dataset is scanned and aggregated once for both resolutions; the
    small result is checkpointed and split into its two tables.
    """
    catalog.ensure_namespace(spark, namespace)
    frames = []
    for spec in ALL_DATASETS:
        raw = tables.load_table(spark, root, spec.source)
        layers = materialize(cell_layers(raw, spec.lat, spec.lon), "map_layers")
        for d in LAYER_DECIMALS:
            name = layer_table(spec.name, d)
            layer = layers.where(F.col("decimals") == d).select("cell_lat", "cell_lon", "n_obs")
            catalog.write_table_overwrite(layer, namespace, name)
            frames.append(
                catalog.read_table(spark, namespace, name).select(
                    F.lit(spec.name).alias("dataset"), F.lit(d).cast("int").alias("decimals"), "cell_lat", "cell_lon", "n_obs"
                )
            )
    return reduce(DataFrame.unionByName, frames)


def publish_map_layers_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_map_layers(spark, root, new_namespace("layers"))


def _layers_sql() -> str:
    parts = []
    for spec in ALL_DATASETS:
        for d in LAYER_DECIMALS:
            parts.append(
                f"SELECT '{spec.name}' AS dataset, CAST({d} AS INTEGER) AS decimals, "
                f"{snap_sql(spec.lat, d)} AS cell_lat, {snap_sql(spec.lon, d)} AS cell_lon, count(*) AS n_obs "
                f"FROM {spec.source} WHERE {valid_sql(spec.lat, spec.lon)} GROUP BY 3, 4"
            )
    return "\nUNION ALL\n".join(parts)


PUBLISH_MAP_LAYERS_SQL = _layers_sql()


def publish_weather_table(spark: SparkSession, raw: DataFrame, namespace: str) -> DataFrame:
    """Replace met_data with the grid-enriched valid rows of `raw`; readers see old or new, never partial."""
    catalog.write_table_overwrite(enrich(prepare(raw, MET), MET), namespace, MET.table)
    return catalog.read_table(spark, namespace, MET.table)


def publish_table_atomic_overwrite_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish met_data over an older version of it and read the result back.

    The namespace first holds a sibling table and an older met_data with
    another schema; the new content then replaces it, schema included, and the
    sibling stays untouched.
    """
    ns = new_namespace("publish")
    catalog.ensure_namespace(spark, ns)
    met = tables.met_obs(spark, root)
    catalog.write_table_overwrite(cell_layer(met, "LAT", "LONG", 0), ns, "met_cells_0")
    catalog.write_table_overwrite(met.select("obs_id"), ns, MET.table)
    return publish_weather_table(spark, met, ns)


def publish_position_quarantine(spark: SparkSession, met: DataFrame, namespace: str, table: str = "met_quarantine") -> DataFrame:
    """Write weather rows failing the position check, with their reason, to a quarantine table.

    The run audit, one row per reason with its row count, is published as
    `<table>_audit` and returned.
    """
    catalog.ensure_namespace(spark, namespace)
    catalog.write_table_overwrite(quarantine_invalid_positions(met, MET.lat, MET.lon), namespace, table)
    counts = catalog.read_table(spark, namespace, table).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    catalog.write_table_overwrite(counts, namespace, f"{table}_audit")
    return catalog.read_table(spark, namespace, f"{table}_audit")


def quarantine_invalid_positions_published_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table as published (the count per reason is published beside it)."""
    ns = new_namespace("quarantine")
    publish_position_quarantine(spark, tables.met_obs(spark, root), ns)
    return catalog.read_table(spark, ns, "met_quarantine")


def publish_delivered_lines(spark: SparkSession, lines: DataFrame, namespace: str) -> DataFrame:
    """Split delivered lines: rejected ones to `upload_quarantine`, good rows to `<dataset>_delivered`.

    Returns the quarantine table.
    """
    catalog.ensure_namespace(spark, namespace)
    catalog.write_table_overwrite(rejected_uploads(lines), namespace, "upload_quarantine")
    for dataset in UPLOAD_FOLDERS:
        good = parse_uploads(lines, dataset).where(F.col(ID_COLUMNS[dataset]).isNotNull())
        catalog.write_table_overwrite(good, namespace, f"{dataset}_delivered")
    return catalog.read_table(spark, namespace, "upload_quarantine")


def quarantine_bad_upload_lines_published_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_delivered_lines(spark, tables.upload_lines(spark, root), new_namespace("uploads"))


def publish_repaired_microplastic(spark: SparkSession, samples: DataFrame, namespace: str) -> DataFrame:
    """Replace mp_data with transposed batches repaired; returns the per-batch report."""
    catalog.ensure_namespace(spark, namespace)
    repaired, report = repair_swapped_batches(samples)
    catalog.write_table_overwrite(repaired, namespace, "mp_data")
    swapped = [r["lab_batch"] for r in report.where(F.col("swapped")).select("lab_batch").collect()]
    log.info("transposed lab batches repaired: %s", ", ".join(sorted(swapped)) or "none")
    return report


def repair_swapped_batches_published_job(spark: SparkSession, root: str) -> DataFrame:
    """mp_data as published after repairing transposed batches."""
    ns = new_namespace("repair")
    publish_repaired_microplastic(spark, tables.mp_samples(spark, root), ns)
    return catalog.read_table(spark, ns, "mp_data")
