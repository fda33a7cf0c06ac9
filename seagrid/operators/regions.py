"""Connected regions of occupied grid cells.

Cells touch when their latitudes differ by at most one step and their
longitudes by at most one step modulo 360°, so the cells at +180° and -180°
are neighbours. Regions are found by label propagation with pointer jumping:
each cell repeatedly takes the smallest label among itself and its
neighbours, then the label of its label, until nothing changes. Labels are
cell keys ordered by latitude then longitude, so a region's label is its
smallest cell. The number of rounds grows with the logarithm of a region's
diameter, and every round is a pair of joins over the occupied cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap
from seagrid.operators.grid import cell_key
from seagrid.operators.positions import filter_valid_positions
from seagrid.plans.workspace import materialize
from seagrid.sources import tables


def neighbour_edges(cells: DataFrame) -> DataFrame:
    """(src, dst) cell-key pairs of touching occupied cells, in both directions (whole-degree cells)."""
    offsets = F.array(*[F.lit(d) for d in (-1.0, 0.0, 1.0)])
    shifts = F.array(*[F.lit(s) for s in (-360.0, 0.0, 360.0)])
    cand = (
        cells.select("key", "cell_lat", "cell_lon")
        .withColumn("_dlat", F.explode(offsets))
        .withColumn("_dlon", F.explode(offsets))
        .withColumn("_shift", F.explode(shifts))
        .select(
            F.col("key").alias("src"),
            (F.col("cell_lat") + F.col("_dlat")).alias("n_lat"),
            (F.col("cell_lon") + F.col("_dlon") + F.col("_shift")).alias("n_lon"),
        )
        .where(F.col("n_lat").between(-90.0, 90.0) & F.col("n_lon").between(-180.0, 180.0))
    )
    other = cells.select(F.col("key").alias("dst"), F.col("cell_lat").alias("n_lat"), F.col("cell_lon").alias("n_lon"))
    return cand.join(other, ["n_lat", "n_lon"]).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def connected_regions(cells: DataFrame) -> DataFrame:
    """Label every cell (key, cell_lat, cell_lon) with the smallest key of its region."""
    edges = materialize(neighbour_edges(cells), "region_edges")
    labels = materialize(cells.select("key", F.col("key").alias("label")), "region_labels")
    while True:
        via_edges = edges.join(labels.withColumnRenamed("key", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("n_label")
        )
        step = labels.join(via_edges.withColumnRenamed("src", "key"), "key", "left").select(
            "key", F.least("label", F.coalesce("n_label", "label")).alias("label")
        )
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.key")).select(
            F.col("a.key").alias("key"), F.least(F.col("a.label"), F.col("b.label")).alias("label")
        )
        jumped = materialize(jumped, "region_labels")
        changed = jumped.join(labels, ["key", "label"], "left_anti").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return cells.join(labels, "key")


def cell_connected_regions(samples: DataFrame, lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """Occupied 1° cells of valid samples with particles > 0, each with its region's smallest cell and size."""
    rows = filter_valid_positions(samples, lat, lon).where(F.col("particles_per_m3") > 0)
    cells = rows.select(snap(lat, 0).alias("cell_lat"), snap(lon, 0).alias("cell_lon")).distinct()
    cells = cells.withColumn("key", cell_key(F.col("cell_lat"), F.col("cell_lon"), 0))
    labelled = connected_regions(cells)
    firsts = labelled.where(F.col("key") == F.col("label")).select(
        F.col("label"), F.col("cell_lat").alias("region_lat"), F.col("cell_lon").alias("region_lon")
    )
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("region_cells"))
    return labelled.join(firsts, "label").join(sizes, "label").select(
        "cell_lat", "cell_lon", "region_lat", "region_lon", "region_cells"
    )


def cell_connected_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return cell_connected_regions(tables.mp_samples(spark, root))


# Occupied cells, for checks: the region structure itself is verified against a
# breadth-first search in the tests.
OCCUPIED_MP_CELLS_SQL = f"""
SELECT DISTINCT {snap_sql('Latitude', 0)} AS cell_lat, {snap_sql('Longitude', 0)} AS cell_lon
FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')} AND particles_per_m3 > 0
"""
