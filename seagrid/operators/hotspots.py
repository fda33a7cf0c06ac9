"""Hotspots of samples on the sphere: connected map cells in which samples lie dense."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.positions import great_circle_nm, snap
from seagrid.operators.grid import cell_key, number_or_null
from seagrid.operators.positions import filter_valid_positions
from seagrid.operators.regions import connected_regions, neighbour_edges
from seagrid.plans.workspace import materialize
from seagrid.sources import tables

#: A cell is dense when samples around it lie this many times as dense as around the average sample.
TIMES_DENSER = 1.0
#: Fewer samples in a cell and those that touch it are never dense.
LEAST_SAMPLES = 3


def dense_cells(cells: DataFrame, times: float = TIMES_DENSER, least: int = LEAST_SAMPLES) -> DataFrame:
    """Those cells (key, cell_lat, cell_lon, n) around which samples lie dense.

    The samples of a 1-degree cell and of the eight around it are set against the
    area of these nine. The limit follows from all samples, so more samples in the
    same places give the same cells.
    """
    touching = neighbour_edges(cells).join(cells.select(F.col("key").alias("dst"), "n"), "dst")
    around = touching.groupBy(F.col("src").alias("key")).agg(F.sum("n").alias("n_around"))
    near = F.col("n") + F.coalesce("n_around", F.lit(0))
    # Towards the poles cells get narrower; at a pole, half a cell remains.
    density = near / F.cos(F.radians(F.least(F.abs("cell_lat"), F.lit(89.75))))
    found = cells.join(around, "key", "left").withColumns({"near": near, "density": density})
    average = found.agg(F.sum(F.col("n") * F.col("density")) / F.sum("n")).first()[0]
    return found.where((F.col("near") >= least) & (F.col("density") >= F.lit(average) * times)).select(*cells.columns)


def sample_hotspots(samples: DataFrame, times: float = TIMES_DENSER, least: int = LEAST_SAMPLES) -> DataFrame:
    """The hotspot of every sample with a valid position.

    Returns sample_id, cluster_id (1 is the hotspot with most samples), its centre, its
    number of samples, their mean concentration and the sample's distance to the
    centre. Samples outside dense cells belong to no hotspot and have nulls there.
    All but the samples themselves is worked out on a table of at most 65,341 cells.
    """
    la, lo = F.radians("Latitude"), F.radians("Longitude")
    used = filter_valid_positions(samples, "Latitude", "Longitude").select(
        "sample_id", "Latitude", "Longitude", number_or_null("particles_per_m3").alias("value"),
        cell_key(snap("Latitude", 0), snap("Longitude", 0), 0).alias("key"),
    )
    cells = used.groupBy("key", snap("Latitude", 0).alias("cell_lat"), snap("Longitude", 0).alias("cell_lon")).agg(
        F.count("*").alias("n"),
        F.sum(F.cos(la) * F.cos(lo)).alias("x"), F.sum(F.cos(la) * F.sin(lo)).alias("y"), F.sum(F.sin(la)).alias("z"),
        F.sum("value").alias("value_sum"), F.count("value").alias("value_n"),
    )
    cells = materialize(cells, "hotspot_cells")
    labelled = materialize(connected_regions(materialize(dense_cells(cells, times, least), "dense_cells")), "hotspot_regions")
    totals = labelled.groupBy("label").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "z", "value_sum", "value_n")])
    hotspots = totals.select(
        "label",
        F.row_number().over(Window.orderBy(F.desc("n"), "label")).alias("cluster_id"),
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("centre_lat"),
        F.degrees(F.atan2("y", "x")).alias("centre_lon"),
        F.col("n").alias("cluster_samples"),
        F.when(F.col("value_n") > 0, F.col("value_sum") / F.col("value_n")).alias("cluster_mean_particles_per_m3"),
    )
    columns = hotspots.columns[1:]
    of_cell = materialize(labelled.select("key", "label").join(hotspots, "label").select("key", *columns), "hotspots")
    return used.join(of_cell, "key", "left").select(
        "sample_id", *columns, great_circle_nm("Latitude", "Longitude", "centre_lat", "centre_lon").alias("distance_to_centre_nm")
    )


def cluster_sample_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    """Hotspots of the microplastic samples."""
    return sample_hotspots(tables.mp_samples(spark, root))
