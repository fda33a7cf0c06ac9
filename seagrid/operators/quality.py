"""Data-quality checks: sensor ranges, repeated messages and transposed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import valid_position
from seagrid.operators.positions import enrich_with_grid, filter_valid_positions
from seagrid.sources import tables

# Plausible ranges of the ocean-surface sensors, both ends inclusive.
OSU_SENSOR_RANGES = {
    "sea_temp_c": (-2.5, 35.0),
    "salinity_psu": (2.0, 42.0),
    "pco2_uatm": (100.0, 1000.0),
    "dissolved_o2_umol_kg": (0.0, 500.0),
    "chlorophyll_ug_l": (0.0, 50.0),
}

# A lab batch is called transposed when more than half of its rows fit a swap
# and it has at least this many rows.
MIN_BATCH_ROWS = 5


def _total(flags):
    acc = flags[0]
    for f in flags[1:]:
        acc = acc + f
    return acc.cast("int")


def osu_sensor_range_flags(osu: DataFrame) -> DataFrame:
    """Per reading: sensor values missing (null or NaN), present but out of range, and the cleaned status."""
    missing, out = [], []
    for name, (lo, hi) in OSU_SENSOR_RANGES.items():
        c = F.col(name)
        absent = c.isNull() | F.isnan(c)
        missing.append(F.when(absent, 1).otherwise(0))
        out.append(F.when(~absent & ~c.between(lo, hi), 1).otherwise(0))
    return osu.select(
        "reading_id",
        _total(missing).alias("n_missing"),
        _total(out).alias("n_out_of_range"),
        F.lower(F.trim("sensor_status")).alias("status_clean"),
    )


def osu_sensor_range_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return osu_sensor_range_flags(tables.osu_readings(spark, root))


def _osu_flags_sql() -> str:
    miss = " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 1 ELSE 0 END" for c in OSU_SENSOR_RANGES)
    out = " + ".join(
        f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND NOT ({c} BETWEEN {lo} AND {hi}) THEN 1 ELSE 0 END"
        for c, (lo, hi) in OSU_SENSOR_RANGES.items()
    )
    return f"""
SELECT reading_id, CAST({miss} AS INTEGER) AS n_missing, CAST({out} AS INTEGER) AS n_out_of_range,
       lower(trim(sensor_status)) AS status_clean
FROM osu_readings
"""


OSU_SENSOR_RANGE_FLAGS_SQL = _osu_flags_sql()


def deduplicate_messages(met: DataFrame) -> DataFrame:
    """Exact repeats removed (nulls and NaN compare equal); corrections with another receipt time stay.

    A hash distinct over all columns: every map task drops its own copies
    before the shuffle.
    """
    return met.distinct()


def deduplicate_met_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return deduplicate_messages(tables.met_obs(spark, root))


DEDUPLICATE_MET_MESSAGES_SQL = "SELECT DISTINCT * FROM met_obs"


def fits_transposition(lat, lon) -> F.Column:
    """A position that is invalid as given but valid with the coordinates exchanged."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    ok = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & (F.abs(lat) > 90) & (F.abs(lat) <= 180) & (F.abs(lon) <= 90)
    )
    return F.coalesce(ok, F.lit(False))


def detect_swapped_batches(samples: DataFrame, lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """Per lab batch: rows, rows that fit a transposition, invalid rows, and whether it is swapped."""
    return (
        samples.groupBy("lab_batch")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count_if(fits_transposition(lat, lon)).alias("n_fit"),
            F.count_if(~valid_position(lat, lon)).alias("n_invalid"),
        )
        .withColumn(
            "swapped", (F.col("n_fit") * 2 > F.col("n_samples")) & (F.col("n_samples") >= MIN_BATCH_ROWS)
        )
    )


def detect_swapped_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return detect_swapped_batches(tables.mp_samples(spark, root))


_FIT_SQL = (
    "(Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT isnan(Latitude) AND NOT isnan(Longitude) "
    "AND abs(Latitude) > 90 AND abs(Latitude) <= 180 AND abs(Longitude) <= 90)"
)

DETECT_SWAPPED_BATCHES_SQL = f"""
SELECT lab_batch, count(*) AS n_samples, count(*) FILTER (WHERE {_FIT_SQL}) AS n_fit,
       count(*) FILTER (WHERE NOT coalesce({valid_sql('Latitude', 'Longitude')}, false)) AS n_invalid,
       (count(*) FILTER (WHERE {_FIT_SQL}) * 2 > count(*) AND count(*) >= 5) AS swapped
FROM mp_samples GROUP BY 1
"""


def repair_swapped_batches(samples: DataFrame, lat: str = "Latitude", lon: str = "Longitude") -> tuple[DataFrame, DataFrame]:
    """Exchange coordinates for every row of a transposed batch, drop invalid positions, add grid columns.

    Returns (repaired rows, batch report). The batch report has one row per
    lab batch, so joining it back is a broadcast of a small aggregate.
    """
    report = detect_swapped_batches(samples, lat, lon)
    flags = report.select("lab_batch", F.col("swapped").alias("_swapped"))
    joined = samples.join(flags, "lab_batch", "left")
    sw = F.coalesce(F.col("_swapped"), F.lit(False))
    fixed = joined.withColumns(
        {lat: F.when(sw, F.col(lon)).otherwise(F.col(lat)), lon: F.when(sw, F.col(lat)).otherwise(F.col(lon))}
    ).select(*samples.columns)
    return enrich_with_grid(filter_valid_positions(fixed, lat, lon), lat, lon), report


def repair_swapped_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Repaired microplastic rows (the publishing plan writes them as mp_data)."""
    repaired, _ = repair_swapped_batches(tables.mp_samples(spark, root))
    return repaired


REPAIR_SWAPPED_BATCHES_SQL = f"""
WITH b AS ({DETECT_SWAPPED_BATCHES_SQL}),
f AS (
  SELECT sample_id, sample_code, platform_code, sampled_at,
         CASE WHEN b.swapped THEN Longitude ELSE Latitude END AS Latitude,
         CASE WHEN b.swapped THEN Latitude ELSE Longitude END AS Longitude,
         s.lab_batch, volume_l, particles_per_m3, fibre_count, fragment_count, polymers, analysed_at, notes
  FROM mp_samples s LEFT JOIN b ON b.lab_batch = s.lab_batch
)
SELECT *, {snap_sql('Latitude', 0)} AS r_lat, {snap_sql('Longitude', 0)} AS r_lon,
       {snap_sql('Latitude', 1)} AS "1r_lat", {snap_sql('Longitude', 1)} AS "1r_lon"
FROM f WHERE {valid_sql('Latitude', 'Longitude')}
"""
