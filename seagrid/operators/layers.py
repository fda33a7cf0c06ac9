"""Dashboard layers over time: per-leg cell layers, daily ocean-surface summaries, monthly cell trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap
from seagrid.functions.timeparts import utc_date, utc_month_start
from seagrid.operators.grid import number_or_null
from seagrid.operators.legs import assign_leg
from seagrid.operators.positions import filter_valid_positions
from seagrid.operators.quality import OSU_SENSOR_RANGES
from seagrid.plans.datasets import MET, MP, OSU
from seagrid.sources import tables

# Time column of each dataset.
TIME_COLUMNS = {"met": "obs_time", "mp": "sampled_at", "osu": "reading_time"}


def leg_cell_layers(met: DataFrame, mp: DataFrame, osu: DataFrame, legs: DataFrame) -> DataFrame:
    """Rows per dataset, race leg and 1° cell (valid positions, times inside a leg, repeats included)."""
    parts = []
    for spec, df in ((MET, met), (MP, mp), (OSU, osu)):
        ts = TIME_COLUMNS[spec.name]
        rows = filter_valid_positions(df, spec.lat, spec.lon).where(F.col(ts).isNotNull())
        rows = rows.select(ts, snap(spec.lat, 0).alias("cell_lat"), snap(spec.lon, 0).alias("cell_lon"))
        parts.append(assign_leg(rows, legs, ts).select(F.lit(spec.name).alias("dataset"), "leg_no", "cell_lat", "cell_lon"))
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "leg_no", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_obs")
    )


def leg_cell_observation_layers_job(spark: SparkSession, root: str) -> DataFrame:
    return leg_cell_layers(
        tables.met_obs(spark, root), tables.mp_samples(spark, root), tables.osu_readings(spark, root), tables.legs(spark, root)
    )


def _leg_layers_sql() -> str:
    parts = []
    for spec in (MET, MP, OSU):
        ts = TIME_COLUMNS[spec.name]
        parts.append(
            f"SELECT '{spec.name}' AS dataset, l.leg_no, {snap_sql('d.' + spec.lat, 0)} AS cell_lat, "
            f"{snap_sql('d.' + spec.lon, 0)} AS cell_lon FROM {spec.source} d "
            f"JOIN legs l ON d.{ts} BETWEEN l.start_time AND l.finish_time "
            f"WHERE {valid_sql('d.' + spec.lat, 'd.' + spec.lon)}"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT dataset, leg_no, cell_lat, cell_lon, count(*) AS n_obs FROM (\n{body}\n) GROUP BY 1, 2, 3, 4"


LEG_CELL_OBSERVATION_LAYERS_SQL = _leg_layers_sql()

# Sensors summarised per day, with the plausible ranges of the range flags.
DAILY_SENSORS = ["sea_temp_c", "salinity_psu", "pco2_uatm"]


def osu_daily_sensor_summary(osu: DataFrame) -> DataFrame:
    """Per platform and UTC day: readings and the mean of each sensor over plausible, present values."""

    def plausible(c: str):
        lo, hi = OSU_SENSOR_RANGES[c]
        v = number_or_null(c)
        return F.when(v.between(lo, hi), v)

    return osu.groupBy("platform_code", utc_date("reading_time").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(plausible(c)).alias(f"mean_{c}") for c in DAILY_SENSORS]
    )


def osu_daily_sensor_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return osu_daily_sensor_summary(tables.osu_readings(spark, root).where(F.col("reading_time").isNotNull()))


def _osu_daily_sql() -> str:
    means = ", ".join(
        f"avg(CASE WHEN NOT isnan({c}) AND {c} BETWEEN {lo} AND {hi} THEN {c} END) AS mean_{c}"
        for c, (lo, hi) in ((c, OSU_SENSOR_RANGES[c]) for c in DAILY_SENSORS)
    )
    return (
        "SELECT platform_code, CAST(timezone('UTC', reading_time) AS DATE) AS reading_date, count(*) AS n_readings, "
        f"{means} FROM osu_readings WHERE reading_time IS NOT NULL GROUP BY 1, 2"
    )


OSU_DAILY_SENSOR_SUMMARY_SQL = _osu_daily_sql()


def microplastic_cell_trend(mp: DataFrame) -> DataFrame:
    """Per 1° cell and UTC month: samples, measured samples and mean concentration (null and NaN skipped)."""
    rows = filter_valid_positions(mp, MP.lat, MP.lon).where(F.col("sampled_at").isNotNull())
    m = number_or_null("particles_per_m3")
    return rows.groupBy(
        utc_month_start("sampled_at").alias("month"), snap(MP.lat, 0).alias("cell_lat"), snap(MP.lon, 0).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("n_samples"), F.count(m).alias("n_measured"), F.avg(m).alias("mean_particles_per_m3"))


def microplastic_cell_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return microplastic_cell_trend(tables.mp_samples(spark, root))


MICROPLASTIC_CELL_TREND_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', sampled_at)) AS DATE) AS month,
       {snap_sql('Latitude', 0)} AS cell_lat, {snap_sql('Longitude', 0)} AS cell_lon,
       count(*) AS n_samples,
       count(CASE WHEN NOT isnan(particles_per_m3) THEN particles_per_m3 END) AS n_measured,
       avg(CASE WHEN NOT isnan(particles_per_m3) THEN particles_per_m3 END) AS mean_particles_per_m3
FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')} AND sampled_at IS NOT NULL
GROUP BY 1, 2, 3
"""
