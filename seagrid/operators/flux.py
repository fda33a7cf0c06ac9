"""How much carbon dioxide the sea takes up or gives off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import clean_sql, snap_sql, valid_sql
from seagrid.functions.positions import snap, valid_position
from seagrid.functions.timeparts import utc_month_start
from seagrid.operators.sequences import latest_per_key
from seagrid.sources import tables

#: Partial pressure of carbon dioxide in the air, in microatmospheres.
AIR_UATM = 415.0
KNOT = 0.514444
#: Coefficients of the gas transfer velocity (cm an hour, by squared wind) and to moles per square metre and year.
TRANSFER, TO_YEAR = 0.251, 0.0876
#: Schmidt number of carbon dioxide in sea water by powers of the temperature in degrees Celsius.
SCHMIDT = [2116.8, -136.25, 4.7353, -0.092307, 0.0007555]


def flux_by_wind(temperature: Column, salinity: Column, pressure: Column) -> Column:
    """Flux out of the sea in moles per square metre and year, for a mean squared wind of 1 m²/s²."""
    schmidt = F.lit(SCHMIDT[-1])
    for coefficient in reversed(SCHMIDT[:-1]):
        schmidt = schmidt * temperature + F.lit(coefficient)
    q = (temperature + 273.15) / 100
    of_salt = salinity * (0.027766 - 0.025888 * q + 0.0050578 * q * q)
    solubility = F.exp(-58.0931 + 90.5069 / q + 22.294 * F.log(q) + of_salt)
    return TO_YEAR * TRANSFER * F.pow(schmidt / 660, F.lit(-0.5)) * solubility * (pressure - AIR_UATM)


def ocean_co2_flux(readings: DataFrame, met: DataFrame) -> DataFrame:
    """Mean flux per UTC month and 1-degree cell that has both readings and winds; positive out of the sea.

    Readings need a plausible temperature, salinity and partial pressure; of
    each weather message the current receipt counts. A cell has one mean squared wind a
    month, so both tables are aggregated before they meet.
    """
    t, s, p = F.col("sea_temp_c"), F.col("salinity_psu"), F.col("pco2_uatm")
    usable = valid_position("Latitude", "Longitude") & t.between(-2, 40) & s.between(0, 45) & (p > 0) & (p < float("inf"))
    place = ["month", "cell_lat", "cell_lon"]
    sea = readings.where(usable & F.col("reading_time").isNotNull()).groupBy(
        utc_month_start("reading_time").alias("month"), snap("Latitude", 0).alias("cell_lat"), snap("Longitude", 0).alias("cell_lon")
    ).agg(F.count("*").alias("n_readings"), F.avg(flux_by_wind(t, s, p)).alias("by_wind"))
    wind = F.col("wind_speed_kn")
    current = latest_per_key(met.select("obs_id", "received_at", "obs_time", "LAT", "LONG", "wind_speed_kn"))
    blowing = current.where(valid_position("LAT", "LONG") & F.col("obs_time").isNotNull() & (wind >= 0) & (wind < float("inf")))
    air = blowing.groupBy(
        utc_month_start("obs_time").alias("month"), snap("LAT", 0).alias("cell_lat"), snap("LONG", 0).alias("cell_lon")
    ).agg(F.avg(F.pow(wind * KNOT, 2)).alias("squared_wind"))
    return sea.join(air, place).select(*place, "n_readings", (F.col("by_wind") * F.col("squared_wind")).alias("mean_flux"))


def map_ocean_co2_flux_job(spark: SparkSession, root: str) -> DataFrame:
    """Carbon dioxide flux of the underway readings with the winds of the weather observations."""
    return ocean_co2_flux(tables.osu_readings(spark, root), tables.met_obs(spark, root))


# The same with the flux worked out for every reading.
OCEAN_CO2_FLUX_SQL = f"""
WITH winds AS (
  SELECT * FROM met_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) = 1
), air AS (
  SELECT date_trunc('month', obs_time)::DATE AS month, {snap_sql("LAT", 0)} AS cell_lat, {snap_sql("LONG", 0)} AS cell_lon,
         avg((0.514444::DOUBLE * wind_speed_kn) ** 2) AS w
  FROM winds WHERE {valid_sql("LAT", "LONG")} AND obs_time IS NOT NULL AND isfinite(wind_speed_kn) AND wind_speed_kn >= 0
  GROUP BY ALL
), sea AS (
  SELECT date_trunc('month', reading_time)::DATE AS month, {snap_sql("Latitude", 0)} AS cell_lat, {snap_sql("Longitude", 0)} AS cell_lon,
         sea_temp_c AS t, salinity_psu AS s, pco2_uatm AS p, (sea_temp_c + 273.15::DOUBLE) / 100 AS q
  FROM osu_readings
  WHERE {valid_sql("Latitude", "Longitude")} AND {clean_sql("sea_temp_c")} BETWEEN -2 AND 40 AND {clean_sql("salinity_psu")} BETWEEN 0 AND 45
    AND isfinite(pco2_uatm) AND pco2_uatm > 0
)
SELECT month, cell_lat, cell_lon, count(*) AS n_readings,
  avg(0.0876::DOUBLE * 0.251 * w * ((2116.8 - 136.25 * t + 4.7353 * t ** 2 - 0.092307 * t ** 3 + 0.0007555 * t ** 4) / 660) ** -0.5
    * exp(-58.0931 + 90.5069 / q + 22.294 * ln(q) + s * (0.027766 - 0.025888 * q + 0.0050578 * q ** 2)) * (p - 415)) AS mean_flux
FROM sea JOIN air USING (month, cell_lat, cell_lon) GROUP BY ALL
"""
