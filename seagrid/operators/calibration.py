"""How far a platform's barometer reads off, from other platforms near it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap, valid_position
from seagrid.functions.timeparts import utc_hour_start
from seagrid.operators.sequences import latest_per_key
from seagrid.sources import tables

#: Lower pressures are sensor faults.
LEAST_HPA = 800.0


def platform_pressure_bias(met: DataFrame) -> DataFrame:
    """Per platform its mean pressure beside that of others in the same 1-degree cell and UTC hour.

    The current receipt of each message counts. Every platform has one mean for
    a cell and hour; what the others read follows from the sum over the cell and
    hour less its own mean, so platforms are never paired. Returns
    platform_code, n_matches, own_hpa, others_hpa and bias_hpa (positive: reads
    high) for platforms that ever had company.
    """
    columns = ["obs_id", "received_at", "platform_code", "obs_time", "LAT", "LONG", "pressure_hpa"]
    hpa = F.col("pressure_hpa")
    usable = valid_position("LAT", "LONG") & F.col("obs_time").isNotNull() & (hpa >= LEAST_HPA) & (hpa < float("inf"))
    place = [snap("LAT", 0).alias("cell_lat"), snap("LONG", 0).alias("cell_lon"), utc_hour_start("obs_time").alias("hour")]
    means = latest_per_key(met.select(*columns)).where(usable).groupBy(*place, "platform_code").agg(F.avg(hpa).alias("own"))
    together = Window.partitionBy("cell_lat", "cell_lon", "hour")
    company = means.withColumns({"n": F.count("*").over(together), "total": F.sum("own").over(together)}).where("n > 1")
    others = (F.col("total") - F.col("own")) / (F.col("n") - 1)
    sides = company.groupBy("platform_code").agg(
        F.count("*").alias("n_matches"), F.avg("own").alias("own_hpa"), F.avg(others).alias("others_hpa")
    )
    return sides.withColumn("bias_hpa", F.col("own_hpa") - F.col("others_hpa"))


def platform_pressure_bias_job(spark: SparkSession, root: str) -> DataFrame:
    """Barometer bias of every platform in the weather observations."""
    return platform_pressure_bias(tables.met_obs(spark, root))


# The same by comparing each platform with every other one of its cell and hour.
PLATFORM_PRESSURE_BIAS_SQL = f"""
WITH current AS (
  SELECT * FROM met_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) = 1
), means AS (
  SELECT {snap_sql("LAT", 0)} AS cell_lat, {snap_sql("LONG", 0)} AS cell_lon, date_trunc('hour', obs_time) AS hour,
         platform_code, avg(pressure_hpa) AS own
  FROM current
  WHERE {valid_sql("LAT", "LONG")} AND obs_time IS NOT NULL AND NOT isnan(pressure_hpa) AND isfinite(pressure_hpa)
    AND pressure_hpa >= 800
  GROUP BY ALL
), matches AS (
  SELECT a.platform_code, a.own, avg(b.own) AS others
  FROM means a JOIN means b USING (cell_lat, cell_lon, hour)
  WHERE a.platform_code <> b.platform_code
  GROUP BY a.platform_code, a.own, cell_lat, cell_lon, hour
)
SELECT platform_code, count(*) AS n_matches, avg(own) AS own_hpa, avg(others) AS others_hpa, avg(own) - avg(others) AS bias_hpa
FROM matches GROUP BY platform_code
"""
