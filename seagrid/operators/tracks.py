"""Platform tracks: distances, implausible jumps, reporting gaps, pressure drops, route arrays.

Consecutive points come from `with_previous`, and trailing time windows from
running values per block of time, so a platform that sends a large share of all rows is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import great_circle_nm, snap
from seagrid.functions.timeparts import MICROS_PER_HOUR, micros, utc_date
from seagrid.operators.legs import assign_leg, race_boat_rows, track_points
from seagrid.operators.positions import filter_valid_positions
from seagrid.operators.sequences import with_previous
from seagrid.sources import tables

_POINT = ["obs_id", "obs_time", "LAT", "LONG"]


def consecutive_points(points: DataFrame) -> DataFrame:
    """Each track point with its predecessor (prev_obs_id, prev_obs_time, prev_LAT, prev_LONG)."""
    return with_previous(points, "platform_code", ["obs_time", "obs_id"], _POINT)


def daily_distance_per_boat(met: DataFrame, platforms: DataFrame) -> DataFrame:
    """Great-circle distance sailed per race boat and UTC day.

    A segment between consecutive points is credited to the day of its later
    point; days with points but no segment get 0.
    """
    pts = race_boat_rows(track_points(met, []).select("platform_code", *_POINT), platforms)
    pairs = consecutive_points(pts)
    seg = great_circle_nm("prev_LAT", "prev_LONG", "LAT", "LONG")
    return pairs.groupBy("platform_code", utc_date("obs_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(seg), F.lit(0.0)).alias("distance_nm"),
    )


def daily_distance_per_boat_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_distance_per_boat(tables.met_obs(spark, root), tables.platforms(spark, root))


_TRACK_SQL = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
  ) WHERE _rn = 1
),
pairs AS (
  SELECT platform_code, obs_id, obs_time, LAT, LONG,
         lag(obs_id) OVER w AS prev_obs_id, lag(obs_time) OVER w AS prev_obs_time,
         lag(LAT) OVER w AS prev_lat, lag(LONG) OVER w AS prev_lon
  FROM latest WINDOW w AS (PARTITION BY platform_code ORDER BY obs_time, obs_id)
)"""

_HAVERSINE_SQL = (
    "2 * 3440.065 * asin(sqrt(pow(sin(radians(LAT - prev_lat) / 2), 2) + "
    "cos(radians(prev_lat)) * cos(radians(LAT)) * pow(sin(radians(LONG - prev_lon) / 2), 2)))"
)

DAILY_DISTANCE_PER_BOAT_SQL = f"""
WITH {_TRACK_SQL}
SELECT p.platform_code, CAST(timezone('UTC', obs_time) AS DATE) AS obs_date, count(*) AS n_points,
       coalesce(sum({_HAVERSINE_SQL}), 0.0) AS distance_nm
FROM pairs p JOIN platforms b ON b.platform_code = p.platform_code AND b.platform_type = 'race_boat'
GROUP BY 1, 2
"""


def implausible_position_jumps(met: DataFrame, max_speed_kn: float = 60.0) -> DataFrame:
    """Consecutive point pairs of a platform whose implied speed exceeds `max_speed_kn`."""
    pairs = consecutive_points(track_points(met, []).select("platform_code", *_POINT))
    hours = (micros("obs_time") - micros("prev_obs_time")) / F.lit(float(MICROS_PER_HOUR))
    dist = great_circle_nm("prev_LAT", "prev_LONG", "LAT", "LONG")
    out = pairs.where(F.col("obs_time") > F.col("prev_obs_time")).select(
        "platform_code",
        F.col("prev_obs_id").alias("from_obs_id"),
        F.col("obs_id").alias("to_obs_id"),
        F.col("prev_obs_time").alias("from_time"),
        F.col("obs_time").alias("to_time"),
        dist.alias("distance_nm"),
        (dist / hours).alias("speed_kn"),
    )
    return out.where(F.col("speed_kn") > max_speed_kn)


def implausible_position_jumps_job(spark: SparkSession, root: str) -> DataFrame:
    return implausible_position_jumps(tables.met_obs(spark, root))


IMPLAUSIBLE_POSITION_JUMPS_SQL = f"""
WITH {_TRACK_SQL},
speeds AS (
  SELECT platform_code, prev_obs_id AS from_obs_id, obs_id AS to_obs_id, prev_obs_time AS from_time,
         obs_time AS to_time, {_HAVERSINE_SQL} AS distance_nm,
         {_HAVERSINE_SQL} / ((epoch_us(obs_time) - epoch_us(prev_obs_time)) / 3600000000.0) AS speed_kn
  FROM pairs WHERE obs_time > prev_obs_time
)
SELECT * FROM speeds WHERE speed_kn > 60
"""


def platform_reporting_gaps(met: DataFrame, min_gap_hours: float = 6.0) -> DataFrame:
    """Periods longer than `min_gap_hours` between consecutive distinct observation times of a platform."""
    times = met.where(F.col("obs_time").isNotNull()).select("platform_code", "obs_time").distinct()
    pairs = with_previous(times, "platform_code", ["obs_time"], ["obs_time"])
    hours = (micros("obs_time") - micros("prev_obs_time")) / F.lit(float(MICROS_PER_HOUR))
    return pairs.where(hours > min_gap_hours).select(
        "platform_code",
        F.col("prev_obs_time").alias("gap_start"),
        F.col("obs_time").alias("gap_end"),
        hours.alias("gap_hours"),
    )


def platform_reporting_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_reporting_gaps(tables.met_obs(spark, root))


PLATFORM_REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT platform_code, obs_time FROM met_obs WHERE obs_time IS NOT NULL),
p AS (SELECT platform_code, lag(obs_time) OVER (PARTITION BY platform_code ORDER BY obs_time) AS gap_start,
             obs_time AS gap_end FROM t)
SELECT platform_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6
"""


def pressure_drop_alerts(met: DataFrame, platforms: DataFrame, drop_hpa: float = 6.0, hours: int = 3) -> DataFrame:
    """Race-boat points whose pressure is more than `drop_hpa` below the highest of the preceding hours.

    The prior maximum covers [t - hours, t), over the boat's points with a
    positive pressure. Time is cut into blocks as long as the window, so a
    window is the end of one block and the start of the next: two running
    maxima, whatever the number of points in it.
    """
    p = F.col("pressure_hpa")
    pts = race_boat_rows(track_points(met, ["pressure_hpa"]), platforms).where(p.isNotNull() & ~F.isnan(p) & (p > 0))
    span = hours * MICROS_PER_HOUR
    ends = pts.select(
        "platform_code", "obs_id", "obs_time", "pressure_hpa", F.explode(F.array(F.lit(0), F.lit(1))).alias("_back")
    )
    ends = ends.withColumn("_t", micros("obs_time") - F.col("_back") * F.lit(span)).withColumns(
        {"_block": F.floor(F.col("_t") / F.lit(span)), "_p": F.when(F.col("_back") == 0, p)}
    )
    block = Window.partitionBy("platform_code", "_block")
    before = F.max("_p").over(block.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1))
    since = F.max("_p").over(block.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0))
    prior = ends.withColumns({"_before": before, "_since": since})
    prior = prior.groupBy("platform_code", "obs_id", "obs_time", "pressure_hpa").agg(
        F.max(F.when(F.col("_back") == 0, F.col("_before")).otherwise(F.col("_since"))).alias("max_prior_hpa")
    )
    out = prior.withColumn("drop_hpa", F.col("max_prior_hpa") - p)
    return out.where(F.col("drop_hpa") > drop_hpa)


def pressure_drop_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return pressure_drop_alerts(tables.met_obs(spark, root), tables.platforms(spark, root))


PRESSURE_DROP_ALERTS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
  ) WHERE _rn = 1
),
pts AS (
  SELECT m.platform_code, obs_id, obs_time, pressure_hpa FROM latest m
  JOIN platforms b ON b.platform_code = m.platform_code AND b.platform_type = 'race_boat'
  WHERE pressure_hpa IS NOT NULL AND NOT isnan(pressure_hpa) AND pressure_hpa > 0
),
scored AS (
  SELECT a.platform_code, a.obs_id, a.obs_time, a.pressure_hpa,
         (SELECT max(b.pressure_hpa) FROM pts b WHERE b.platform_code = a.platform_code
            AND b.obs_time >= a.obs_time - INTERVAL 3 HOUR AND b.obs_time < a.obs_time) AS max_prior_hpa
  FROM pts a
)
SELECT *, max_prior_hpa - pressure_hpa AS drop_hpa FROM scored WHERE max_prior_hpa - pressure_hpa > 6
"""


def boat_track_per_leg(met: DataFrame, platforms: DataFrame, legs: DataFrame) -> DataFrame:
    """Each race boat's ordered track of (obs_time, lat, lon) for every leg.

    The result row holds the whole track of a leg, as the map needs it; lists
    are built with partial aggregation and sorted once per row.
    """
    pts = assign_leg(race_boat_rows(track_points(met, []).select("platform_code", *_POINT), platforms), legs)
    point = F.struct(
        F.col("obs_time").alias("obs_time"), F.col("obs_id").alias("obs_id"),
        F.col("LAT").alias("lat"), F.col("LONG").alias("lon"),
    )
    grouped = pts.groupBy("leg_no", "platform_code").agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    track = F.transform("_pts", lambda p: F.struct(p["obs_time"].alias("obs_time"), p["lat"].alias("lat"), p["lon"].alias("lon")))
    return grouped.select("leg_no", "platform_code", F.size("_pts").cast("long").alias("n_points"), track.alias("track"))


def boat_track_per_leg_job(spark: SparkSession, root: str) -> DataFrame:
    return boat_track_per_leg(tables.met_obs(spark, root), tables.platforms(spark, root), tables.legs(spark, root))


BOAT_TRACK_PER_LEG_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
  ) WHERE _rn = 1
)
SELECT l.leg_no, m.platform_code, count(*) AS n_points,
       list({{'obs_time': m.obs_time, 'lat': m.LAT, 'lon': m.LONG}} ORDER BY m.obs_time, m.obs_id) AS track
FROM latest m
JOIN platforms p ON p.platform_code = m.platform_code AND p.platform_type = 'race_boat'
JOIN legs l ON m.obs_time BETWEEN l.start_time AND l.finish_time
GROUP BY 1, 2
"""


def leg_segments(met: DataFrame, platforms: DataFrame, legs: DataFrame) -> DataFrame:
    """Segments between consecutive track points of a boat in the same leg, with a strictly later time.

    Returns leg_no, platform_code, d (nautical miles) and v (knots).
    """
    pts = assign_leg(race_boat_rows(track_points(met, []).select("platform_code", *_POINT), platforms), legs)
    pairs = with_previous(pts, "platform_code", ["obs_time", "obs_id"], [*_POINT, "leg_no"])
    hours = (micros("obs_time") - micros("prev_obs_time")) / F.lit(float(MICROS_PER_HOUR))
    dist = great_circle_nm("prev_LAT", "prev_LONG", "LAT", "LONG")
    seg = pairs.where((F.col("prev_leg_no") == F.col("leg_no")) & (F.col("obs_time") > F.col("prev_obs_time")))
    return seg.select("leg_no", "platform_code", dist.alias("d"), (dist / hours).alias("v"))


def boat_speed_profile(met: DataFrame, platforms: DataFrame, legs: DataFrame, max_speed_kn: float = 60.0) -> DataFrame:
    """Per race leg and boat: segments, distance and speeds; segments faster than `max_speed_kn` are left out."""
    return leg_segments(met, platforms, legs).where(F.col("v") <= max_speed_kn).groupBy("leg_no", "platform_code").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("d").alias("distance_nm"),
        F.avg("v").alias("mean_speed_kn"),
        F.max("v").alias("max_speed_kn"),
    )


def boat_speed_quantiles_per_leg(met: DataFrame, platforms: DataFrame, legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per race leg and boat: approximate median and 90th percentile of all segment speeds.

    The quantiles are speeds from the data, off by at most n_segments / accuracy ranks.
    """
    speeds = leg_segments(met, platforms, legs).groupBy("leg_no", "platform_code")
    found = speeds.agg(F.count(F.lit(1)).alias("n_segments"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"))
    return found.select("leg_no", "platform_code", "n_segments", F.col("_q")[0].alias("p50_kn"), F.col("_q")[1].alias("p90_kn"))


def boat_speed_quantiles_per_leg_job(spark: SparkSession, root: str) -> DataFrame:
    return boat_speed_quantiles_per_leg(tables.met_obs(spark, root), tables.platforms(spark, root), tables.legs(spark, root))


def boat_speed_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return boat_speed_profile(tables.met_obs(spark, root), tables.platforms(spark, root), tables.legs(spark, root))


BOAT_SPEED_PROFILE_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
  ) WHERE _rn = 1
),
pts AS (
  SELECT m.platform_code, m.obs_id, m.obs_time, m.LAT, m.LONG, l.leg_no FROM latest m
  JOIN platforms p ON p.platform_code = m.platform_code AND p.platform_type = 'race_boat'
  JOIN legs l ON m.obs_time BETWEEN l.start_time AND l.finish_time
),
pairs AS (
  SELECT *, lag(obs_time) OVER w AS prev_obs_time, lag(LAT) OVER w AS prev_lat, lag(LONG) OVER w AS prev_lon,
         lag(leg_no) OVER w AS prev_leg
  FROM pts WINDOW w AS (PARTITION BY platform_code ORDER BY obs_time, obs_id)
),
seg AS (
  SELECT leg_no, platform_code, {_HAVERSINE_SQL} AS d,
         {_HAVERSINE_SQL} / ((epoch_us(obs_time) - epoch_us(prev_obs_time)) / 3600000000.0) AS v
  FROM pairs WHERE prev_leg = leg_no AND obs_time > prev_obs_time
)
SELECT leg_no, platform_code, count(*) AS n_segments, sum(d) AS distance_nm, avg(v) AS mean_speed_kn,
       max(v) AS max_speed_kn
FROM seg WHERE v <= 60 GROUP BY 1, 2
"""


def cell_revisit_intervals(met: DataFrame, lat: str = "LAT", lon: str = "LONG") -> DataFrame:
    """Per 1° cell: distinct observation times, first and last, and the longest gap between visits.

    Consecutive distinct times of a cell come from the bucketed predecessor
    window, so a crowded cell is spread over its hours.
    """
    rows = filter_valid_positions(met, lat, lon).where(F.col("obs_time").isNotNull())
    times = rows.select(snap(lat, 0).alias("cell_lat"), snap(lon, 0).alias("cell_lon"), "obs_time").distinct()
    times = times.withColumn("_cell", F.struct("cell_lat", "cell_lon"))
    pairs = with_previous(times, "_cell", ["obs_time"], ["obs_time"])
    gap = (micros("obs_time") - micros("prev_obs_time")) / F.lit(float(MICROS_PER_HOUR))
    return pairs.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_times"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        F.max(gap).alias("max_gap_hours"),
    )


def cell_revisit_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return cell_revisit_intervals(tables.met_obs(spark, root))


CELL_REVISIT_INTERVALS_SQL = f"""
WITH t AS (
  SELECT DISTINCT {snap_sql('LAT', 0)} AS cell_lat, {snap_sql('LONG', 0)} AS cell_lon, obs_time
  FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
),
p AS (SELECT *, lag(obs_time) OVER (PARTITION BY cell_lat, cell_lon ORDER BY obs_time) AS prev FROM t)
SELECT cell_lat, cell_lon, count(*) AS n_times, min(obs_time) AS first_time, max(obs_time) AS last_time,
       max((epoch_us(obs_time) - epoch_us(prev)) / 3600000000.0) AS max_gap_hours
FROM p GROUP BY 1, 2
"""
