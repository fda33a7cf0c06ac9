"""How far drifters that were launched on the same day have spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import valid_sql
from seagrid.functions.positions import EARTH_RADIUS_NM, great_circle_nm, valid_position
from seagrid.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, micros, utc_date
from seagrid.operators.sequences import latest_per_key
from seagrid.plans.workspace import materialize
from seagrid.sources import tables

DAYS_AFTER = (1, 7, 30)
#: A position counts for a day when it was measured at most this long before or after it.
REACH_MICROS = 12 * MICROS_PER_HOUR
#: Positions that one block of a group holds on average; a task compares two blocks at a time.
BLOCK = 1000


def positions_after_launch(met: DataFrame, drifters: DataFrame, days: tuple[int, ...] = DAYS_AFTER) -> DataFrame:
    """Where each drifter was a number of days after its launch: launch_date, days_after, drifter, lat, lon.

    drifters has platform_code and deployed_at. The current receipt of each
    message with a time and a valid position counts, and of these the one nearest
    in time to the wanted moment; ties go to the earlier, then to the smaller
    obs_id. Days must lie further apart than twice the reach, so that a message
    serves one of them at most.
    """
    usable = valid_position("LAT", "LONG") & F.col("obs_time").isNotNull()
    rows = latest_per_key(met.where(usable).select("obs_id", "received_at", "platform_code", "obs_time", "LAT", "LONG"))
    age = micros("obs_time") - micros("deployed_at")
    away = {d: F.abs(age - F.lit(d * MICROS_PER_DAY)) for d in days}
    day = F.coalesce(*[F.when(a <= REACH_MICROS, F.lit(d)) for d, a in away.items()])
    off = F.least(*away.values())
    near = rows.join(drifters, "platform_code").withColumns({"days_after": day, "off": off}).where("days_after IS NOT NULL")
    nearest = near.groupBy("platform_code", "deployed_at", "days_after").agg(
        F.min_by(F.struct("LAT", "LONG"), F.struct("off", "obs_time", "obs_id")).alias("at")
    )
    return nearest.select(
        utc_date("deployed_at").alias("launch_date"),
        "days_after",
        F.struct("platform_code", "deployed_at").alias("drifter"),
        F.col("at.LAT").alias("lat"),
        F.col("at.LONG").alias("lon"),
    )


def pair_distances(points: DataFrame, group: list[str], member: str, block: int = BLOCK) -> DataFrame:
    """Mean and greatest distance over all pairs within each group of points (lat, lon), in nautical miles.

    A group is dealt over blocks by a hash of `member`. Every pair of blocks is
    compared in a row of its own and leaves one sum, so a large group spreads over
    all tasks and its pairs are never stored. Groups with one point are left out.
    """
    blocks = points.groupBy(*group).agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    dealt = points.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(member), "blocks"))
    held = dealt.groupBy(*group, "blocks", "block").agg(F.collect_list(F.struct("lat", "lon")).alias("points"))
    held = materialize(held, "point_blocks")
    first = held.select(*group, F.col("block").alias("a"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("b"), F.col("points").alias("left"))
    second = held.select(*group, F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("a"), F.col("block").alias("b"), F.col("points").alias("right"))
    each = first.join(second, [*group, "a", "b"]).select(*group, "a", "b", F.posexplode("left").alias("i", "p"), "right")
    # Within one block each pair is met once, from its earlier point.
    others = F.when(F.col("a") == F.col("b"), F.slice("right", F.col("i") + 2, F.size("right"))).otherwise(F.col("right"))
    pairs = each.select(*group, "p", F.explode(others).alias("q"))
    nm = great_circle_nm("p.lat", "p.lon", "q.lat", "q.lon")
    return pairs.groupBy(*group).agg(F.avg(nm).alias("mean_distance_nm"), F.max(nm).alias("max_distance_nm"))


def drifter_dispersion(met: DataFrame, platforms: DataFrame, days: tuple[int, ...] = DAYS_AFTER) -> DataFrame:
    """Per launch date and number of days after it, how many drifters still report and how far apart they are.

    Drifters without a launch time are passed over. Every launch date has a row
    for each number of days; distances are null for fewer than two drifters.
    """
    launched = platforms.where("platform_type = 'drifter' AND deployed_at IS NOT NULL")
    drifters = launched.select("platform_code", "deployed_at").distinct()
    group = ["launch_date", "days_after"]
    points = materialize(positions_after_launch(met, drifters, days), "drifter_positions")
    rows = drifters.select(utc_date("deployed_at").alias("launch_date")).distinct()
    rows = rows.withColumn("days_after", F.explode(F.array(*map(F.lit, days))))
    counts = points.groupBy(*group).agg(F.count("*").alias("n_drifters"))
    found = rows.join(counts, group, "left").join(pair_distances(points, group, "drifter"), group, "left")
    return found.select(*group, F.coalesce("n_drifters", F.lit(0)).alias("n_drifters"), "mean_distance_nm", "max_distance_nm")


def drifter_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the drifters of every launch date after 1, 7 and 30 days."""
    return drifter_dispersion(tables.met_obs(spark, root), tables.platforms(spark, root))


# The same by joining each drifter with every other one of its launch date.
DRIFTER_DISPERSION_SQL = f"""
WITH drifters AS (
  SELECT DISTINCT platform_code, deployed_at, CAST(deployed_at AS DATE) AS launch_date
  FROM platforms WHERE platform_type = 'drifter' AND deployed_at IS NOT NULL
), wanted AS (
  SELECT *, deployed_at + to_days(days_after) AS moment FROM drifters, (SELECT unnest([1, 7, 30])::INT AS days_after)
), current AS (
  SELECT * FROM met_obs WHERE obs_time IS NOT NULL AND {valid_sql("LAT", "LONG")}
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) = 1
), found AS (
  SELECT w.*, radians(LAT) AS lat, radians(LONG) AS lon
  FROM wanted w JOIN current c USING (platform_code)
  WHERE obs_time BETWEEN moment - INTERVAL 12 HOUR AND moment + INTERVAL 12 HOUR
  QUALIFY row_number() OVER (
    PARTITION BY platform_code, deployed_at, days_after ORDER BY abs(epoch_us(obs_time) - epoch_us(moment)), obs_time, obs_id) = 1
), pairs AS (
  SELECT a.launch_date, a.days_after,
    2 * {EARTH_RADIUS_NM} * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) AS nm
  FROM found a JOIN found b USING (launch_date, days_after)
  WHERE (a.platform_code, a.deployed_at) < (b.platform_code, b.deployed_at)
)
SELECT launch_date, days_after,
  (SELECT count(*) FROM found f WHERE f.launch_date = w.launch_date AND f.days_after = w.days_after) AS n_drifters,
  (SELECT avg(nm) FROM pairs p WHERE p.launch_date = w.launch_date AND p.days_after = w.days_after) AS mean_distance_nm,
  (SELECT max(nm) FROM pairs p WHERE p.launch_date = w.launch_date AND p.days_after = w.days_after) AS max_distance_nm
FROM (SELECT DISTINCT launch_date, days_after FROM wanted) w
"""
