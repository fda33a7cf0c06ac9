"""Time-based joins between datasets: as-of matches, nearest-in-time pairs, trailing means.

As-of and nearest matches are computed by sorting both datasets together per
(platform, time bucket) and carrying the last seen row forward, instead of
pairing every sample with every candidate. Rows near a bucket edge are copied
into the neighbouring bucket (`with_halo`), so matches across the edge are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.duck import clean_sql, snap_sql, valid_sql
from seagrid.functions.positions import snap
from seagrid.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_bucket, micros
from seagrid.operators.grid import number_or_null
from seagrid.operators.legs import track_points
from seagrid.operators.positions import filter_valid_positions
from seagrid.operators.sequences import bucket_col, default_bucket, latest_per_key, with_halo, with_lead_halo
from seagrid.sources import tables


def rolling_mean(df: DataFrame, key: str, ts: str, value: str, window_micros: int) -> DataFrame:
    """Per row: mean and count of `value` over the same key's rows with time in (t - window, t].

    Each value is added at its time and taken away when it leaves the window, so
    one running sum serves all rows and crowded times cost no more than others.
    """
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    halo = with_halo(rows, ts, window_micros).withColumns({"_t": micros(ts), "_v": F.col(value).cast("double"), "_c": F.lit(1)})
    leaving = halo.select(key, bucket_col(), (F.col("_t") + window_micros).alias("_t"), (-F.col("_v")).alias("_v"), F.lit(-1).alias("_c"))
    w = Window.partitionBy(key, bucket_col()).orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    out = halo.unionByName(leaving, allowMissingColumns=True).withColumns({"_n": F.sum("_c").over(w), "_s": F.sum("_v").over(w)})
    out = out.where((F.col("_c") > 0) & ~F.col("_seq_halo")).withColumn("_mean", F.col("_s") / F.col("_n"))
    return out.drop("_t", "_v", "_c", "_s", "_seq_halo", "_seq_bucket")


def rolling_24h_sea_temp(osu: DataFrame) -> DataFrame:
    """Trailing 24-hour mean sea temperature per ocean-surface reading."""
    base = osu.select("reading_id", "platform_code", "reading_time", "sea_temp_c")
    out = rolling_mean(base, "platform_code", "reading_time", "sea_temp_c", 24 * MICROS_PER_HOUR)
    return out.select(
        "reading_id", "platform_code", "reading_time", "sea_temp_c",
        F.col("_mean").alias("mean_24h"), F.col("_n").alias("n_24h"),
    )


def rolling_24h_sea_temp_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_24h_sea_temp(tables.osu_readings(spark, root))


ROLLING_24H_SEA_TEMP_SQL = """
WITH r AS (SELECT reading_id, platform_code, reading_time, sea_temp_c FROM osu_readings
           WHERE sea_temp_c IS NOT NULL AND NOT isnan(sea_temp_c))
SELECT reading_id, platform_code, reading_time, sea_temp_c,
       avg(sea_temp_c) OVER w AS mean_24h, count(*) OVER w AS n_24h
FROM r WINDOW w AS (PARTITION BY platform_code ORDER BY reading_time
                    RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""


def latest_reading_before(
    samples: DataFrame, readings: DataFrame, max_age_micros: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """For each sample, the latest reading of the same platform with sampled_at - max_age <= reading_time <= sampled_at.

    Ties on reading_time go to the smallest reading_id. Samples without a time
    or without a match get nulls. One output row per sample row.
    """
    timed = samples.where(F.col("sampled_at").isNotNull())
    r = readings.select(
        "platform_code",
        F.col("reading_time").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.struct("reading_id", "reading_time", "sea_temp_c", "salinity_psu").alias("_r"),
        F.lit(None).cast("long").alias("sample_id"),
        F.col("reading_id").alias("_rid"),
    )
    s = timed.select(
        "platform_code",
        F.col("sampled_at").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
        "sample_id",
        F.lit(None).cast("long").alias("_rid"),
    )
    both = with_halo(r, "_ts", max_age_micros).unionByName(
        s.withColumns({"_seq_halo": F.lit(False), "_seq_bucket": epoch_bucket("_ts", default_bucket(max_age_micros))})
    )
    w = (
        Window.partitionBy("platform_code", bucket_col())
        .orderBy(F.col("_ts").asc(), F.col("_kind").asc(), F.col("_rid").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    fresh = micros("_ts") - micros(F.col("_m.reading_time")) <= F.lit(max_age_micros)
    m = F.when(fresh, F.col("_m"))
    hit = matched.select(
        "sample_id", m["reading_id"].alias("reading_id"), m["reading_time"].alias("reading_time"),
        m["sea_temp_c"].alias("sea_temp_c"), m["salinity_psu"].alias("salinity_psu"),
    )
    untimed = samples.where(F.col("sampled_at").isNull()).select(
        "sample_id",
        F.lit(None).cast("long").alias("reading_id"),
        F.lit(None).cast("timestamp").alias("reading_time"),
        F.lit(None).cast("double").alias("sea_temp_c"),
        F.lit(None).cast("double").alias("salinity_psu"),
    )
    return hit.unionByName(untimed)


def mp_sample_nearest_osu_reading_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_reading_before(tables.mp_samples(spark, root), tables.osu_readings(spark, root))


MP_SAMPLE_NEAREST_OSU_READING_SQL = """
WITH c AS (
  SELECT s.sample_id, r.reading_id, r.reading_time, r.sea_temp_c, r.salinity_psu,
         row_number() OVER (PARTITION BY s.sample_id ORDER BY r.reading_time DESC, r.reading_id) AS rn
  FROM mp_samples s JOIN osu_readings r
    ON r.platform_code = s.platform_code
   AND r.reading_time <= s.sampled_at AND r.reading_time >= s.sampled_at - INTERVAL 6 HOUR
)
SELECT s.sample_id, c.reading_id, c.reading_time, c.sea_temp_c, c.salinity_psu
FROM mp_samples s LEFT JOIN c ON c.sample_id = s.sample_id AND c.rn = 1
"""


def nearest_observation(readings: DataFrame, met: DataFrame, max_gap_micros: int = 5 * 60 * MICROS_PER_SECOND) -> DataFrame:
    """Pair each reading with the same platform's weather row nearest in time, within the gap.

    Weather rows are reduced to the latest receipt per obs_id. Ties in |dt| go
    to the smaller obs_id. Only readings with a match are returned.
    """
    timed = met.where(F.col("obs_time").isNotNull()).select("obs_id", "received_at", "platform_code", "obs_time", "air_temp_c")
    obs = latest_per_key(timed, "obs_id", "received_at")
    o = obs.select(
        "platform_code",
        F.col("obs_time").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.struct("obs_id", "obs_time", "air_temp_c").alias("_o"),
        F.col("obs_id").alias("_oid"),
        F.lit(None).cast("long").alias("reading_id"),
        F.lit(None).cast("double").alias("sea_temp_c"),
    )
    width = default_bucket(max_gap_micros)
    r = readings.select(
        "platform_code",
        F.col("reading_time").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(o.schema["_o"].dataType).alias("_o"),
        F.lit(None).cast("long").alias("_oid"),
        "reading_id",
        "sea_temp_c",
    ).withColumns({"_seq_halo": F.lit(False), "_seq_bucket": epoch_bucket("_ts", width)})
    both = with_lead_halo(o, "_ts", max_gap_micros, width).unionByName(r)
    part = Window.partitionBy("platform_code", bucket_col())
    back = part.orderBy(F.col("_ts").asc(), F.col("_kind").asc(), F.col("_oid").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fwd = part.orderBy(F.col("_ts").desc(), F.col("_kind").asc(), F.col("_oid").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cand = both.withColumns(
        {"_prev": F.last("_o", ignorenulls=True).over(back), "_next": F.last("_o", ignorenulls=True).over(fwd)}
    ).where(F.col("_kind") == 1)
    t = micros("_ts")
    d_prev = t - micros(F.col("_prev.obs_time"))
    d_next = micros(F.col("_next.obs_time")) - t
    use_prev = F.col("_next").isNull() | (
        F.col("_prev").isNotNull()
        & ((d_prev < d_next) | ((d_prev == d_next) & (F.col("_prev.obs_id") <= F.col("_next.obs_id"))))
    )
    best = F.when(use_prev, F.col("_prev")).otherwise(F.col("_next"))
    gap = F.when(use_prev, d_prev).otherwise(d_next)
    chosen = cand.select("reading_id", "sea_temp_c", best.alias("_b"), gap.alias("_gap")).where(
        F.col("_b").isNotNull() & (F.col("_gap") <= max_gap_micros)
    )
    return chosen.select(
        "reading_id",
        F.col("_b.obs_id").alias("obs_id"),
        "sea_temp_c",
        F.col("_b.air_temp_c").alias("air_temp_c"),
        (F.col("_b.air_temp_c") - F.col("sea_temp_c")).alias("air_sea_diff"),
    )


def colocate_met_osu_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_observation(tables.osu_readings(spark, root), tables.met_obs(spark, root))


COLOCATE_MET_OSU_READINGS_SQL = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE obs_time IS NOT NULL
  ) WHERE _rn = 1
),
c AS (
  SELECT r.reading_id, m.obs_id, r.sea_temp_c, m.air_temp_c,
         row_number() OVER (PARTITION BY r.reading_id
                            ORDER BY abs(epoch_us(m.obs_time) - epoch_us(r.reading_time)), m.obs_id) AS rn
  FROM osu_readings r JOIN m ON m.platform_code = r.platform_code
   AND abs(epoch_us(m.obs_time) - epoch_us(r.reading_time)) <= 300000000
)
SELECT reading_id, obs_id, sea_temp_c, air_temp_c, air_temp_c - sea_temp_c AS air_sea_diff FROM c WHERE rn = 1
"""


def weather_context(
    samples: DataFrame, met: DataFrame, window_micros: int = 3 * MICROS_PER_HOUR
) -> DataFrame:
    """Per valid, timed sample: weather rows in the same 1° cell within +-window, and their means.

    Sums over a window are the running sums at its end less those before its
    start. Weather rows and two marks per sample are sorted together per (cell,
    time bucket), so samples are never paired with weather rows.
    """
    width = default_bucket(window_micros)
    s = filter_valid_positions(samples, "Latitude", "Longitude").where(F.col("sampled_at").isNotNull())
    marks = s.select(
        "sample_id",
        snap("Latitude", 0).alias("cell_lat"),
        snap("Longitude", 0).alias("cell_lon"),
        epoch_bucket("sampled_at", width).alias("_seq_bucket"),
        micros("sampled_at").alias("_st"),
        F.explode(F.array(F.lit(1), F.lit(-1))).alias("_sign"),
    )
    end = F.col("_st") + F.lit(window_micros)
    marks = marks.withColumn("_t", F.when(F.col("_sign") > 0, end).otherwise(F.col("_st") - F.lit(window_micros + 1))).drop("_st")
    obs = track_points(met, ["wind_speed_kn", "air_temp_c"]).select(
        snap("LAT", 0).alias("cell_lat"),
        snap("LONG", 0).alias("cell_lon"),
        "obs_time",
        micros("obs_time").alias("_t"),
        F.lit(1).alias("_row"),
        number_or_null("wind_speed_kn").alias("_wind"),
        number_or_null("air_temp_c").alias("_air"),
    )
    obs = with_lead_halo(obs, "obs_time", window_micros, width).drop("obs_time", "_seq_halo")
    w = Window.partitionBy("cell_lat", "cell_lon", bucket_col()).orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    running = {f"_n{c}": F.count(c).over(w) for c in ("_row", "_wind", "_air")}
    running |= {f"_s{c}": F.coalesce(F.sum(c).over(w), F.lit(0.0)) for c in ("_wind", "_air")}
    both = obs.unionByName(marks, allowMissingColumns=True).withColumns(running).where(F.col("_sign").isNotNull())
    total = both.groupBy("sample_id").agg(*[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in running])

    def mean(c: str) -> Column:
        return F.when(F.col(f"_n{c}") > 0, F.col(f"_s{c}") / F.col(f"_n{c}"))

    return total.select(
        "sample_id", F.col("_n_row").alias("n_obs"), mean("_wind").alias("mean_wind_kn"), mean("_air").alias("mean_air_temp_c")
    )


def mp_sample_weather_context_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_context(tables.mp_samples(spark, root), tables.met_obs(spark, root))


MP_SAMPLE_WEATHER_CONTEXT_SQL = f"""
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at DESC) AS _rn
    FROM met_obs WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
  ) WHERE _rn = 1
),
mc AS (SELECT {snap_sql('LAT', 0)} AS cell_lat, {snap_sql('LONG', 0)} AS cell_lon, obs_time,
              {clean_sql('wind_speed_kn')} AS wind, {clean_sql('air_temp_c')} AS air FROM m),
s AS (SELECT sample_id, {snap_sql('Latitude', 0)} AS cell_lat, {snap_sql('Longitude', 0)} AS cell_lon, sampled_at
      FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')} AND sampled_at IS NOT NULL)
SELECT s.sample_id, count(mc.obs_time) AS n_obs, avg(mc.wind) AS mean_wind_kn, avg(mc.air) AS mean_air_temp_c
FROM s LEFT JOIN mc ON mc.cell_lat = s.cell_lat AND mc.cell_lon = s.cell_lon
 AND abs(epoch_us(mc.obs_time) - epoch_us(s.sampled_at)) <= 10800000000
GROUP BY s.sample_id
"""
