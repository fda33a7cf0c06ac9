"""Grid-cell summaries: per-cell rollups, coverage counts, top cells and thinning.

Cells are positions snapped with `seagrid.functions.snap`. Every summary is a
hash aggregation with map-side partial aggregation, so a cell or platform that
holds a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.duck import clean_sql, snap_sql, valid_sql
from seagrid.functions.positions import snap, valid_position
from seagrid.functions.timeparts import utc_month_start
from seagrid.operators.positions import TENTH_DEGREE_COLUMNS, filter_valid_positions
from seagrid.sources import tables


def number_or_null(c) -> Column:
    """A double with NaN turned into null, so aggregates skip both."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def with_cell(df: DataFrame, lat: str, lon: str, decimals: int, names=("cell_lat", "cell_lon")) -> DataFrame:
    return df.withColumns({names[0]: snap(lat, decimals), names[1]: snap(lon, decimals)})


def grid_rollup(df: DataFrame, lat: str, lon: str, measure: str, decimals: int = 0) -> DataFrame:
    """One summary row per occupied cell of valid rows: n_obs and min/max/avg of a measure.

    n_obs counts rows; the measure aggregates skip null and NaN and are null
    when no value remains.
    """
    m = number_or_null(measure)
    return (
        with_cell(filter_valid_positions(df, lat, lon), lat, lon, decimals)
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.min(m).alias("min_value"),
            F.max(m).alias("max_value"),
            F.avg(m).alias("avg_value"),
        )
    )


def _rollup_sql(table: str, lat: str, lon: str, measure: str, decimals: int) -> str:
    m = clean_sql(measure)
    return f"""
SELECT {snap_sql(lat, decimals)} AS cell_lat, {snap_sql(lon, decimals)} AS cell_lon,
       count(*) AS n_obs, min({m}) AS min_value, max({m}) AS max_value, avg({m}) AS avg_value
FROM {table}
WHERE {valid_sql(lat, lon)}
GROUP BY 1, 2
"""


GRID_ROLLUP_MET_TENTH_DEGREE_SQL = _rollup_sql("met_obs", "LAT", "LONG", "wind_speed_kn", 1)
GRID_ROLLUP_MP_DEGREE_SQL = _rollup_sql("mp_samples", "Latitude", "Longitude", "particles_per_m3", 0)
GRID_ROLLUP_OSU_SEA_TEMP_SQL = _rollup_sql("osu_readings", "Latitude", "Longitude", "sea_temp_c", 0)


def grid_rollup_met_tenth_degree_job(spark: SparkSession, root: str) -> DataFrame:
    """Wind speed per occupied 0.1° cell for the weather map."""
    return grid_rollup(tables.met_obs(spark, root), "LAT", "LONG", "wind_speed_kn", 1)


def grid_rollup_mp_degree_job(spark: SparkSession, root: str) -> DataFrame:
    """Microplastic concentration per occupied 1° cell."""
    return grid_rollup(tables.mp_samples(spark, root), "Latitude", "Longitude", "particles_per_m3", 0)


def grid_rollup_osu_sea_temp_job(spark: SparkSession, root: str) -> DataFrame:
    """Sea surface temperature per occupied 1° cell."""
    return grid_rollup(tables.osu_readings(spark, root), "Latitude", "Longitude", "sea_temp_c", 0)


def combined_grid_cells(met: DataFrame, mp: DataFrame, osu: DataFrame) -> DataFrame:
    """One row per 1° cell occupied by any dataset: row counts and means.

    The three inputs are projected to a common shape and unioned, then
    aggregated once, so there is a single shuffle and no join.
    """

    def part(df: DataFrame, lat: str, lon: str, ds: str, particles=None, sea_temp=None) -> DataFrame:
        return filter_valid_positions(df, lat, lon).select(
            snap(lat, 0).alias("cell_lat"),
            snap(lon, 0).alias("cell_lon"),
            F.lit(ds).alias("ds"),
            (number_or_null(particles) if particles else F.lit(None).cast("double")).alias("particles"),
            (number_or_null(sea_temp) if sea_temp else F.lit(None).cast("double")).alias("sea_temp"),
        )

    rows = (
        part(met, "LAT", "LONG", "met")
        .unionByName(part(mp, "Latitude", "Longitude", "mp", particles="particles_per_m3"))
        .unionByName(part(osu, "Latitude", "Longitude", "osu", sea_temp="sea_temp_c"))
    )
    return rows.groupBy("cell_lat", "cell_lon").agg(
        F.count_if(F.col("ds") == "met").alias("met_rows"),
        F.count_if(F.col("ds") == "mp").alias("mp_rows"),
        F.count_if(F.col("ds") == "osu").alias("osu_rows"),
        F.avg("particles").alias("mean_particles_per_m3"),
        F.avg("sea_temp").alias("mean_sea_temp_c"),
    )


COMBINED_GRID_CELLS_SQL = f"""
WITH rows AS (
  SELECT {snap_sql('LAT', 0)} AS cell_lat, {snap_sql('LONG', 0)} AS cell_lon, 'met' AS ds,
         NULL::DOUBLE AS particles, NULL::DOUBLE AS sea_temp
  FROM met_obs WHERE {valid_sql('LAT', 'LONG')}
  UNION ALL
  SELECT {snap_sql('Latitude', 0)}, {snap_sql('Longitude', 0)}, 'mp', {clean_sql('particles_per_m3')}, NULL
  FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')}
  UNION ALL
  SELECT {snap_sql('Latitude', 0)}, {snap_sql('Longitude', 0)}, 'osu', NULL, {clean_sql('sea_temp_c')}
  FROM osu_readings WHERE {valid_sql('Latitude', 'Longitude')}
)
SELECT cell_lat, cell_lon,
       count(*) FILTER (WHERE ds = 'met') AS met_rows,
       count(*) FILTER (WHERE ds = 'mp') AS mp_rows,
       count(*) FILTER (WHERE ds = 'osu') AS osu_rows,
       avg(particles) AS mean_particles_per_m3,
       avg(sea_temp) AS mean_sea_temp_c
FROM rows GROUP BY 1, 2
"""


def combined_grid_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """One map layer per 1° cell combining all three datasets."""
    return combined_grid_cells(tables.met_obs(spark, root), tables.mp_samples(spark, root), tables.osu_readings(spark, root))


# Valid weather rows per 1° cell: the final state of the live cell-count stream.
STREAM_CELL_COUNTS_SQL = f"""
SELECT {snap_sql('LAT', 0)} AS cell_lat, {snap_sql('LONG', 0)} AS cell_lon, count(*) AS n_obs
FROM met_obs WHERE {valid_sql('LAT', 'LONG')} GROUP BY 1, 2
"""


def monthly_cell_observation_counts(df: DataFrame, lat: str = "LAT", lon: str = "LONG", ts: str = "obs_time") -> DataFrame:
    """Valid observations and distinct reporting platforms per 1° cell and UTC calendar month."""
    rows = filter_valid_positions(df, lat, lon).where(F.col(ts).isNotNull())
    return (
        rows.select(
            utc_month_start(ts).alias("month"),
            snap(lat, 0).alias("cell_lat"),
            snap(lon, 0).alias("cell_lon"),
            "platform_code",
        )
        .groupBy("month", "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_obs"), F.count_distinct("platform_code").alias("n_platforms"))
    )


MONTHLY_CELL_OBSERVATION_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', obs_time)) AS DATE) AS month,
       {snap_sql('LAT', 0)} AS cell_lat, {snap_sql('LONG', 0)} AS cell_lon,
       count(*) AS n_obs, count(DISTINCT platform_code) AS n_platforms
FROM met_obs
WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def monthly_cell_observation_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cell_observation_counts(tables.met_obs(spark, root))


def top_cells_by_mean(
    df: DataFrame, lat: str, lon: str, measure: str, decimals: int = 1, min_samples: int = 3, k: int = 20
) -> DataFrame:
    """The k cells with the highest mean measure among cells with enough measured rows.

    Ties are broken by cell_lat then cell_lon ascending. The ordering and limit
    run as a distributed top-k, so only k rows per partition reach the final step.
    """
    m = number_or_null(measure)
    cells = (
        with_cell(filter_valid_positions(df, lat, lon).where(m.isNotNull()), lat, lon, decimals)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.avg(measure).alias("avg_value"))
        .where(F.col("n_samples") >= min_samples)
    )
    order = [F.col("avg_value").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = cells.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_lat",
        "cell_lon",
        "n_samples",
        F.col("avg_value").alias(f"avg_{measure}"),
    )


TOP_MICROPLASTIC_CELLS_SQL = f"""
WITH cells AS (
  SELECT {snap_sql('Latitude', 1)} AS cell_lat, {snap_sql('Longitude', 1)} AS cell_lon,
         count(*) AS n_samples, avg(particles_per_m3) AS avg_particles_per_m3
  FROM mp_samples
  WHERE {valid_sql('Latitude', 'Longitude')} AND particles_per_m3 IS NOT NULL AND NOT isnan(particles_per_m3)
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT CAST(row_number() OVER (ORDER BY avg_particles_per_m3 DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, n_samples, avg_particles_per_m3
FROM cells ORDER BY rank LIMIT 20
"""


def top_microplastic_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 0.1° cells with the highest mean microplastic concentration (at least 3 samples)."""
    return top_cells_by_mean(tables.mp_samples(spark, root), "Latitude", "Longitude", "particles_per_m3")


def thin_points_per_cell(
    df: DataFrame, lat: str = "LAT", lon: str = "LONG", k: int = 50, order=("obs_time", "obs_id", "received_at")
) -> DataFrame:
    """Keep the k earliest valid observations per 0.1° cell, with the cell columns appended.

    The rank filter is planned as a window group limit, so each map task keeps
    only its k best rows per cell before the shuffle, even for crowded cells.
    """
    rows = filter_valid_positions(df, lat, lon).where(F.col(order[0]).isNotNull())
    rows = rows.withColumns({TENTH_DEGREE_COLUMNS[0]: snap(lat, 1), TENTH_DEGREE_COLUMNS[1]: snap(lon, 1)})
    w = Window.partitionBy(*TENTH_DEGREE_COLUMNS).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


THIN_POINTS_PER_CELL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT m.*, {snap_sql('LAT', 1)} AS "1r_lat", {snap_sql('LONG', 1)} AS "1r_lon",
         row_number() OVER (PARTITION BY {snap_sql('LAT', 1)}, {snap_sql('LONG', 1)}
                            ORDER BY obs_time, obs_id, received_at) AS rn
  FROM met_obs m
  WHERE {valid_sql('LAT', 'LONG')} AND obs_time IS NOT NULL
) WHERE rn <= 50
"""


def thin_points_per_cell_job(spark: SparkSession, root: str) -> DataFrame:
    return thin_points_per_cell(tables.met_obs(spark, root))


def cell_coverage_per_platform(df: DataFrame, lat: str = "LAT", lon: str = "LONG") -> DataFrame:
    """Valid rows and distinct 1° and 0.1° cells per platform."""
    rows = filter_valid_positions(df, lat, lon).select(
        "platform_code",
        F.struct(snap(lat, 0).alias("a"), snap(lon, 0).alias("b")).alias("c1"),
        F.struct(snap(lat, 1).alias("a"), snap(lon, 1).alias("b")).alias("c10"),
    )
    return rows.groupBy("platform_code").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("c1").alias("cells_1deg"),
        F.count_distinct("c10").alias("cells_tenth"),
    )


CELL_COVERAGE_PER_PLATFORM_SQL = f"""
SELECT platform_code, count(*) AS n_obs,
       count(DISTINCT ({snap_sql('LAT', 0)}, {snap_sql('LONG', 0)})) AS cells_1deg,
       count(DISTINCT ({snap_sql('LAT', 1)}, {snap_sql('LONG', 1)})) AS cells_tenth
FROM met_obs WHERE {valid_sql('LAT', 'LONG')}
GROUP BY 1
"""


def cell_coverage_per_platform_job(spark: SparkSession, root: str) -> DataFrame:
    return cell_coverage_per_platform(tables.met_obs(spark, root))


def cell_key(lat_cell: Column, lon_cell: Column, decimals: int) -> Column:
    """A cell as one long, ordered by latitude then longitude."""
    scale = 10**decimals
    lat_i = F.round(lat_cell * scale).cast("long") + 90 * scale
    lon_i = F.round(lon_cell * scale).cast("long") + 180 * scale
    return lat_i * (360 * scale + 1) + lon_i


def approx_cells_per_platform(df: DataFrame, lat: str = "LAT", lon: str = "LONG", lg_k: int = 14) -> DataFrame:
    """Estimated distinct 0.1° cells per platform from mergeable HLL sketches.

    With lg_k = 14 the relative standard error is about 0.8%; small sets are
    counted exactly, because the sketch keeps exact coupons until it fills.
    """
    rows = filter_valid_positions(df, lat, lon).select(
        "platform_code", cell_key(snap(lat, 1), snap(lon, 1), 1).alias("cell")
    )
    return rows.groupBy("platform_code").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cell", lg_k)).alias("approx_cells"),
    )


def approx_cells_per_platform_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_cells_per_platform(tables.met_obs(spark, root))
