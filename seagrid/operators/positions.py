"""Position checks, grid snapping and coordinate repair for observation rows.

All operators keep every input column in order and only filter rows or append
columns, so they compose freely and stay inside one code-generated stage: no
shuffle is added between the scan and the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap, valid_position
from seagrid.sources import tables

# Names of the appended grid columns: 1° cells, then 0.1° cells.
DEGREE_COLUMNS = ("r_lat", "r_lon")
TENTH_DEGREE_COLUMNS = ("1r_lat", "1r_lon")


def filter_latitude_range(df: DataFrame, lat: str) -> DataFrame:
    """Keep rows whose latitude is a number in [-90, 90]."""
    c = F.col(lat)
    return df.where(c.isNotNull() & ~F.isnan(c) & c.between(-90.0, 90.0))


def filter_longitude_range(df: DataFrame, lon: str) -> DataFrame:
    """Keep rows whose longitude is a number in [-180, 180]; 0..360 values are not wrapped."""
    c = F.col(lon)
    return df.where(c.isNotNull() & ~F.isnan(c) & c.between(-180.0, 180.0))


def filter_valid_positions(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Keep rows with a valid position (both range checks)."""
    return filter_longitude_range(filter_latitude_range(df, lat), lon)


def _replace_or_append(df: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Append columns; an existing column of the same name in any letter case is replaced in place."""
    existing = {c.lower(): c for c in df.columns}
    renamed = {existing.get(k.lower(), k): v for k, v in new_cols.items()}
    out = df.withColumns(renamed)
    fix = {existing[k.lower()]: k for k in new_cols if k.lower() in existing and existing[k.lower()] != k}
    return out.withColumnsRenamed(fix) if fix else out


def snap_to_grid(df: DataFrame, lat: str, lon: str, decimals: int, names: tuple[str, str]) -> DataFrame:
    """Append the position rounded to `decimals` places as two double columns."""
    return _replace_or_append(df, {names[0]: snap(lat, decimals), names[1]: snap(lon, decimals)})


def snap_to_degree(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Append r_lat, r_lon: the position rounded to whole degrees (about 111 km cells)."""
    return snap_to_grid(df, lat, lon, 0, DEGREE_COLUMNS)


def snap_to_tenth_degree(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Append 1r_lat, 1r_lon: the position rounded to 0.1 degree (about 11 km cells)."""
    return snap_to_grid(df, lat, lon, 1, TENTH_DEGREE_COLUMNS)


def enrich_with_grid(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Append both grid resolutions, each rounded from the raw value."""
    return snap_to_tenth_degree(snap_to_degree(df, lat, lon), lat, lon)


def swap_coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Exchange the values of two transposed coordinate columns in every row."""
    return df.withColumns({lat: F.col(lon), lon: F.col(lat)})


def in_bounding_box(lat, lon, south: float, north: float, west: float, east: float) -> Column:
    """True for positions inside a map box; a box with west > east crosses the antimeridian."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    lon_ok = (lon >= west) | (lon <= east) if west > east else lon.between(west, east)
    return lat.between(south, north) & lon_ok


def bbox_filter(df: DataFrame, lat: str, lon: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """Rows with a valid position inside the bounding box, all columns unchanged."""
    return df.where(valid_position(lat, lon) & in_bounding_box(lat, lon, south, north, west, east))


def invalid_position_reason(lat, lon) -> Column:
    """First failing check of a position: missing, sentinel, lat_range or lon_range; null when valid."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return (
        F.when(missing, "missing")
        .when((lat == -999.0) | (lon == -999.0), "sentinel")
        .when(~lat.between(-90.0, 90.0), "lat_range")
        .when(~lon.between(-180.0, 180.0), "lon_range")
    )


def quarantine_invalid_positions(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Rows without a valid position, all columns kept, plus a reason code."""
    return df.withColumn("reason", invalid_position_reason(lat, lon)).where(F.col("reason").isNotNull())


# --- jobs over the weather and microplastic tables -------------------------

FILTER_LATITUDE_RANGE_SQL = "SELECT * FROM met_obs WHERE LAT IS NOT NULL AND NOT isnan(LAT) AND LAT BETWEEN -90 AND 90"
FILTER_LONGITUDE_RANGE_SQL = (
    "SELECT * FROM met_obs WHERE LONG IS NOT NULL AND NOT isnan(LONG) AND LONG BETWEEN -180 AND 180"
)
SNAP_TO_DEGREE_SQL = f"""
SELECT *, {snap_sql('LAT', 0)} AS r_lat, {snap_sql('LONG', 0)} AS r_lon
FROM met_obs WHERE {valid_sql('LAT', 'LONG')}
"""
SNAP_TO_TENTH_DEGREE_SQL = f"""
SELECT *, {snap_sql('LAT', 1)} AS "1r_lat", {snap_sql('LONG', 1)} AS "1r_lon"
FROM met_obs WHERE {valid_sql('LAT', 'LONG')}
"""


def _enriched_sql(table: str, lat: str, lon: str) -> str:
    return f"""
SELECT *, {snap_sql(lat, 0)} AS r_lat, {snap_sql(lon, 0)} AS r_lon,
       {snap_sql(lat, 1)} AS "1r_lat", {snap_sql(lon, 1)} AS "1r_lon"
FROM {table} WHERE {valid_sql(lat, lon)}
"""


# Valid rows of each dataset with both grid resolutions, as the ingests publish them.
SNAP_ENRICHED_WEATHER_SQL = _enriched_sql("met_obs", "LAT", "LONG")
SNAP_ENRICHED_MICROPLASTIC_SQL = _enriched_sql("mp_samples", "Latitude", "Longitude")
SNAP_ENRICHED_OCEAN_SQL = _enriched_sql("osu_readings", "Latitude", "Longitude")

SWAP_COORDINATES_SQL = """
SELECT sample_id, sample_code, platform_code, sampled_at, Longitude AS Latitude, Latitude AS Longitude,
       lab_batch, volume_l, particles_per_m3, fibre_count, fragment_count, polymers, analysed_at, notes
FROM mp_samples
"""
BBOX_FILTER_OBSERVATIONS_SQL = f"""
SELECT * FROM met_obs
WHERE {valid_sql('LAT', 'LONG')} AND LAT BETWEEN -50 AND -30 AND (LONG >= 170 OR LONG <= -170)
"""
QUARANTINE_INVALID_POSITIONS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN LAT IS NULL OR LONG IS NULL OR isnan(LAT) OR isnan(LONG) THEN 'missing'
      WHEN LAT = -999 OR LONG = -999 THEN 'sentinel'
      WHEN NOT (LAT BETWEEN -90 AND 90) THEN 'lat_range'
      WHEN NOT (LONG BETWEEN -180 AND 180) THEN 'lon_range'
    END AS reason
  FROM met_obs
) WHERE reason IS NOT NULL
"""

# The map box of the antimeridian crossing check: south, north, west, east.
SOUTH_PACIFIC_BOX = (-50.0, -30.0, 170.0, -170.0)


def filter_latitude_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows whose latitude is a number in [-90, 90]."""
    return filter_latitude_range(tables.met_obs(spark, root), "LAT")


def filter_longitude_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows whose longitude is a number in [-180, 180]."""
    return filter_longitude_range(tables.met_obs(spark, root), "LONG")


def snap_to_degree_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid weather rows with 1° grid coordinates."""
    return snap_to_degree(filter_valid_positions(tables.met_obs(spark, root), "LAT", "LONG"), "LAT", "LONG")


def snap_to_tenth_degree_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid weather rows with 0.1° grid coordinates."""
    return snap_to_tenth_degree(filter_valid_positions(tables.met_obs(spark, root), "LAT", "LONG"), "LAT", "LONG")


def swap_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Microplastic samples with latitude and longitude exchanged in every row."""
    return swap_coordinates(tables.mp_samples(spark, root), "Latitude", "Longitude")


def bbox_filter_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows inside a South Pacific box that crosses the antimeridian."""
    return bbox_filter(tables.met_obs(spark, root), "LAT", "LONG", *SOUTH_PACIFIC_BOX)


def quarantine_invalid_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows failing the position check, with the first failing reason."""
    return quarantine_invalid_positions(tables.met_obs(spark, root), "LAT", "LONG")
