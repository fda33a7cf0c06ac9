"""Declared schemas of the three observation datasets and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MET_OBS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("platform_code", T.StringType()),
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("LAT", T.DoubleType()),
        T.StructField("LONG", T.DoubleType()),
        T.StructField("air_temp_c", T.DoubleType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("wind_speed_kn", T.DoubleType()),
        T.StructField("wind_dir_deg", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("qc_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

MP_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sample_code", T.StringType()),
        T.StructField("platform_code", T.StringType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("lab_batch", T.StringType()),
        T.StructField("volume_l", T.DoubleType()),
        T.StructField("particles_per_m3", T.DoubleType()),
        T.StructField("fibre_count", T.IntegerType()),
        T.StructField("fragment_count", T.IntegerType()),
        T.StructField("polymers", T.ArrayType(T.StringType())),
        T.StructField("analysed_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

OSU_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("platform_code", T.StringType()),
        T.StructField("reading_time", T.TimestampType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("sea_temp_c", T.DoubleType()),
        T.StructField("salinity_psu", T.DoubleType()),
        T.StructField("pco2_uatm", T.DoubleType()),
        T.StructField("dissolved_o2_umol_kg", T.DoubleType()),
        T.StructField("chlorophyll_ug_l", T.DoubleType()),
        T.StructField("sensor_status", T.StringType()),
    ]
)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def met_obs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "met_obs")


def mp_samples(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "mp_samples")


def mp_particles(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "mp_particles")


def osu_readings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "osu_readings")


def platforms(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "platforms")


def legs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "legs")


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "upload_lines")
