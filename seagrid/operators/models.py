"""Learned and statistical map products: concentration model, sensor anomaly
scores and an interpolated sea temperature surface.

Model fitting uses Spark ML estimators over distributed DataFrames; per-platform
statistics come from approximate percentiles aggregated per platform.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.positions import great_circle_nm, snap
from seagrid.functions.timeparts import MICROS_PER_DAY, micros
from seagrid.operators.grid import number_or_null
from seagrid.operators.positions import filter_valid_positions
from seagrid.operators.quantiles import exact_median
from seagrid.operators.sequences import latest_per_key
from seagrid.plans.workspace import materialize
from seagrid.sources import tables

# Samples from this instant (UTC) on form the last part of the race, which is scored.
SCORING_START = "2022-04-01T00:00:00Z"
# Width of the rings in which the surface is filled away from the readings.
RING_CELLS = 8


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def concentration_features(samples: DataFrame) -> DataFrame:
    """Numeric features from time, place, platform, volume and lab batch (never the label or lab counts)."""
    day = micros("sampled_at") / F.lit(float(MICROS_PER_DAY))
    year_angle = F.lit(2 * math.pi / 365.25) * day
    ux, uy, uz = _unit_vector(F.col("Latitude"), F.col("Longitude"))
    return samples.withColumns(
        {
            "f_ux": ux, "f_uy": uy, "f_uz": uz,
            "f_lat": F.col("Latitude"), "f_lon": F.col("Longitude"),
            "f_doy_sin": F.sin(year_angle), "f_doy_cos": F.cos(year_angle),
            "f_hour": F.pmod(F.floor(micros("sampled_at") / F.lit(3600 * 1_000_000)), F.lit(24)).cast("double"),
            "f_volume": F.coalesce(number_or_null("volume_l"), F.lit(-1.0)),
            "f_platform": F.coalesce("platform_code", F.lit("unknown")),
            "f_batch": F.coalesce("lab_batch", F.lit("unknown")),
        }
    )


_NUMERIC = ["f_ux", "f_uy", "f_uz", "f_lat", "f_lon", "f_doy_sin", "f_doy_cos", "f_hour", "f_volume"]


def _model_pipeline(max_iter: int, seed: int) -> Pipeline:
    idx = StringIndexer(inputCols=["f_platform", "f_batch"], outputCols=["i_platform", "i_batch"], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["i_platform", "i_batch"], outputCols=["o_platform", "o_batch"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=_NUMERIC + ["o_platform", "o_batch"], outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="y", lossType="absolute", maxIter=max_iter, maxDepth=4, stepSize=0.1, seed=seed
    )
    return Pipeline(stages=[idx, enc, vec, gbt])


def _mae(df: DataFrame, pred: Column) -> float:
    return df.select(F.avg(F.abs(pred - F.col("y"))).alias("m")).first()["m"]


def predict_concentration(samples: DataFrame, scoring_start: str = SCORING_START, max_iter: int = 60, seed: int = 7) -> DataFrame:
    """Predicted particles_per_m3 (>= 0) for every usable sample from `scoring_start` on.

    The model is fitted on log(1 + concentration) of earlier labelled samples
    with an absolute-error boosted tree ensemble. A time-ordered validation
    split of the training period (its last fifth) chooses between the model
    and the training median, so the result never does worse there than the
    constant baseline.
    """
    used = filter_valid_positions(samples, "Latitude", "Longitude").where(F.col("sampled_at").isNotNull())
    feats = concentration_features(used).withColumn("y", F.log1p(number_or_null("particles_per_m3")))
    start = F.lit(scoring_start).cast("timestamp")
    train = feats.where((F.col("sampled_at") < start) & F.col("y").isNotNull())
    scored = feats.where(F.col("sampled_at") >= start)
    cut = train.select(F.percentile_approx(micros("sampled_at"), 0.8, 10000).alias("c")).first()["c"]
    fit_part = train.where(micros("sampled_at") < F.lit(cut))
    val_part = train.where(micros("sampled_at") >= F.lit(cut))
    median_fit = fit_part.select(F.percentile_approx("y", 0.5, 10000).alias("m")).first()["m"]
    model_val = _model_pipeline(max_iter, seed).fit(fit_part)
    mae_model = _mae(model_val.transform(val_part), F.col("prediction"))
    mae_median = _mae(val_part, F.lit(median_fit))
    if mae_model is not None and mae_median is not None and mae_model < mae_median:
        model = _model_pipeline(max_iter, seed).fit(train).transform(scored)
        pred = model.select("sample_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("p"))
    else:
        median = exact_median(train.select(F.expm1("y")))
        pred = scored.select("sample_id", F.lit(median).cast("double").alias("p"))
    return pred.select("sample_id", F.col("p").alias("predicted_particles_per_m3"))


def predict_microplastic_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return predict_concentration(tables.mp_samples(spark, root))


# Weather sensors scored for anomalies, with the values treated as faults rather than readings.
ANOMALY_SENSORS = ["air_temp_c", "pressure_hpa", "wind_speed_kn", "humidity_pct"]
MAD_TO_SIGMA = 1.4826
AAD_TO_SIGMA = 1.2533
ANOMALY_THRESHOLD = 5.0


def sensor_anomaly_scores(met: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Robust per-platform z-scores of each weather sensor; the score is the largest over sensors.

    A platform's normal behaviour is the median and median absolute deviation
    of each sensor over its own messages (latest receipt per obs_id), from
    approximate percentiles. Where more than half of the messages agree exactly,
    that deviation is 0 and the mean absolute deviation takes its place. Missing
    values do not score.
    """
    rows = latest_per_key(met.select("obs_id", "received_at", "platform_code", "obs_time", *ANOMALY_SENSORS), "obs_id", "received_at")
    vals = {s: number_or_null(s) for s in ANOMALY_SENSORS}
    med = rows.groupBy("platform_code").agg(
        *[F.percentile_approx(v, 0.5, 10000).alias(f"med_{s}") for s, v in vals.items()]
    )
    with_med = rows.join(med, "platform_code")
    dev = with_med.groupBy("platform_code").agg(
        *[F.percentile_approx(F.abs(v - F.col(f"med_{s}")), 0.5, 10000).alias(f"mad_{s}") for s, v in vals.items()],
        *[F.avg(F.abs(v - F.col(f"med_{s}"))).alias(f"aad_{s}") for s, v in vals.items()],
    )
    scored = with_med.join(dev, "platform_code")
    z = {
        s: F.abs(v - F.col(f"med_{s}"))
        / F.when(F.col(f"mad_{s}") > 0, F.col(f"mad_{s}") * MAD_TO_SIGMA)
        .when(F.col(f"aad_{s}") > 0, F.col(f"aad_{s}") * AAD_TO_SIGMA)
        for s, v in vals.items()
    }
    best = F.greatest(*[F.struct(F.coalesce(zc, F.lit(-1.0)).alias("z"), F.lit(s).alias("sensor")) for s, zc in z.items()])
    score = F.when(best["z"] >= 0, best["z"])
    return scored.select(
        "obs_id", "platform_code", "obs_time",
        score.alias("anomaly_score"),
        F.when(score.isNotNull(), best["sensor"]).alias("worst_sensor"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def met_sensor_anomaly_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_anomaly_scores(tables.met_obs(spark, root))


def interpolate_surface(readings: DataFrame, value: str = "sea_temp_c", radius_cells: int = 2, power: float = 2.0) -> DataFrame:
    """Inverse-distance-weighted surface on the whole 1° grid.

    Readings are first averaged per 1° cell; every grid node within
    `radius_cells` of an occupied cell receives the weighted mean of the cell
    means in reach, weighted by count / distance^power (a node on a cell
    centre takes that cell's mean). Longitudes wrap at the antimeridian. The
    nodes beyond are filled in rings of RING_CELLS cells from the nodes filled
    before, weighted by 1 / distance^power; they have no readings and a null `nearest_nm`.
    """
    v = number_or_null(value)
    rows = filter_valid_positions(readings, "Latitude", "Longitude").where(v.isNotNull())
    cells = rows.groupBy(snap("Latitude", 0).alias("c_lat"), snap("Longitude", 0).alias("c_lon")).agg(
        F.avg(v).alias("c_mean"), F.count(F.lit(1)).alias("c_n"),
        F.avg("Latitude").alias("p_lat"), F.avg("Longitude").alias("p_lon"),
    )
    offs = F.array(*[F.lit(float(d)) for d in range(-radius_cells, radius_cells + 1)])
    nodes = cells.withColumn("_dl", F.explode(offs)).withColumn("_dn", F.explode(offs)).select(
        "*",
        (F.col("c_lat") + F.col("_dl")).alias("grid_lat"),
        (((F.col("c_lon") + F.col("_dn") + 180.0) % 360.0 + 360.0) % 360.0 - 180.0).alias("grid_lon"),
    ).where(F.col("grid_lat").between(-90.0, 90.0))
    d = great_circle_nm("grid_lat", "grid_lon", "p_lat", "p_lon")
    w = F.col("c_n") / F.pow(F.greatest(d, F.lit(1e-6)), power)
    near = nodes.groupBy("grid_lat", "grid_lon").agg(
        (F.sum(w * F.col("c_mean")) / F.sum(w)).alias(f"{value}_interpolated"),
        F.sum("c_n").alias("n_readings"),
        F.min(d).alias("nearest_nm"),
    )
    return fill_grid(materialize(near, "surface_near"), f"{value}_interpolated", power)


def fill_grid(near: DataFrame, value: str, power: float) -> DataFrame:
    """Rows of `near` and one for each other node of the 1° grid, filled outwards; none if `near` is empty."""
    steps = F.array(*[F.lit(float(d)) for d in range(-RING_CELLS, RING_CELLS + 1)])
    node = ["grid_lat", "grid_lon"]
    rings = [near.select(*node, value)]
    while not rings[-1].isEmpty():
        around = rings[-1].withColumn("_dl", F.explode(steps)).withColumn("_dn", F.explode(steps)).select(
            F.col("grid_lat").alias("f_lat"), F.col("grid_lon").alias("f_lon"), value,
            (F.col("grid_lat") + F.col("_dl")).alias("grid_lat"),
            ((F.col("grid_lon") + F.col("_dn") + 540.0) % 360.0 - 180.0).alias("grid_lon"),
        ).where(F.col("grid_lat").between(-90.0, 90.0))
        # A ring's neighbours lie in it, in the one before or in the next.
        for filled in rings[-2:]:
            around = around.join(filled.select(*node), node, "left_anti")
        w = 1 / F.pow(F.greatest(great_circle_nm("grid_lat", "grid_lon", "f_lat", "f_lon"), F.lit(1e-6)), power)
        ring = around.groupBy(*node).agg((F.sum(w * F.col(value)) / F.sum(w)).alias(value))
        rings.append(materialize(ring, "surface_ring"))
    beyond = [r.select(*node, value, F.lit(0).cast("long").alias("n_readings"), F.lit(None).cast("double").alias("nearest_nm")) for r in rings[1:]]
    return reduce(DataFrame.unionByName, beyond, near)


def interpolate_sea_temp_surface_job(spark: SparkSession, root: str) -> DataFrame:
    return interpolate_surface(tables.osu_readings(spark, root))
