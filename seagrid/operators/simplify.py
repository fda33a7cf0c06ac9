"""Track simplification with the Ramer-Douglas-Peucker rule, as distributed rounds.

Every still-open point carries the two kept points that bound its segment.
A round finds, per segment, the interior point farthest from the line through
the bounds (a partially aggregated min_by, so long tracks are reduced before
the shuffle); when that distance exceeds the tolerance the point is kept and
splits the segment, otherwise the segment is closed. A segment that has come
down to a bounded number of points is split to the end in one go, so the number
of rounds follows from the length of the tracks and not from the points kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.operators.legs import assign_leg, race_boat_rows, track_points
from seagrid.plans.workspace import materialize
from seagrid.sources import tables

TRACK = ["leg_no", "platform_code"]
#: Open points up to which one task finishes a segment; they take some MB.
SEGMENT_POINTS = 100_000


def _key(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}obs_time").alias("t"), F.col(f"{prefix}obs_id").alias("i"))


def _distance(x: Column, y: Column, lo: Column, hi: Column) -> Column:
    """Distance from (x, y) to the line through lo and hi; to lo when they coincide."""
    dx, dy = hi["x"] - lo["x"], hi["y"] - lo["y"]
    norm = F.sqrt(dx * dx + dy * dy)
    cross = F.abs(dx * (lo["y"] - y) - (lo["x"] - x) * dy)
    to_lo = F.sqrt((x - lo["x"]) * (x - lo["x"]) + (y - lo["y"]) * (y - lo["y"]))
    return F.when(norm == 0, to_lo).otherwise(cross / norm)


def _finish_segment(tolerance: float):
    """A function that splits one segment to the end and returns the interior points to keep.

    Times travel as epoch microseconds, which are exact and free of clock changes.
    """

    def run(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values(["t_us", "obs_id"], kind="mergesort")
        x, y = (np.concatenate([points[f"lo_{c}"].iloc[:1], points[c], points[f"hi_{c}"].iloc[:1]]) for c in "xy")
        keep, open_parts = [], [(0, len(x) - 1)]
        while open_parts:
            i, j = open_parts.pop()
            if j - i < 2:
                continue
            xs, ys, dx, dy = x[i + 1 : j], y[i + 1 : j], x[j] - x[i], y[j] - y[i]
            norm = np.sqrt(dx * dx + dy * dy)
            if norm == 0:
                d = np.sqrt((xs - x[i]) * (xs - x[i]) + (ys - y[i]) * (ys - y[i]))
            else:
                d = np.abs(dx * (y[i] - ys) - (x[i] - xs) * dy) / norm
            farthest = int(np.argmax(d))
            if d[farthest] > tolerance:
                middle = i + 1 + farthest
                keep.append(middle - 1)
                open_parts += [(i, middle), (middle, j)]
        return points.iloc[keep][[*TRACK, "obs_id", "t_us"]]

    return run


def _finished(active: DataFrame, segments: DataFrame, tolerance: float) -> DataFrame:
    """Kept interior points of those segments of `active` that are listed in `segments`."""
    points = active.join(segments.select(*TRACK, "_seg"), [*TRACK, "_seg"], "left_semi").select(
        *TRACK, "obs_id", F.unix_micros("obs_time").alias("t_us"), "x", "y",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("lo", "hi") for c in "xy"],
        F.unix_micros("_seg.t").alias("seg_us"), F.col("_seg.i").alias("seg_id"),
    )
    schema = T.StructType([points.schema[c] for c in (*TRACK, "obs_id", "t_us")])
    kept = points.groupBy(*TRACK, "seg_us", "seg_id").applyInPandas(_finish_segment(tolerance), schema)
    return kept.select(*TRACK, "obs_id", F.timestamp_micros("t_us").alias("obs_time"))


def simplify_tracks(points: DataFrame, tolerance: float, segment_points: int = SEGMENT_POINTS) -> DataFrame:
    """Kept points of each track (leg_no, platform_code, obs_id, obs_time), ordered by (obs_time, obs_id).

    Segments with more than `segment_points` open points are split in distributed rounds.
    """
    pt = points.select(*TRACK, "obs_id", "obs_time", "x", "y")
    node = F.struct(_key().alias("k"), F.col("x").alias("x"), F.col("y").alias("y"))
    ends = pt.groupBy(*TRACK).agg(F.min_by(node, _key()).alias("lo"), F.max_by(node, _key()).alias("hi"))
    ends = materialize(ends, "track_simplify")
    kept = [
        ends.select(*TRACK, F.col("lo.k.i").alias("obs_id"), F.col("lo.k.t").alias("obs_time")),
        ends.select(*TRACK, F.col("hi.k.i").alias("obs_id"), F.col("hi.k.t").alias("obs_time")),
    ]
    active = pt.join(ends, TRACK).where((_key() > F.col("lo.k")) & (_key() < F.col("hi.k")))
    while True:
        active = materialize(active.withColumn("_seg", F.col("lo.k")), "track_simplify")
        dist = _distance(F.col("x"), F.col("y"), F.col("lo"), F.col("hi"))
        segs = active.withColumn("_d", dist).groupBy(*TRACK, "_seg").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(F.struct(node.alias("n"), F.col("_d").alias("d")), F.struct(-F.col("_d"), _key())).alias("_b"),
        )
        open_segs = materialize(
            segs.where(F.col("_b.d") > tolerance).select(*TRACK, "_seg", "_n", F.col("_b.n").alias("_m")), "track_simplify"
        )
        kept.append(materialize(_finished(active, open_segs.where(F.col("_n") <= segment_points), tolerance), "track_simplify"))
        splits = open_segs.where(F.col("_n") > segment_points).drop("_n")
        if splits.isEmpty():
            break
        kept.append(splits.select(*TRACK, F.col("_m.k.i").alias("obs_id"), F.col("_m.k.t").alias("obs_time")))
        k = _key()
        active = active.join(splits, [*TRACK, "_seg"]).where(k != F.col("_m.k")).select(
            *TRACK, "obs_id", "obs_time", "x", "y",
            F.when(k < F.col("_m.k"), F.col("lo")).otherwise(F.col("_m")).alias("lo"),
            F.when(k < F.col("_m.k"), F.col("_m")).otherwise(F.col("hi")).alias("hi"),
        )
    out = kept[0]
    for k in kept[1:]:
        out = out.unionByName(k)
    return out.distinct()


def simplify_boat_tracks(met: DataFrame, platforms: DataFrame, legs: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Points needed to draw each race boat's per-leg track within `tolerance` degrees (x = LONG, y = LAT)."""
    pts = assign_leg(race_boat_rows(track_points(met, []), platforms), legs)
    pts = pts.select(*TRACK, "obs_id", "obs_time", F.col("LONG").alias("x"), F.col("LAT").alias("y"))
    return simplify_tracks(pts, tolerance).select("leg_no", "platform_code", "obs_id", "obs_time")


def simplify_boat_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    return simplify_boat_tracks(tables.met_obs(spark, root), tables.platforms(spark, root), tables.legs(spark, root))
