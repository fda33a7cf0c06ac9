"""Where floating material gathers: concentrations moved between map cells as drifting buoys moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.positions import snap, valid_position
from seagrid.functions.timeparts import utc_date
from seagrid.operators.sequences import latest_per_key
from seagrid.plans.workspace import materialize
from seagrid.sources import tables

STEP_DAYS = 10
STEPS = 36
#: Steps that one matrix takes at once; a power of two that divides the number of steps.
STRIDE = 4


def buoy_moves(met: DataFrame, platforms: DataFrame, days: int = STEP_DAYS) -> DataFrame:
    """How the buoys of a cell moved within `days` days: from_cell, to_cell and the share of moves that went there.

    A buoy's position on a UTC date is its last one; cells are 1 degree wide.
    """
    drifters = platforms.where("platform_type = 'drifter'").select("platform_code").distinct()
    rows = met.where(valid_position("LAT", "LONG") & F.col("obs_time").isNotNull()).join(drifters, "platform_code", "left_semi")
    rows = latest_per_key(rows.select("obs_id", "received_at", "platform_code", "obs_time", "LAT", "LONG"))
    cell = F.struct(snap("LAT", 0).alias("lat"), snap("LONG", 0).alias("lon"))
    daily = rows.groupBy("platform_code", utc_date("obs_time").alias("day")).agg(
        F.max_by(cell, F.struct("obs_time", "obs_id")).alias("cell")
    )
    later = daily.select("platform_code", F.date_sub("day", days).alias("day"), F.col("cell").alias("to_cell"))
    moves = daily.join(later, ["platform_code", "day"]).groupBy(F.col("cell").alias("from_cell"), "to_cell").count()
    left = moves.groupBy("from_cell").agg(F.sum("count").alias("all"))
    return moves.join(left, "from_cell").select("from_cell", "to_cell", (F.col("count") / F.col("all")).alias("share"))


def _chain(first: DataFrame, second: DataFrame) -> DataFrame:
    """Shares after both moves."""
    middle = first.select("from_cell", F.col("to_cell").alias("middle"), F.col("share").alias("before"))
    onward = second.select(F.col("from_cell").alias("middle"), "to_cell", "share")
    return middle.join(onward, "middle").groupBy("from_cell", "to_cell").agg(F.sum(F.col("before") * F.col("share")).alias("share"))


def forecast_drift(start: DataFrame, moves: DataFrame, steps: int = STEPS) -> DataFrame:
    """Amounts per cell after a number of steps; both columns have the same total.

    start has cell and amount, moves is that of `buoy_moves`. In every step an
    amount is split by the shares of its cell and stays where there are none.
    The map has at most 65,341 cells, so steps are taken by a matrix for several
    at once and each intermediate table stays small. Returns cell_lat, cell_lon,
    start_amount and end_amount for cells where either exceeds 0.
    """
    ends = moves.select("to_cell").distinct().join(moves.select(F.col("from_cell").alias("to_cell")).distinct(), "to_cell", "left_anti")
    shares = moves.unionByName(ends.select(F.col("to_cell").alias("from_cell"), "to_cell", F.lit(1.0).alias("share")))
    stride = 1
    shares = materialize(shares, "drift_shares")
    while stride * 2 <= STRIDE and steps % (stride * 2) == 0:
        shares, stride = materialize(_chain(shares, shares), "drift_shares"), stride * 2
    amounts = start.select("cell", "amount")
    for turn in range(1, steps // stride + 1):
        moved = amounts.join(shares, F.col("cell") == F.col("from_cell"), "left")
        amounts = moved.groupBy(F.coalesce("to_cell", "cell").alias("cell")).agg(
            F.sum(F.col("amount") * F.coalesce("share", F.lit(1.0))).alias("amount")
        )
        if turn % 3 == 0:
            amounts = materialize(amounts, "drift_amounts")
    both = start.select("cell", F.col("amount").alias("start_amount")).join(
        amounts.select("cell", F.col("amount").alias("end_amount")), "cell", "full_outer"
    )
    return both.select(
        F.col("cell.lat").alias("cell_lat"),
        F.col("cell.lon").alias("cell_lon"),
        F.coalesce("start_amount", F.lit(0.0)).alias("start_amount"),
        F.coalesce("end_amount", F.lit(0.0)).alias("end_amount"),
    ).where("start_amount > 0 OR end_amount > 0")


def sampled_amounts(samples: DataFrame) -> DataFrame:
    """Mean microplastic concentration per 1-degree cell (cell, amount), of finite values from 0 on."""
    value = F.col("particles_per_m3")
    usable = valid_position("Latitude", "Longitude") & (value >= 0) & (value < float("inf"))
    cell = F.struct(snap("Latitude", 0).alias("lat"), snap("Longitude", 0).alias("lon"))
    return samples.where(usable).groupBy(cell.alias("cell")).agg(F.avg(value).alias("amount"))


def forecast_microplastic_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Microplastic concentrations after a year of drifting."""
    moves = buoy_moves(tables.met_obs(spark, root), tables.platforms(spark, root))
    return forecast_drift(materialize(sampled_amounts(tables.mp_samples(spark, root)), "drift_start"), moves)
