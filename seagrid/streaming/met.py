"""Streaming jobs over relayed weather messages, read in received_at order.

* `start_ingest` appends grid-enriched valid rows and keeps running counts.
* `HourlyWindows` counts rows per platform and UTC hour, dropping rows that
  arrive too late, and sets the dropped rows aside.
* `start_dedupe` passes on only the first receipt of each message id.
* `start_latest_positions` and `start_cell_counts` keep small upserted tables.

All keep their progress in a checkpoint folder, so a stopped query resumes
where it left off without losing or repeating rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.functions.positions import snap, valid_position
from seagrid.functions.timeparts import MICROS_PER_HOUR, micros, utc_hour_start
from seagrid.operators.grid import number_or_null
from seagrid.operators.positions import enrich_with_grid, filter_valid_positions
from seagrid.plans import catalog
from seagrid.sources.tables import MET_OBS_SCHEMA
from seagrid.streaming.store import BatchStore

GRID_COLUMNS = ["r_lat", "r_lon", "1r_lat", "1r_lon"]
ENRICHED_SCHEMA = T.StructType(MET_OBS_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in GRID_COLUMNS])


def read_met_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Weather messages arriving as Parquet files in a folder, with the declared schema."""
    return spark.readStream.schema(MET_OBS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def _run(writer, available_now: bool):
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


# --- append with running counts -------------------------------------------

AUDIT_SCHEMA = T.StructType([T.StructField("total_rows", T.LongType()), T.StructField("kept_rows", T.LongType())])


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a streaming query and keeps in its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_ingest(stream: DataFrame, namespace: str, checkpoint: str, table: str = "met_data", available_now: bool = True):
    """Append each valid, grid-enriched row once to the published table; counts go to `<table>_audit`.

    The table may have been published by a batch ingest or by other streams;
    their rows stay. A micro-batch replayed after a restart replaces its own rows.
    """
    spark = stream.sparkSession
    catalog.require_namespace(spark, namespace)
    for name, schema in ((table, ENRICHED_SCHEMA), (f"{table}_audit", AUDIT_SCHEMA)):
        if not catalog.table_exists(spark, namespace, name):
            catalog.write_table_overwrite(spark.createDataFrame([], schema), namespace, name)

    def batch(df: DataFrame, batch_id: int) -> None:
        df, stream_id = df.persist(), _stream_id(spark, checkpoint)
        valid = filter_valid_positions(df, "LAT", "LONG")
        catalog.append_batch(enrich_with_grid(valid, "LAT", "LONG"), namespace, table, stream_id, batch_id)
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(valid_position("LAT", "LONG")).alias("kept_rows"))
        catalog.append_batch(counts, namespace, f"{table}_audit", stream_id, batch_id)
        df.unpersist()

    return _run(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)


def ingested_rows(spark: SparkSession, namespace: str, table: str = "met_data") -> DataFrame:
    return catalog.read_table(spark, namespace, table).select(*ENRICHED_SCHEMA.fieldNames())


def running_counts(spark: SparkSession, namespace: str, table: str = "met_data") -> DataFrame:
    """Total, kept and removed rows over all ingested micro-batches."""
    audit = catalog.read_table(spark, namespace, f"{table}_audit")
    return audit.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("kept_rows"), F.lit(0)).alias("kept_rows"),
    ).withColumn("removed_rows", F.col("total_rows") - F.col("kept_rows"))


# --- hourly windows with exact lateness -------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("platform_code", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("mean_air_temp_c", T.DoubleType()),
    ]
)
_OPEN_SCHEMA = T.StructType(
    [
        T.StructField("platform_code", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("air_sum", T.DoubleType()),
        T.StructField("air_n", T.LongType()),
    ]
)
_MAX_SCHEMA = T.StructType([T.StructField("max_obs_time", T.TimestampType())])


def lateness_threshold(rows: DataFrame, earlier_max) -> DataFrame:
    """Adds `_seen_max`: the greatest obs_time among rows received strictly before each row.

    `earlier_max` is the greatest obs_time of all earlier micro-batches (or
    None). Within a batch the running maximum is taken per received_at hour and
    carried across hours through a small per-hour table, so no single task
    sorts the whole batch.
    """
    r = rows.withColumns({"_ra": micros("received_at"), "_h": F.floor(micros("received_at") / F.lit(MICROS_PER_HOUR))})
    in_hour = Window.partitionBy("_h").orderBy("_ra").rangeBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_hmax", F.max("obs_time").over(in_hour))
    hours = r.groupBy("_h").agg(F.max("obs_time").alias("_hour_max"))
    hours = hours.withColumn(
        "_before", F.max("_hour_max").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_h", "_before")
    carried = F.lit(earlier_max).cast("timestamp") if earlier_max is not None else F.lit(None).cast("timestamp")
    out = r.join(hours, "_h", "left").withColumn("_seen_max", F.greatest(carried, "_before", "_hmax"))
    return out.drop("_ra", "_h", "_hmax", "_before")


class HourlyWindows:
    """Hourly per-platform counts and mean air temperature over the weather stream.

    A row is too late when its obs_time is more than `delay` earlier than the
    greatest obs_time among rows received strictly before it. Too-late rows go
    to the `late` output; the others are counted. A window is emitted once,
    when no later row can reach it any more (its end is at most the greatest
    obs_time seen minus the delay); `flush` emits the rest when the input ends.
    """

    def __init__(self, spark: SparkSession, base: str, delay_hours: float = 2.0):
        self.spark, self.store = spark, BatchStore(spark, base)
        self.delay_us = int(delay_hours * MICROS_PER_HOUR)

    def _batch(self, df: DataFrame, batch_id: int) -> None:
        prev = self.store.last_committed_before(batch_id)
        prev_max_row = self.store.state("max", prev, _MAX_SCHEMA).first()
        prev_max = prev_max_row["max_obs_time"] if prev_max_row else None
        rows = lateness_threshold(df.where(F.col("obs_time").isNotNull()), prev_max).persist()
        late_cond = micros("obs_time") < micros("_seen_max") - F.lit(self.delay_us)
        late = rows.where(F.coalesce(late_cond, F.lit(False)))
        self.store.write("late", late.select(*MET_OBS_SCHEMA.fieldNames()), batch_id)
        counted = rows.where(~F.coalesce(late_cond, F.lit(False)))
        air = number_or_null("air_temp_c")
        partial = counted.groupBy("platform_code", utc_hour_start("obs_time").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_obs"), F.sum(air).alias("air_sum"), F.count(air).alias("air_n")
        )
        merged = (
            self.store.state("open", prev, _OPEN_SCHEMA)
            .unionByName(partial)
            .groupBy("platform_code", "window_start")
            .agg(F.sum("n_obs").alias("n_obs"), F.sum("air_sum").alias("air_sum"), F.sum("air_n").alias("air_n"))
        ).persist()
        new_max = rows.agg(F.max("obs_time").alias("m")).first()["m"]
        cur_max = max([m for m in (prev_max, new_max) if m is not None], default=None)
        if cur_max is not None:
            horizon = micros(F.lit(cur_max).cast("timestamp")) - F.lit(self.delay_us)
            final = micros("window_start") + F.lit(MICROS_PER_HOUR) <= horizon
        else:
            final = F.lit(False)
        self.store.write("windows", self._finished(merged.where(final)), batch_id)
        self.store.write_state("open", merged.where(~final), batch_id)
        self.store.write_state(
            "max", self.spark.createDataFrame([(cur_max,)], _MAX_SCHEMA), batch_id
        )
        self.store.commit(batch_id)
        merged.unpersist()
        rows.unpersist()

    @staticmethod
    def _finished(open_rows: DataFrame) -> DataFrame:
        return open_rows.select(
            "platform_code",
            "window_start",
            F.timestamp_micros(micros("window_start") + F.lit(MICROS_PER_HOUR)).alias("window_end"),
            "n_obs",
            (F.col("air_sum") / F.col("air_n")).alias("mean_air_temp_c"),
        )

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        return _run(stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint), available_now)

    def flush(self) -> None:
        """At the end of a bounded input, emit the windows still open as final."""
        last = self.store.last_committed()
        if last is None:
            return
        batch_id = last + 1
        self.store.write("windows", self._finished(self.store.state("open", last, _OPEN_SCHEMA)), batch_id)
        self.store.write_state("open", self.spark.createDataFrame([], _OPEN_SCHEMA), batch_id)
        self.store.write_state("max", self.store.state("max", last, _MAX_SCHEMA), batch_id)
        self.store.commit(batch_id)

    def windows(self) -> DataFrame:
        return self.store.read("windows", WINDOW_SCHEMA)

    def late_rows(self) -> DataFrame:
        return self.store.read("late", MET_OBS_SCHEMA)


# --- first receipt per message id --------------------------------------------

def start_dedupe(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True):
    """Emit each obs_id once, with its earliest receipt; read the result with `first_receipts`.

    The aggregation keeps the first receipt of every id, and the times of the
    first and the last micro-batch that brought the id. They are equal only when
    the id is new, and a replayed batch has the time of its first attempt.
    Messages must arrive in the order of received_at, up to the order in a batch.
    """
    received = F.col("received_at")
    row = F.struct(*[F.col(c) for c in MET_OBS_SCHEMA.fieldNames()])
    seen = stream.withColumn("_batch_time", F.current_timestamp()).groupBy("obs_id").agg(
        F.min_by(row, F.struct(received.isNull(), received)).alias("row"),
        F.min("_batch_time").alias("first_batch"),
        F.max("_batch_time").alias("last_batch"),
    )
    new = seen.where(F.col("first_batch") == F.col("last_batch")).select("row.*")
    store = BatchStore(stream.sparkSession, base)

    def batch(rows: DataFrame, batch_id: int) -> None:
        store.write("first_receipts", rows, batch_id)
        store.commit(batch_id)

    return _run(new.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint), available_now)


def first_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The messages emitted by `start_dedupe`."""
    return BatchStore(spark, base).read("first_receipts", MET_OBS_SCHEMA)


# --- small upserted tables -------------------------------------------------------

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("platform_code", T.StringType()),
        T.StructField("obs_id", T.LongType()),
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("LAT", T.DoubleType()),
        T.StructField("LONG", T.DoubleType()),
    ]
)
_LATEST_STATE = T.StructType(
    [
        T.StructField("platform_code", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("obs_time", T.TimestampType()),
                    T.StructField("obs_id", T.LongType()),
                    T.StructField("received_at", T.TimestampType()),
                    T.StructField("LAT", T.DoubleType()),
                    T.StructField("LONG", T.DoubleType()),
                ]
            ),
        ),
    ]
)


def _upsert_table(store: BatchStore, name: str, schema: T.StructType, key: list[str], merge, partitions: int = 1):
    """A foreachBatch function that merges each batch's updates into a versioned table by key.

    The tables kept this way are bounded by their key (platforms, or the cells
    of the 1° grid), so each version is written as `partitions` files. Only the
    merged rows are brought together for that; the updates and the merge keep
    their own tasks.
    """

    def batch(updates: DataFrame, batch_id: int) -> None:
        prev = store.last_committed_before(batch_id)
        current = store.state(name, prev, schema)
        store.write_state(name, merge(current, updates).repartition(partitions), batch_id)
        store.commit(batch_id)

    return batch


def start_latest_positions(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True):
    """Keep each platform's latest valid position; a late row never replaces a newer one."""
    rows = filter_valid_positions(stream, "LAT", "LONG").where(F.col("obs_time").isNotNull())
    best = F.max(F.struct("obs_time", "obs_id", "received_at", "LAT", "LONG")).alias("best")
    agg = rows.groupBy("platform_code").agg(best)
    store = BatchStore(stream.sparkSession, base)

    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        return current.unionByName(updates).groupBy("platform_code").agg(F.max("best").alias("best"))

    fn = _upsert_table(store, "latest", _LATEST_STATE, ["platform_code"], merge)
    writer = agg.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def latest_positions(spark: SparkSession, base: str) -> DataFrame:
    store = BatchStore(spark, base)
    return store.state("latest", store.last_committed(), _LATEST_STATE).select(
        "platform_code", "best.obs_id", "best.obs_time", "best.LAT", "best.LONG"
    )


CELL_SCHEMA = T.StructType(
    [T.StructField("cell_lat", T.DoubleType()), T.StructField("cell_lon", T.DoubleType()), T.StructField("n_obs", T.LongType())]
)


def start_cell_counts(stream: DataFrame, base: str, checkpoint: str, available_now: bool = True):
    """Running observation counts per 1° cell, updated in place each micro-batch."""
    rows = filter_valid_positions(stream, "LAT", "LONG")
    counts = rows.groupBy(snap("LAT", 0).alias("cell_lat"), snap("LONG", 0).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n_obs")
    )
    store = BatchStore(stream.sparkSession, base)

    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        # An update holds the cell's count so far, which never falls.
        return current.unionByName(updates).groupBy("cell_lat", "cell_lon").agg(F.max("n_obs").alias("n_obs"))

    fn = _upsert_table(store, "cells", CELL_SCHEMA, ["cell_lat", "cell_lon"], merge)
    writer = counts.writeStream.outputMode("update").foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def cell_counts(spark: SparkSession, base: str) -> DataFrame:
    store = BatchStore(spark, base)
    return store.state("cells", store.last_committed(), CELL_SCHEMA)


# --- reference SQL for the final results of the streams ------------------------

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY received_at) AS _rn FROM met_obs
) WHERE _rn = 1
"""

STREAM_LATEST_POSITION_PER_PLATFORM_SQL = """
SELECT platform_code, obs_id, obs_time, LAT, LONG FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_code ORDER BY obs_time DESC, obs_id DESC, received_at DESC) AS _rn
  FROM met_obs
  WHERE LAT IS NOT NULL AND LONG IS NOT NULL AND NOT isnan(LAT) AND NOT isnan(LONG)
    AND LAT BETWEEN -90 AND 90 AND LONG BETWEEN -180 AND 180 AND obs_time IS NOT NULL
) WHERE _rn = 1
"""

_LATENESS_SQL = """
timed AS (
  SELECT *, max(obs_time) OVER (ORDER BY received_at
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS _seen_max
  FROM met_obs WHERE obs_time IS NOT NULL
),
flagged AS (
  SELECT *, coalesce(obs_time < _seen_max - INTERVAL 2 HOUR, false) AS _late FROM timed
)"""

STREAM_HOURLY_PLATFORM_WINDOWS_SQL = f"""
WITH {_LATENESS_SQL}
SELECT platform_code, time_bucket(INTERVAL 1 HOUR, obs_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, obs_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_obs,
       avg(CASE WHEN isnan(air_temp_c) THEN NULL ELSE air_temp_c END) AS mean_air_temp_c
FROM flagged WHERE NOT _late GROUP BY 1, 2
"""

STREAM_LATE_ROW_QUARANTINE_SQL = f"""
WITH {_LATENESS_SQL}
SELECT * EXCLUDE (_seen_max, _late) FROM flagged WHERE _late
"""
