"""Exactly-once outputs for `foreachBatch` sinks.

Each micro-batch writes its rows to `<base>/<name>/batch_id=<n>` (replacing
any partial output of an earlier attempt of the same batch) and its small
state to `<base>/state_<name>/batch_id=<n>`, then records the batch in
`<base>/commits`. Readers only see committed batches. Because Spark replays
an uncommitted batch with the same input after a restart, outputs are neither
lost nor duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.plans.workspace import path_exists

_COMMITS = T.StructType([T.StructField("committed_batch", T.LongType()), T.StructField("batch_id", T.LongType())])


class BatchStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def _read_or_none(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def committed(self) -> DataFrame:
        df = self._read_or_none(f"{self.base}/commits", _COMMITS)
        return df if df is not None else self.spark.createDataFrame([], _COMMITS)

    def last_committed(self) -> int | None:
        row = self.committed().agg(F.max("batch_id").alias("m")).first()
        return None if row is None else row["m"]

    def last_committed_before(self, batch_id: int) -> int | None:
        """The greatest committed batch id below `batch_id` (replays of a batch see the same state)."""
        row = self.committed().where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("m")).first()
        return None if row is None else row["m"]

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/{name}/batch_id={batch_id}")

    def write_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/state_{name}/batch_id={batch_id}")

    def state(self, name: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        """State written by a batch, or an empty frame when there is none."""
        if batch_id is not None:
            df = self._read_or_none(f"{self.base}/state_{name}/batch_id={batch_id}", schema)
            if df is not None:
                return df
        return self.spark.createDataFrame([], schema)

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "committed_batch long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.base}/commits/batch_id={batch_id}"
        )

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed rows of an output."""
        df = self._read_or_none(f"{self.base}/{name}")
        if df is None:
            return self.spark.createDataFrame([], schema)
        ids = self.committed().select("batch_id").distinct()
        return df.join(ids, "batch_id", "left_semi").select(*[f.name for f in schema.fields])
