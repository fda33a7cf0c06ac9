"""Incremental loading of weather source files: each file is loaded exactly once.

Rows of a run are written to their own folder `data/run_id=<id>`; the run is
committed by writing its file list to `log/run_id=<id>` afterwards. Readers
only see runs present in the log, so a run stopped part way leaves nothing
visible, and its files are loaded again by the next run. Only one loader may
run at a time for a given base folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.plans.datasets import MET, DatasetSpec
from seagrid.plans.ingest import enrich, prepare
from seagrid.plans.workspace import new_work_dir, path_exists
from seagrid.sources import tables

LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("run_id", T.StringType())])


class FileLoader:
    """Appends grid-enriched valid rows of not-yet-loaded source files under `base`."""

    def __init__(self, spark: SparkSession, base: str, spec: DatasetSpec = MET, file_col: str = "source_file"):
        self.spark, self.base, self.spec, self.file_col = spark, base.rstrip("/"), spec, file_col

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def loaded_files(self) -> DataFrame:
        log = f"{self.base}/log"
        if not self._exists(log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(log)

    def run(self, source: DataFrame) -> str | None:
        """Load the files of `source` not loaded before; return the run id, or None when nothing is new."""
        done = self.loaded_files().select(F.col("source_file").alias(self.file_col))
        new = source.join(done, self.file_col, "left_anti")
        files = new.select(self.file_col).distinct()
        if files.limit(1).count() == 0:
            return None
        run_id = "r" + uuid.uuid4().hex
        rows = enrich(prepare(new, self.spec), self.spec)
        rows.write.mode("error").parquet(f"{self.base}/data/run_id={run_id}")
        log = files.select(F.col(self.file_col).alias("source_file"), F.lit(run_id).alias("run_id"))
        log.coalesce(1).write.mode("error").parquet(f"{self.base}/log/run_id={run_id}")
        return run_id

    def table(self, columns: list[str]) -> DataFrame:
        """All committed rows."""
        data = f"{self.base}/data"
        if not self._exists(data):
            raise LookupError("nothing loaded yet")
        committed = self.loaded_files().select("run_id").distinct()
        return self.spark.read.parquet(data).join(committed, "run_id", "left_semi").select(*columns)


def append_new_met_files_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all weather source files, then rerun (which finds nothing new); return the committed table."""
    met = tables.met_obs(spark, root)
    loader = FileLoader(spark, new_work_dir(spark, "met_incremental"))
    loader.run(met)
    loader.run(met)
    cols = met.columns + ["r_lat", "r_lon", "1r_lat", "1r_lon"]
    return loader.table(cols)


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row of a Parquet table kept independently with probability `fraction`.

    A row is chosen by its place in its file, so the same seed gives the same
    rows however the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32)))


def sample_met_for_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """A 1% sample of the grid-enriched valid weather rows."""
    return enrich(prepare(sample_rows(tables.met_obs(spark, root)), MET), MET)
