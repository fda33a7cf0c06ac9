"""Shared working locations for jobs that keep state between runs.

Checkpoints, commit logs and staged files go under the folder the cluster
names in `spark.checkpoint.dir`, which every executor can reach. Without such
a folder these jobs refuse to run on a cluster: a folder local to one machine
would lose its files with that machine. A local session has one machine only and
uses its warehouse folder.

Folders made here stay until `remove_work_dirs` is called, because the lazy
DataFrames a job returns still read from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


_made: list[str] = []


def shared_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.partition("[")[0] == "local":
        base = spark.conf.get("spark.sql.warehouse.dir")
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path (not yet created) for one run of a job."""
    path = f"{shared_root(spark)}/seagrid/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders this process has made, once their results have been read; returns how many."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed


def new_namespace(purpose: str) -> str:
    """A fresh namespace name for one run of a job."""
    return f"seagrid_{purpose}_{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage of a DataFrame by writing it as Parquet under the shared root and reading it back.

    The rows survive lost executors, later reads take only the columns they
    need, and the planner knows the table's true size when it picks joins.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
