"""Watching the incoming weather folder and parsing each delivered file exactly once.

The file source remembers processed files in its checkpoint, so a file is
picked up once even across restarts. Each file arrives whole (delivered CSV
files are small units of delivery), is cut into numbered lines and parsed
with the same rules as the batch parse; rejected lines go to a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.sources.uploads import UPLOAD_TYPES, parse_uploads, rejected_uploads
from seagrid.streaming.store import BatchStore

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, t) for c, t in UPLOAD_TYPES["met"].items()]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_delivered_files(spark: SparkSession, incoming_root: str, folder: str = "incoming/met", bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """New files of `<incoming_root>/<folder>` as (file_path, text); file_path is relative to the root.

    A micro-batch is bounded by its bytes. Delivered files are small, so a bound on their
    number would make a backlog of many files take as many micro-batches.
    """
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .load(f"{incoming_root.rstrip('/')}/{folder}")
    )
    path = F.regexp_extract(F.col("_metadata.file_path"), f"({folder}/.*)$", 1)
    return raw.select(path.alias("file_path"), F.col("value").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """(file_path, line_no, line) with 1-based line numbers; a final newline adds no line."""
    body = F.regexp_replace("text", "\n$", "")
    return files.select("file_path", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def start_upload_ingest(files: DataFrame, base: str, checkpoint: str, available_now: bool = True):
    """Parse each delivered weather file once into `<base>/rows`; rejected lines go to `<base>/rejected`."""
    store = BatchStore(files.sparkSession, base)

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = file_lines(df).persist()
        store.write("rows", parse_uploads(lines, "met", text_nulls=("", "n/a")), batch_id)
        store.write("rejected", rejected_uploads(lines).where("reason = 'field_count'"), batch_id)
        store.commit(batch_id)
        lines.unpersist()

    writer = files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def parsed_rows(spark: SparkSession, base: str) -> DataFrame:
    return BatchStore(spark, base).read("rows", PARSED_SCHEMA)


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return BatchStore(spark, base).read("rejected", REJECTED_SCHEMA)
