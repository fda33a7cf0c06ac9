"""First receipts of weather messages from a stream that delivers them out of order.

A receipt is a re-send if its message was received before, at most a week
earlier. It is judged once the watermark on received_at has passed it, for then
every earlier receipt has arrived. The stream is joined with its own receipts of
the week before, so Spark keeps whole rows for an hour and pairs of id and time for
a week, and forgets both by itself.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.sources.tables import MET_OBS_SCHEMA

#: How far behind the newest receipt a row may arrive. Spark takes a row at the watermark itself for late, hence the second.
DISORDER = "1 hour 1 second"
#: A message that comes back after more than this time counts as new.
MEMORY = "7 days"
#: Time of the row that ends a stream; it takes the watermark past every receipt.
END = datetime.datetime(9000, 1, 1, tzinfo=datetime.timezone.utc)


def first_receipts_in_disorder(stream: DataFrame, disorder: str = DISORDER, memory: str = MEMORY) -> DataFrame:
    """The rows of a stream of weather messages that aren't re-sends, all columns unchanged.

    Copies of a receipt give one row. Rows that arrive later than `disorder`
    allows are dropped, and so are rows without an id or a time of receipt.
    """
    receipts = stream.where("obs_id IS NOT NULL AND received_at IS NOT NULL").withWatermark("received_at", disorder)
    earlier = receipts.select(F.col("obs_id").alias("earlier_id"), F.col("received_at").alias("earlier_at"))
    same = F.col("obs_id") == F.col("earlier_id")
    before = F.col("earlier_at") < F.col("received_at")
    recent = F.col("earlier_at") >= F.col("received_at") - F.expr(f"INTERVAL {memory}")
    judged = receipts.dropDuplicates(["obs_id", "received_at"]).join(earlier, same & before & recent, "left_outer")
    return judged.where("earlier_id IS NULL").drop("earlier_id", "earlier_at")


def start_first_receipts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append first receipts to Parquet files under `path`, each once, also after a restart from the checkpoint."""
    writer = first_receipts_in_disorder(stream).writeStream.format("parquet").option("path", path)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def end_messages(spark: SparkSession, folder: str) -> None:
    """Mark the end of the messages in a watched folder, so that the last hour's receipts are judged as well.

    Messages that are delivered there later count as late.
    """
    # The watermark stays behind this row, so it is never passed on itself.
    end = {"obs_id": -1, "received_at": END}
    row = [end.get(name) for name in MET_OBS_SCHEMA.fieldNames()]
    spark.createDataFrame([row], MET_OBS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# The same over the finished table: the nearest earlier receipt decides.
FIRST_RECEIPTS_SQL = """
WITH once AS (
  SELECT * FROM met_obs QUALIFY row_number() OVER (PARTITION BY obs_id, received_at) = 1
)
SELECT * FROM once
QUALIFY coalesce(received_at - lag(received_at) OVER (PARTITION BY obs_id ORDER BY received_at) > INTERVAL 7 DAY, true)
"""
