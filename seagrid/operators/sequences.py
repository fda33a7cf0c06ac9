"""Ordered-sequence building blocks that stay distributed for crowded keys.

A window over a whole platform puts all its rows in one task. These helpers
split each key's timeline into fixed epoch buckets instead:

* `with_previous` finds each row's predecessor inside its (key, bucket) and
  takes the first row's predecessor from the last row of the nearest earlier
  non-empty bucket, found on a small per-bucket table.
* `with_halo` copies the rows near the end of a bucket into the next bucket,
  so that a trailing time-range window can be evaluated per (key, bucket).

Both are exact; the per-bucket tables grow with keys x time span, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seagrid.functions.timeparts import MICROS_PER_HOUR, epoch_bucket, micros

_BUCKET = "_seq_bucket"


def latest_per_key(df: DataFrame, key: str = "obs_id", version: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest version.

    Planned as a rank filter, which Spark runs as a partial top-1 per key in
    every map task before the shuffle; only the columns of `df` are read.
    Rows of a key with equal versions must be copies of each other.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_seq_rank", F.row_number().over(w)).where(F.col("_seq_rank") == 1).drop("_seq_rank")


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prefix: str = "prev_",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add `prefix + c` for each carried column c, taken from the previous row of the same key.

    Rows are ordered by `order`, whose first column is a timestamp that must not
    be null and which must not repeat within a key; the first row of each key
    gets nulls. The last row of every (key, bucket) comes from a partially
    aggregated max, so only about one row per bucket and task is shuffled for
    it, and is handed to the next non-empty bucket through that small table.
    """
    ts = order[0]
    w_in = Window.partitionBy(key, _BUCKET).orderBy(*[F.col(c).asc() for c in order])
    b = df.withColumn(_BUCKET, epoch_bucket(ts, bucket_micros))
    inside = b.withColumns({f"_seq_prev_{c}": F.lag(c).over(w_in) for c in carry}).withColumn(
        "_seq_first", F.lag(F.lit(1)).over(w_in).isNull()
    )
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    ranked = F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), packed.alias("p"))
    last = b.groupBy(key, _BUCKET).agg(F.max(ranked)["p"].alias("_seq_last"))
    w_b = Window.partitionBy(key).orderBy(_BUCKET)
    carry_over = last.select(key, _BUCKET, F.lag("_seq_last").over(w_b).alias("_seq_before"))
    joined = inside.join(carry_over, [key, _BUCKET], "left")
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_seq_first"), F.col("_seq_before")[c]).otherwise(F.col(f"_seq_prev_{c}"))
            for c in carry
        }
    )
    return out.drop("_seq_before", "_seq_first", _BUCKET, *[f"_seq_prev_{c}" for c in carry])


def default_bucket(halo_micros: int) -> int:
    """Bucket width for a halo: four halos wide (a quarter of the rows are copied), at least an hour."""
    return max(4 * halo_micros, MICROS_PER_HOUR)


def with_halo(df: DataFrame, ts: str, halo_micros: int, bucket_micros: int | None = None) -> DataFrame:
    """Assign rows to epoch buckets, copying rows within `halo_micros` of a bucket's end into the next.

    Adds `_seq_bucket` and `_seq_halo` (true for the copies). A trailing window of
    length up to `halo_micros`, evaluated per (key, bucket) over all rows, is
    then exact for the non-halo rows.
    """
    width = bucket_micros or default_bucket(halo_micros)
    if width < halo_micros:
        raise ValueError("bucket must be at least as wide as the halo")
    t = micros(ts)
    own = F.floor(t / F.lit(width)).cast("long")
    reaches_next = (own + 1) * F.lit(width) - t <= F.lit(halo_micros)
    copies = F.when(reaches_next, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    out = df.withColumn("_seq_halo", F.explode(copies))
    return out.withColumn(_BUCKET, own + F.col("_seq_halo").cast("long"))


def with_lead_halo(df: DataFrame, ts: str, halo_micros: int, bucket_micros: int | None = None) -> DataFrame:
    """Like `with_halo`, but also copies rows within the halo of a bucket's start into the previous bucket.

    Used for windows that look both backwards and forwards in time.
    """
    width = bucket_micros or default_bucket(halo_micros)
    if width < halo_micros:
        raise ValueError("bucket must be at least as wide as the halo")
    t = micros(ts)
    own = F.floor(t / F.lit(width)).cast("long")
    offsets = F.array(
        F.lit(0).cast("long"),
        F.when((own + 1) * F.lit(width) - t <= F.lit(halo_micros), F.lit(1)).cast("long"),
        F.when(t - own * F.lit(width) <= F.lit(halo_micros), F.lit(-1)).cast("long"),
    )
    out = df.withColumn("_seq_off", F.explode(F.filter(offsets, lambda x: x.isNotNull())))
    return out.withColumns({"_seq_halo": F.col("_seq_off") != 0, _BUCKET: own + F.col("_seq_off")}).drop("_seq_off")


def bucket_col() -> Column:
    return F.col(_BUCKET)
