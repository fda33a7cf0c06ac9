"""Exact order statistics without sorting or gathering the values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges into which the remaining values are counted in each pass.
RANGES = 1000
#: The least positive double.
LEAST_WIDTH = 5e-324


def value_at(values: DataFrame, rank: int) -> float | None:
    """The value with a rank, from 0, among the finite doubles in a table's only column; None beyond the last.

    Each pass counts values per range and goes on within the range that holds the
    rank, so a task holds counts only and the driver at most RANGES of them.
    """
    values = values.toDF("v").where("v IS NOT NULL")
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if rank >= n:
        return None
    while low < high:
        width = max(high / RANGES - low / RANGES, LEAST_WIDTH)
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(RANGES - 1)).alias("place")
        counts = values.where(F.col("v").between(low, high)).groupBy(place).agg(F.min("v"), F.max("v"), F.count("*"))
        for _, low, high, n in sorted(counts.collect()):
            if rank < n:
                break
            rank -= n
    return low


def exact_median(values: DataFrame) -> float | None:
    """The median of the finite doubles in a table's only column; nulls don't count, None if there is nothing else."""
    n = values.toDF("v").where("v IS NOT NULL").count()
    if not n:
        return None
    upper = value_at(values, n // 2)
    return upper if n % 2 else value_at(values, n // 2 - 1) / 2 + upper / 2
