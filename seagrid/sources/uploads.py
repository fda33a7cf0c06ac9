"""Delivered CSV files held as lines: (file_path, line_no, line).

A folder read picks up the direct children of a dataset folder whose names do
not start with '_' or '.'. Lines are cleaned of a byte-order mark and a
trailing carriage return; line 1 is the file's header and columns are matched
by header name, so files with reordered or extra columns parse correctly.
Everything is column expressions plus one join of data lines to their file's
header (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.functions.text import csv_fields, strip_line

# Dataset folders of delivered files.
UPLOAD_FOLDERS = {"met": "incoming/met/", "mp": "incoming/mp/", "osu": "incoming/osu/"}

# Columns each delivered file is expected to carry, in order.
EXPECTED_HEADERS = {
    "met": [
        "obs_id", "platform_code", "obs_time", "LAT", "LONG", "air_temp_c", "pressure_hpa",
        "wind_speed_kn", "wind_dir_deg", "humidity_pct", "qc_flag",
    ],
    "mp": ["sample_id", "sample_code", "platform_code", "sampled_at", "Latitude", "Longitude", "particles_per_m3", "lab_batch"],
    "osu": ["reading_id", "platform_code", "reading_time", "Latitude", "Longitude", "sea_temp_c", "salinity_psu"],
}

# First id column of each dataset's files.
ID_COLUMNS = {"met": "obs_id", "mp": "sample_id", "osu": "reading_id"}

# Declared types of the delivered columns.
UPLOAD_TYPES = {
    "met": {
        "obs_id": T.LongType(), "platform_code": T.StringType(), "obs_time": T.TimestampType(),
        "LAT": T.DoubleType(), "LONG": T.DoubleType(), "air_temp_c": T.DoubleType(),
        "pressure_hpa": T.DoubleType(), "wind_speed_kn": T.DoubleType(), "wind_dir_deg": T.DoubleType(),
        "humidity_pct": T.DoubleType(), "qc_flag": T.StringType(),
    },
    "mp": {
        "sample_id": T.LongType(), "sample_code": T.StringType(), "platform_code": T.StringType(),
        "sampled_at": T.TimestampType(), "Latitude": T.DoubleType(), "Longitude": T.DoubleType(),
        "particles_per_m3": T.DoubleType(), "lab_batch": T.StringType(),
    },
    "osu": {
        "reading_id": T.LongType(), "platform_code": T.StringType(), "reading_time": T.TimestampType(),
        "Latitude": T.DoubleType(), "Longitude": T.DoubleType(), "sea_temp_c": T.DoubleType(),
        "salinity_psu": T.DoubleType(),
    },
}

# Delivered timestamps are UTC wall-clock times in this pattern.
UPLOAD_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_READABLE = r"^incoming/(met|mp|osu)/[^/_.][^/]*$"


def dataset_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^incoming/([^/]+)/", 1)


def readable(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    """Lines of the files a folder read picks up, with a `dataset` column."""
    out = lines.where(F.col("file_path").rlike(_READABLE)).withColumn("dataset", dataset_of(F.col("file_path")))
    return out.where(F.col("dataset") == dataset) if dataset else out


def cleaned(lines: DataFrame) -> DataFrame:
    """Adds `clean`: the line without byte-order mark and trailing carriage return."""
    return lines.withColumn("clean", strip_line("line"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields split outside quotes (quotes removed, trimmed)."""
    return (
        cleaned(lines)
        .where(F.col("line_no") == 1)
        .select("file_path", csv_fields("clean").alias("header"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines (after cleaning) with their fields and their file's header.

    The header table has one row per file; Spark picks the join by its measured
    size and splits a file that holds many lines.
    """
    body = cleaned(lines).where((F.col("line_no") > 1) & (F.col("clean") != ""))
    body = body.withColumn("fields", csv_fields("clean"))
    return body.join(headers(lines), "file_path", "inner")


def field_by_name(name: str) -> Column:
    """The data field under header column `name`, or null if the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def typed_value(token: Column, dtype: T.DataType, text_nulls: tuple[str, ...] = ("",)) -> Column:
    """A delivered token as its declared type; unparseable numbers and times become null.

    Number tokens 'n/a' and '' are null, 'NaN' is NaN and '1e1' is 10.0. Text
    tokens listed in `text_nulls` are null.
    """
    if isinstance(dtype, T.StringType):
        return F.when(~token.isin(*text_nulls), token)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(F.concat(token, F.lit(" +0000")), F.lit(UPLOAD_TIME_PATTERN + " Z"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast(dtype))
    return token.try_cast(dtype)


def parse_uploads(lines: DataFrame, dataset: str, text_nulls: tuple[str, ...] = ("",)) -> DataFrame:
    """Accepted data lines of a dataset's readable files as typed rows, matched by header name.

    Lines whose field count differs from the header's are rejected; header-only
    files add nothing. Positions are not validated.
    """
    body = data_lines(readable(lines, dataset))
    accepted = body.where(F.size("fields") == F.size("header"))
    cols = [
        typed_value(field_by_name(name), dtype, text_nulls).alias(name)
        for name, dtype in UPLOAD_TYPES[dataset].items()
    ]
    return accepted.select("file_path", "line_no", *cols)


def line_verdicts(lines: DataFrame) -> DataFrame:
    """Every data line of the readable files with `reason`: 'field_count', 'bad_id', or null when it reads as a row.

    The id check uses each dataset's first id column found by header name.
    """
    body = data_lines(readable(lines))
    id_pos = F.coalesce(
        *[
            F.when(F.col("dataset") == ds, F.array_position(F.col("header"), F.lit(col)))
            for ds, col in ID_COLUMNS.items()
        ]
    )
    id_token = F.when(id_pos > 0, F.element_at(F.col("fields"), id_pos.cast("int")))
    good_id = id_token.rlike(r"^[+-]?[0-9]+$") & id_token.try_cast("long").isNotNull()
    reason = F.when(F.size("fields") != F.size("header"), F.lit("field_count")).when(
        ~F.coalesce(good_id, F.lit(False)), F.lit("bad_id")
    )
    return body.withColumn("reason", reason)


def rejected_uploads(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read as a row, with the reason and the raw line as stored."""
    return line_verdicts(lines).where(F.col("reason").isNotNull()).select(
        "dataset", "file_path", "line_no", "reason", "line"
    )
