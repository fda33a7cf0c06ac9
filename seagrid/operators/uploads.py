"""Jobs over delivered CSV lines: file listing, parsing, quarantine and header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.text import strip_line
from seagrid.sources import tables
from seagrid.sources.uploads import EXPECTED_HEADERS, line_verdicts, parse_uploads, readable, rejected_uploads


def list_readable_upload_files(lines: DataFrame) -> DataFrame:
    """Files a folder read picks up, per dataset, with their line counts (header and blanks included)."""
    return readable(lines).groupBy("dataset", "file_path").agg(F.count(F.lit(1)).alias("line_count"))


def list_readable_upload_files_job(spark: SparkSession, root: str) -> DataFrame:
    return list_readable_upload_files(tables.upload_lines(spark, root))


LIST_READABLE_UPLOAD_FILES_SQL = r"""
SELECT regexp_extract(file_path, '^incoming/([^/]+)/', 1) AS dataset, file_path, count(*) AS line_count
FROM upload_lines WHERE regexp_matches(file_path, '^incoming/(met|mp|osu)/[^/_.][^/]*$')
GROUP BY 1, 2
"""


def parse_met_upload_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered weather files parsed by header name; malformed lines rejected."""
    return parse_uploads(tables.upload_lines(spark, root), "met")


def quarantine_bad_upload_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines of all three folders that cannot be read as a row, with the reason."""
    return rejected_uploads(tables.upload_lines(spark, root))


def header_drift(lines: DataFrame) -> DataFrame:
    """Each readable file's header compared with its folder's expected columns.

    status is 'same', 'reordered' (same names, other order) or 'changed';
    extra_columns and missing_columns keep header and expected order.
    """
    expected = F.coalesce(
        *[F.when(F.col("dataset") == ds, F.array(*[F.lit(c) for c in cols])) for ds, cols in EXPECTED_HEADERS.items()]
    )
    hdr = readable(lines).where(F.col("line_no") == 1).select(
        "file_path", "dataset", F.transform(F.split(strip_line("line"), ",", -1), lambda t: F.trim(t)).alias("h")
    ).withColumn("e", expected)
    status = (
        F.when(F.col("h") == F.col("e"), F.lit("same"))
        .when(F.array_sort("h") == F.array_sort("e"), F.lit("reordered"))
        .otherwise(F.lit("changed"))
    )
    return hdr.select(
        "file_path",
        "dataset",
        status.alias("status"),
        F.array_except("h", "e").alias("extra_columns"),
        F.array_except("e", "h").alias("missing_columns"),
    )


def header_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    return header_drift(tables.upload_lines(spark, root))


def delivered_file_audit(lines: DataFrame) -> DataFrame:
    """Per readable delivered file: dataset, header status, data lines, accepted and rejected counts.

    A data line is a non-empty line after the header; it is rejected for
    'field_count' or 'bad_id' exactly as the quarantine does, and accepted
    otherwise. The verdicts come from one pass over the lines.
    """
    per_file = line_verdicts(lines).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.count_if(F.col("reason") == "field_count").alias("rejected_field_count"),
        F.count_if(F.col("reason") == "bad_id").alias("rejected_bad_id"),
    )
    drift = header_drift(lines).select("file_path", "dataset", F.col("status").alias("header_status"))
    out = drift.join(per_file, "file_path", "left")
    counts = ("data_lines", "accepted_lines", "rejected_field_count", "rejected_bad_id")
    return out.select(
        "dataset", "file_path", "header_status", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def delivered_file_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return delivered_file_audit(tables.upload_lines(spark, root))
