"""Bringing all published tables up to date with delivered CSV files, in one run.

Each delivered file corrects rows that are known and adds new ones. The tables
are built from the original observations and all files every time, so the order
of deliveries doesn't matter and a second run finds nothing to change. All new
contents are written before the first published table changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.positions import valid_position
from seagrid.operators.sequences import latest_per_key
from seagrid.plans import catalog
from seagrid.plans.datasets import ALL_DATASETS, MET
from seagrid.plans.ingest import PROP_FINGERPRINT, PROP_KEPT, PROP_TOTAL, content_fingerprint, enrich
from seagrid.plans.workspace import materialize, new_namespace
from seagrid.sources import tables
from seagrid.sources.uploads import ID_COLUMNS, UPLOAD_TYPES, field_by_name, line_verdicts, typed_value

#: Published beside the datasets: delivered lines that were not used, with the reason.
REJECTED_TABLE = "rejected_lines"


def delivered_rows(accepted: DataFrame, dataset: str) -> DataFrame:
    """Per id of a dataset the values of the accepted line with the greatest (file_path, line_no).

    accepted are lines of `line_verdicts` without a reason. Values that are
    empty, 'n/a' or unreadable are null.
    """
    key = ID_COLUMNS[dataset]
    types = UPLOAD_TYPES[dataset]
    values = {c: typed_value(field_by_name(c), t, ("", "n/a")) for c, t in types.items()}
    packed = F.struct(*[v.alias(c) for c, v in values.items() if c != key])
    lines = accepted.where(F.col("dataset") == dataset).select(
        values[key].alias(key), packed.alias("values"), F.struct("file_path", "line_no").alias("line")
    )
    return lines.groupBy(key).agg(F.max_by("values", "line").alias("delivered"))


def correct_rows(known: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Known rows (unique by key) with the delivered values that aren't null, and rows for new ids.

    Adds `__change`: 'updated', 'new' or null.
    """
    carried = delivered.schema["delivered"].dataType.names
    joined = known.withColumn("__known", F.lit(True)).join(delivered, key, "full_outer")
    columns = [
        F.coalesce(f"delivered.{f.name}", f.name).cast(f.dataType).alias(f.name) if f.name in carried else F.col(f.name)
        for f in known.schema.fields
    ]
    change = F.when(F.col("__known").isNull(), "new").when(F.col("delivered").isNotNull(), "updated")
    return joined.select(*columns, change.alias("__change"))


def apply_deliveries(
    spark: SparkSession, observations: dict[str, DataFrame], lines: DataFrame, namespace: str
) -> DataFrame:
    """Publish every dataset with its deliveries applied and return what changed.

    observations has the original rows of 'met', 'mp' and 'osu'; of weather
    messages the last receipt counts. lines are those of the delivered files
    (file_path, line_no, line). Rows with a valid position are published with
    grid columns, rejected lines with their reason in `REJECTED_TABLE`.

    Returns dataset, accepted_lines, rejected_lines, updated_ids, new_ids,
    kept_rows and removed_rows. A table whose content would stay the same is
    left alone. If any step fails, all tables show what they showed before.
    """
    catalog.ensure_namespace(spark, namespace)
    judged = materialize(line_verdicts(lines), "delivered_lines")
    counts = {
        r["dataset"]: r
        for r in judged.groupBy("dataset")
        .agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected"))
        .collect()
    }
    report, contents = [], {}
    for spec in ALL_DATASETS:
        key = ID_COLUMNS[spec.name]
        known = observations[spec.name]
        if spec is MET:
            known = latest_per_key(known, key, "received_at").select(*known.columns)
        merged = materialize(
            correct_rows(known, delivered_rows(judged.where("reason IS NULL"), spec.name), key), f"merged_{spec.name}"
        )
        rows = merged.drop("__change")
        found = merged.agg(
            F.count_if(F.col("__change") == "updated").alias("updated"),
            F.count_if(F.col("__change") == "new").alias("new"),
            F.count("*").alias("total"),
            F.count_if(valid_position(spec.lat, spec.lon)).alias("kept"),
            content_fingerprint(rows).alias("fingerprint"),
        ).first()
        lines_of = counts.get(spec.name, {"accepted": 0, "rejected": 0})
        removed = found["total"] - found["kept"]
        report.append(
            (spec.name, lines_of["accepted"], lines_of["rejected"], found["updated"], found["new"], found["kept"], removed)
        )
        record = {PROP_TOTAL: found["total"], PROP_KEPT: found["kept"], PROP_FINGERPRINT: found["fingerprint"]}
        contents[spec.table] = (enrich(rows, spec), {k: str(v) for k, v in record.items()})
    rejected = judged.where("reason IS NOT NULL").select("dataset", "file_path", "line_no", "reason", "line")
    mark = rejected.agg(content_fingerprint(rejected)).first()[0]
    contents[REJECTED_TABLE] = (rejected, {PROP_FINGERPRINT: str(mark)})

    changed = {}
    for table, (df, record) in contents.items():
        published = catalog.table_exists(spark, namespace, table)
        if not published or catalog.table_properties(spark, namespace, table).get(PROP_FINGERPRINT) != record[PROP_FINGERPRINT]:
            changed[table] = (df, record)
    catalog.write_tables_together(spark, namespace, changed)
    return spark.createDataFrame(
        report,
        "dataset string, accepted_lines bigint, rejected_lines bigint, updated_ids bigint, new_ids bigint, "
        "kept_rows bigint, removed_rows bigint",
    )


def apply_all_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all delivered files to the three datasets and report what changed."""
    observations = {spec.name: tables.load_table(spark, root, spec.source) for spec in ALL_DATASETS}
    return apply_deliveries(spark, observations, tables.upload_lines(spark, root), new_namespace("deliveries"))
