"""CSV sources and the CSV layout used to exchange observation files.

Reads always take the header from each file. With a declared schema the header
is checked against it (`enforceSchema=false`), so a file whose columns are
reordered fails the read instead of being matched by position. Without a
schema, types are inferred from a distributed pass over all values, and the
headers of all files must then agree with the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writers and readers so that values survive a round trip:
# microsecond UTC timestamps with an explicit offset, white space kept,
# doubled quotes inside quoted fields, nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def _reader(spark: SparkSession, schema: T.StructType | None):
    if schema is None:
        # No format is prescribed, so that every usual way to write a date and time is recognised.
        usual = {k: v for k, v in CSV_OPTIONS.items() if not k.startswith("timestamp")}
        return spark.read.format("csv").options(**usual).option("inferSchema", "true")
    reader = spark.read.format("csv").options(**CSV_OPTIONS)
    return reader.option("enforceSchema", "false").schema(schema)


def _text_schema(schema: T.StructType) -> tuple[T.StructType, dict[str, T.DataType]]:
    """CSV has no nested types: nested columns travel as JSON text and are parsed after the read."""
    nested = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))}
    flat = T.StructType(
        [T.StructField(f.name, T.StringType(), f.nullable) if f.name in nested else f for f in schema.fields]
    )
    return flat, nested


def _parse_nested(df: DataFrame, nested: dict[str, T.DataType]) -> DataFrame:
    if not nested:
        return df
    return df.withColumns({name: F.from_json(F.col(name), dtype) for name, dtype in nested.items()})


def scan_csv_directory(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every file of a folder as one table, skipping each file's header.

    Files whose names start with '_' or '.' and subfolders are not read.
    Nested schema columns are read as JSON text and parsed.
    """
    if schema is None:
        inferred = _reader(spark, None).load(path).schema
        return _reader(spark, None).options(inferSchema="false", enforceSchema="false").schema(inferred).load(path)
    flat, nested = _text_schema(schema)
    return _parse_nested(_reader(spark, flat).load(path), nested)


def scan_csv_file(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV file with a header from any Hadoop-compatible URI."""
    return scan_csv_directory(spark, path, schema)


def _text_columns(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with every column as text, named by the header."""
    plain = {k: v for k, v in CSV_OPTIONS.items() if not k.startswith("timestamp")}
    reader = spark.read.format("csv").options(**plain)
    return reader.option("enforceSchema", "false").schema(reader.load(path).schema).load(path)


def scan_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV whose header has the declared columns in any order, or lacks some.

    Declared columns get their types; others are text. All files of a folder
    must have the same header.
    """
    flat, nested = _text_schema(schema)
    declared = {f.name: f for f in flat.fields}
    names = _text_columns(spark, path).columns
    found = T.StructType([declared.get(n, T.StructField(n, T.StringType())) for n in names])
    return _parse_nested(_reader(spark, found).load(path), {n: t for n, t in nested.items() if n in names})


WHOLE_NUMBER = r"^[+-]?[0-9]{1,18}$"
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def scan_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV whose columns nobody declared, with types that hold for all of its values.

    A column is bigint if all values are whole numbers of up to 18 digits, double
    if all are numbers, timestamp if all are dates or date-times (in UTC where
    no offset is given), else text. How large the numbers are makes no
    difference; empty fields are null and a column of nothing else is text.
    """
    rows = _text_columns(spark, path)
    quoted = [F.col(f"`{c}`") for c in rows.columns]

    def moment(c):
        zone = F.when(c.rlike(r"[T ].*(Z|[+-][0-9]{2}:?[0-9]{2})$"), "").when(c.rlike("[T ]"), "Z").otherwise("T00:00:00Z")
        return F.concat(c, zone).try_cast("timestamp")

    tests = {
        "bigint": (lambda c: c.rlike(WHOLE_NUMBER), lambda c: c.try_cast("bigint")),
        "double": (lambda c: c.rlike(NUMBER), lambda c: c.try_cast("double")),
        "timestamp": (lambda c: c.rlike(DATE_TIME) & moment(c).isNotNull(), moment),
    }
    wrong = [F.count_if(c.isNotNull() & ~test(c)).alias(f"{i} {kind}") for i, c in enumerate(quoted) for kind, (test, _) in tests.items()]
    found = rows.agg(*[F.count(c).alias(f"{i} values") for i, c in enumerate(quoted)], *wrong).first()
    columns = []
    for i, (name, c) in enumerate(zip(rows.columns, quoted, strict=True)):
        kind = next((k for k in tests if found[f"{i} values"] and not found[f"{i} {k}"]), None)
        columns.append((tests[kind][1](c) if kind else c).alias(name))
    return rows.select(*columns)


def infer_csv_schema(spark: SparkSession, path: str) -> T.StructType:
    """Column types of a CSV file or folder, derived from a pass over all its values."""
    return _reader(spark, None).load(path).schema


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame as CSV files with a header in the exchange layout.

    Nested columns are written as JSON text, so `scan_csv_directory` with the
    same schema reads them back.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    out = df.withColumns({n: F.to_json(F.col(n)) for n in nested}) if nested else df
    out.write.format("csv").options(**CSV_OPTIONS).mode(mode).save(path)


def schema_ddl(schema: T.StructType) -> DataFrame:
    """A schema as rows of (column_name, data_type), in column order."""
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields],
        "column_name string, data_type string",
    )
