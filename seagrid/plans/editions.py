"""One published table for several editions of a dataset, each loaded on its own.

Editions number their rows alike and may measure different things. Each has a
table of its own, and the public name shows all of them with their columns
matched by name. Loading an edition again replaces its table only, and the
result doesn't depend on the order in which editions arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seagrid.plans import catalog
from seagrid.plans.datasets import DatasetSpec
from seagrid.plans.ingest import audit_frame, ingest_frame

MARK = "_edition_"


def editions(spark: SparkSession, namespace: str, table: str) -> list[str]:
    """Names of the editions that have been loaded."""
    start = f"{table}{MARK}".lower()
    return [t[len(start) :] for t in catalog.list_tables(spark, namespace) if t.lower().startswith(start)]


def load_edition(spark: SparkSession, spec: DatasetSpec, rows: DataFrame, edition: str, namespace: str) -> DataFrame:
    """Load or replace one edition of a dataset, then show it under the dataset's public name.

    Rows with an invalid position are left out. The public table has the column
    `edition`, the declared columns, any others in order of their names, and the
    grid columns; columns that an edition lacks are null. Returns the edition's
    audit row. Edition names consist of lower-case letters, digits and '_'.
    """
    if edition != edition.lower():
        raise ValueError(f"edition names are lower-case, got {edition!r}")
    own = DatasetSpec(edition, spec.source, spec.lat, spec.lon, f"{spec.table}{MARK}{edition}", spec.schema)
    audit = ingest_frame(spark, own, rows, namespace)
    show_editions(spark, spec, namespace)
    return audit_frame(spark, [audit])


def show_editions(spark: SparkSession, spec: DatasetSpec, namespace: str) -> None:
    """Point the public name to all editions, in one catalog call."""
    names = editions(spark, namespace, spec.table)
    held = {e: catalog.read_table(spark, namespace, f"{spec.table}{MARK}{e}").schema for e in names}
    types = {f.name: f.dataType.simpleString() for schema in held.values() for f in schema}
    grid = ["r_lat", "r_lon", "1r_lat", "1r_lon"]
    declared = [f.name for f in spec.schema or [] if f.name in types]
    columns = [*declared, *sorted(set(types) - {*declared, *grid}), *grid]
    parts = []
    for edition, schema in held.items():
        shown = [f"`{c}`" if c in schema.names else f"CAST(NULL AS {types[c]}) AS `{c}`" for c in columns]
        source = catalog.qualified(namespace, f"{spec.table}{MARK}{edition}")
        parts.append(f"SELECT '{edition}' AS edition, {', '.join(shown)} FROM {source}")
    spark.sql(f"CREATE OR REPLACE VIEW {catalog.qualified(namespace, spec.table)} AS {' UNION ALL '.join(parts)}")
