"""Microplastic particle and polymer summaries.

Particle rows that share a particle_id are copies, so they are reduced to one
per particle_id before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.duck import snap_sql, valid_sql
from seagrid.functions.positions import snap
from seagrid.functions.text import normalise_polymer
from seagrid.operators.positions import filter_valid_positions
from seagrid.sources import tables

# Particle length classes in micrometres: label and lower bound (inclusive);
# each class ends where the next begins.
SIZE_CLASSES = [
    ("<50", None),
    ("50-100", 50.0),
    ("100-300", 100.0),
    ("300-1000", 300.0),
    ("1000-5000", 1000.0),
    (">=5000", 5000.0),
]


def distinct_particles(particles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per particle (rows sharing a particle_id are copies), with only `columns` read.

    A hash distinct over the needed columns: map tasks drop their own copies
    before the shuffle.
    """
    cols = list(dict.fromkeys(["particle_id"] + (columns or particles.columns)))
    return particles.select(*cols).distinct()


def normalized_polymer_counts(samples: DataFrame) -> DataFrame:
    """Samples reporting each polymer, after cleaning spellings in the polymer lists.

    Elements are trimmed, upper-cased and stripped of dots; empty ones are
    dropped and each sample counts a polymer once.
    """
    cleaned = F.array_distinct(
        F.filter(F.transform("polymers", lambda p: normalise_polymer(p)), lambda p: p.isNotNull() & (p != ""))
    )
    rows = samples.select("sample_id", F.explode(cleaned).alias("polymer"))
    return rows.groupBy("polymer").agg(F.count(F.lit(1)).alias("n_samples"))


def normalized_polymer_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return normalized_polymer_counts(tables.mp_samples(spark, root))


NORMALIZED_POLYMER_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT sample_id, replace(upper(trim(p)), '.', '') AS polymer
  FROM (SELECT sample_id, unnest(polymers) AS p FROM mp_samples)
)
SELECT polymer, count(*) AS n_samples FROM e WHERE polymer IS NOT NULL AND polymer <> '' GROUP BY 1
"""


def polymer_label(c) -> F.Column:
    """Normalised polymer name; null or empty becomes 'UNKNOWN'."""
    n = normalise_polymer(c)
    return F.when(n.isNull() | (n == ""), F.lit("UNKNOWN")).otherwise(n)


def polymer_mix_per_cell(particles: DataFrame, samples: DataFrame) -> DataFrame:
    """Share of each polymer among identified particles per 1° cell of valid samples."""
    cells = filter_valid_positions(samples, "Latitude", "Longitude").select(
        "sample_id", snap("Latitude", 0).alias("cell_lat"), snap("Longitude", 0).alias("cell_lon")
    )
    parts = distinct_particles(particles, ["sample_id", "polymer"]).select("sample_id", polymer_label("polymer").alias("polymer"))
    counts = parts.join(cells, "sample_id").groupBy("cell_lat", "cell_lon", "polymer").agg(
        F.count(F.lit(1)).alias("n_particles")
    )
    total = F.sum("n_particles").over(Window.partitionBy("cell_lat", "cell_lon"))
    return counts.withColumn("share", F.col("n_particles") / total)


def polymer_mix_per_cell_job(spark: SparkSession, root: str) -> DataFrame:
    return polymer_mix_per_cell(tables.mp_particles(spark, root), tables.mp_samples(spark, root))


POLYMER_MIX_PER_CELL_SQL = f"""
WITH p AS (SELECT DISTINCT ON (particle_id) * FROM mp_particles),
s AS (SELECT sample_id, {snap_sql('Latitude', 0)} AS cell_lat, {snap_sql('Longitude', 0)} AS cell_lon
      FROM mp_samples WHERE {valid_sql('Latitude', 'Longitude')}),
c AS (
  SELECT cell_lat, cell_lon,
         CASE WHEN polymer IS NULL OR replace(upper(trim(polymer)), '.', '') = '' THEN 'UNKNOWN'
              ELSE replace(upper(trim(polymer)), '.', '') END AS polymer,
         count(*) AS n_particles
  FROM p JOIN s USING (sample_id) GROUP BY 1, 2, 3
)
SELECT *, n_particles / sum(n_particles) OVER (PARTITION BY cell_lat, cell_lon) AS share FROM c
"""


def orphan_particle_records(particles: DataFrame, samples: DataFrame) -> DataFrame:
    """Distinct particle rows whose sample_id matches no sample (an anti-join)."""
    return distinct_particles(particles).join(samples.select("sample_id"), "sample_id", "left_anti").select(
        *particles.columns
    )


def orphan_particle_records_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_particle_records(tables.mp_particles(spark, root), tables.mp_samples(spark, root))


ORPHAN_PARTICLE_RECORDS_SQL = """
SELECT DISTINCT * FROM mp_particles p
WHERE NOT EXISTS (SELECT 1 FROM mp_samples s WHERE s.sample_id = p.sample_id)
"""


def size_class(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(SIZE_CLASSES[0][0])
    for label, lower in SIZE_CLASSES[1:]:
        expr = F.when(c >= lower, F.lit(label)).otherwise(expr)
    return expr


def particle_size_histogram(particles: DataFrame) -> DataFrame:
    """Particles per shape and fixed length class."""
    length = F.col("length_um")
    rows = distinct_particles(particles, ["shape", "length_um"]).where(length.isNotNull() & ~F.isnan(length))
    return rows.groupBy(F.lower(F.trim("shape")).alias("shape"), size_class("length_um").alias("size_class")).agg(
        F.count(F.lit(1)).alias("n_particles")
    )


def particle_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return particle_size_histogram(tables.mp_particles(spark, root))


PARTICLE_SIZE_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT ON (particle_id) * FROM mp_particles)
SELECT lower(trim(shape)) AS shape,
       CASE WHEN length_um >= 5000 THEN '>=5000' WHEN length_um >= 1000 THEN '1000-5000'
            WHEN length_um >= 300 THEN '300-1000' WHEN length_um >= 100 THEN '100-300'
            WHEN length_um >= 50 THEN '50-100' ELSE '<50' END AS size_class,
       count(*) AS n_particles
FROM p WHERE length_um IS NOT NULL AND NOT isnan(length_um) GROUP BY 1, 2
"""
