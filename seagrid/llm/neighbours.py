"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes: the signs of their principal components after a
rotation that brings them close to the corners of a cube (iterative
quantisation). Codes are split into substrings with a table of buckets each. Two
codes that differ in at most r bits differ in at most r / substrings bits in
some substring, so probing the buckets that near finds every code within radius
r; those are then ranked by their original vectors.

The radius is the smallest one that finds the wanted share of true neighbours
among a sample. Where it holds too few codes for a query, as it does far from the
dense groups, the search of that query goes on to the codes next in distance. The index and the queries are held in blocks of rows, and each
block of queries meets each block of the index in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Vectors that the rotation and the radius are fitted on, at most; the first by a hash of their id.
SAMPLE = 10_000
SAMPLE_QUERIES = 250
#: Share of a sample's true neighbours within the radius.
WANTED_RECALL = 0.96
#: Codes of an index block that a query meets at least, as a multiple of the wanted neighbours.
LEAST_CODES = 10
SUBSTRINGS = 8
INDEX_BLOCK, QUERY_BLOCK = 8192, 512

NUMBERS = np.arange(256, dtype=np.uint8)


@dataclass
class Coder:
    """Codes of SUBSTRINGS bytes for vectors of one length; `radius` is in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    @classmethod
    def fit(cls, rows: np.ndarray, neighbours: int) -> Coder:
        rng = np.random.default_rng(3)
        centre = rows.mean(axis=0)
        _, _, axes = np.linalg.svd(rows - centre, full_matrices=False)
        axes = axes[: 8 * SUBSTRINGS].T
        reduced = (rows - centre) @ axes
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        coder = cls(centre, axes @ turn)
        codes = coder.codes(rows)
        apart = []
        for i in rng.permutation(len(rows))[:SAMPLE_QUERIES]:
            score = rows @ rows[i]
            score[i] = -np.inf
            near = np.argsort(-score)[: min(neighbours, len(rows) - 1)]
            apart += np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1).tolist()
        coder.radius = int(np.quantile(apart, WANTED_RECALL, method="higher")) if apart else 8 * SUBSTRINGS
        return coder

    def codes(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(rows), 8 * SUBSTRINGS), dtype=bool)
        bits[:, : self.rotation.shape[1]] = (rows - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1)


class CodeIndex:
    """Bucket tables of some codes, one per substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.bounds = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from `code` in at most `radius` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for part, order, bounds in zip(code, self.order, self.bounds, strict=True):
            for value in np.flatnonzero(np.bitwise_count(NUMBERS ^ part) <= radius // SUBSTRINGS):
                found[order[bounds[value] : bounds[value + 1]]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(axis=1) <= radius]

    def around(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Places of all codes within the radius, or within the smallest larger one that holds `least` codes or all."""
        places = self.within(code, radius)
        if len(places) >= min(least, len(self.codes)):
            return places
        apart = np.bitwise_count(self.codes ^ code).sum(axis=1)
        return np.flatnonzero(apart <= np.sort(apart)[:least][-1])


def blocks(rows: DataFrame, size: int, purpose: str) -> DataFrame:
    """Rows (vec_id, vector) in numbered blocks of at most `size`: number, ids, vectors (64-bit floats)."""

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch[i : i + size]
                vectors = np.array(part.column(1).to_pylist(), dtype="<f8")
                yield pa.RecordBatch.from_pydict({"ids": [part.column(0).to_numpy().astype("<i8").tobytes()], "vectors": [vectors.tobytes()]})

    packed = materialize(rows.mapInArrow(run, "ids binary, vectors binary").withColumn("at", F.monotonically_increasing_id()), purpose)
    # One row for each block.
    numbers = packed.select("at").withColumn("number", F.row_number().over(Window.orderBy("at")) - 1)
    return materialize(packed.join(numbers, "at").drop("at"), purpose)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null ids and vectors that are null, empty, zero or hold null or infinite parts."""
    sound = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(sound)
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(vectors: DataFrame, queries: str = "vec_id % 20 = 0", neighbours: int = 20) -> DataFrame:
    """For each query its nearest other vectors by inner product: query_id, rank (from 1), vec_id, score.

    vectors has vec_id and embedding; `queries` is the condition that picks the
    queries among them, and all vectors are searched. Vectors that are null,
    zero or hold null or non-finite parts take no part, nor do those of another
    length than most of the sample. Of rows with equal ids one counts. Every query
    gets `neighbours` rows, or all other vectors if there are fewer. Ties go to the
    smaller vec_id. Scores are exact; on average at least nine in ten of the
    true neighbours are found.
    """
    rows = materialize(usable(vectors), "neighbour_vectors")
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).collect()]
    schema = "query_id bigint, vec_id bigint, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lengths = [len(v) for v in sample]
    length = max(set(lengths), key=lengths.count)
    coder = Coder.fit(np.array([v for v in sample if len(v) == length]), neighbours)
    rows = rows.where(F.size("vector") == length)
    index = blocks(rows, INDEX_BLOCK, "neighbour_index")
    asked = blocks(rows.where(queries), QUERY_BLOCK, "neighbour_queries")
    spread = asked.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.lit(index.count() - 1))).alias("number")
    )

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                held, wanted = (np.frombuffer(row[c], "<f8").reshape(-1, length) for c in ("vectors", "query_vectors"))
                table, found = CodeIndex(coder.codes(held)), []
                for query, vector, code in zip(query_ids.tolist(), wanted, coder.codes(wanted), strict=True):
                    near = table.around(code, coder.radius, LEAST_CODES * neighbours + 1)
                    near = near[ids[near] != query]
                    # Summed row by row, so that equal vectors get equal scores in any block.
                    score = (held[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:neighbours]
                    found.append((np.full(len(best), query), ids[near[best]], score[best]))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    met = index.join(spread, "number").select("ids", "vectors", "query_ids", "query_vectors").mapInArrow(run, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(load_table(spark, root, "embeddings"))
