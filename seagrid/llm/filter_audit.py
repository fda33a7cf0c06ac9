"""What each document filter removes, in every order in which the filters can run.

Which documents a filter removes depends on those that ran before it. Only the
set of filters that a document fails matters for that, so each set is mapped to
one wide integer with a field for every outcome at every step of every order.
The integers of a part of the corpus are added up once, weighted by how many
documents fail that set, and the fields of the sum are the counts of all orders.
A field has 64 bits and a document adds at most 1 to it, so none overflows into
the next.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Filters of `document_failures`, in the order of their bits in a mask.
FILTERS = "ABCDE"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")
WHITE_SPACE = re.compile(rb"[\t-\r ]")
SEGMENT = 1 << 20


class StepOutcomes:
    """Wide integers with the outcomes of all steps of all orders of some filters.

    Fields, 64 bits each: for each of the outcomes kept, removed, redundant
    (fails the filter, but was removed before) and unique (fails no other
    filter), one for every order and step.
    """

    def __init__(self, filters: int):
        self.filters = filters
        self.orders = np.array(list(permutations(range(filters))), dtype=np.int64)
        fails = np.arange(1 << filters)[:, None, None] >> self.orders & 1
        failed_before = np.cumsum(fails, axis=2) - fails > 0
        removed = (fails == 1) & ~failed_before
        redundant = (fails == 1) & failed_before
        kept = ~failed_before & (fails == 0)
        unique = (fails == 1) & (fails.sum(axis=2, keepdims=True) == 1)
        fields = np.stack([kept, removed, redundant, unique], axis=1).astype("<u8")
        self.shape, self.bytes = fields.shape[1:], fields[0].nbytes
        self.of_mask = [int.from_bytes(f.tobytes(), "little") for f in fields]

    def unpack(self, total: int) -> np.ndarray:
        """Counts by outcome, order and step from a sum of the masks' integers."""
        return np.frombuffer(total.to_bytes(self.bytes, "little"), "<u8").reshape(self.shape).astype(np.int64)


def text_failures(data: bytes, characters: int) -> int:
    """Bits of the first four filters that a text, given in UTF-8, fails.

    Under 200 words; under half of the words distinct; over 2 percent capital
    letters A to Z; any of the symbols # $ % & * |. Words are divided by ASCII
    white space. Long texts are read in segments, so only distinct words are held.
    """
    words, distinct, start = 0, set(), 0
    while start < len(data):
        border = WHITE_SPACE.search(data, start + SEGMENT)
        end = border.start() if border else len(data)
        found = data[start:end].split()
        words += len(found)
        distinct.update(found)
        start = end
    capitals = len(data) - len(data.translate(None, UPPER_CASE))
    fails = (words < 200, 100 * len(distinct) < 50 * words, 100 * capitals > 2 * characters, SYMBOLS.search(data) is not None)
    return sum(f << i for i, f in enumerate(fails))


def document_failures(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, source, text): doc_id, part and the mask of the filters it fails.

    To the filters of `text_failures` comes a fifth: the text equals that of any
    smaller doc_id. A row without an id neither fails it nor makes others fail.
    A null text counts as empty, a null source gives the part "". Texts are
    compared by a 128-bit digest, and a document finds out whether it is the
    first of its text by a join on digest and id, so copies never meet in one task.
    """

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                texts = pc.fill_null(batch.column(2)[a:b], "")
                data = texts.cast(pa.binary()).to_pylist()
                masks = map(text_failures, data, pc.utf8_length(texts).to_pylist())
                digests = (hashlib.blake2b(t, digest_size=16).digest() for t in data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                    ["doc_id", "part", "mask", "digest"],
                )

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    judged = materialize(rows.mapInArrow(run, "doc_id bigint, part string, mask int, digest binary"), "filter_masks")
    first = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.lit(16)).otherwise(F.lit(0))
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("mask") + repeats).alias("mask"))


def audit_orders(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what the filter at this step does.

    failures has doc_id, part and mask, where bit i says that the document fails
    the filter named by the i-th letter; labels has doc_id, quality and toxic,
    and any row of an id with the value 1 counts. Returns part, filter_order,
    step (from 1) and numbers of documents: kept after the step, removed at it,
    redundant (failing, but removed before), unique_fails (failing this filter
    only), good_lost and toxic_lost (removed and labelled so), and shapley, the
    filter's removals summed over all orders. An empty table gives no rows.
    """
    marked = (
        labels.where("quality = 1 OR toxic = 1")
        .groupBy("doc_id")
        .agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    )
    counts = (
        failures.join(marked, "doc_id", "left")
        .groupBy("part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count("*").alias("n"))
    )
    # A part has at most four rows for each mask.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("counts"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches):
        outcomes = StepOutcomes(len(filters))
        orders, steps = outcomes.orders.shape
        labelled = pa.array(["".join(filters[f] for f in order) for order in outcomes.orders.tolist()]).take(
            pa.array(np.repeat(np.arange(orders), steps))
        )
        for batch in batches:
            for row in batch.to_pylist():
                total = good = toxic = 0
                for c in row["counts"]:
                    added = c["n"] * outcomes.of_mask[c["mask"]]
                    total += added
                    good += added if c["good"] else 0
                    toxic += added if c["toxic"] else 0
                kept, removed, redundant, unique = outcomes.unpack(total)
                lost = outcomes.unpack(good)[1], outcomes.unpack(toxic)[1]
                shapley = np.zeros(steps, np.int64)
                np.add.at(shapley, outcomes.orders, removed)
                numbers = [kept, removed, redundant, unique, *lost, shapley[outcomes.orders]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * (orders * steps), pa.string()),
                        labelled,
                        pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), orders)),
                        *(pa.array(n.ravel()) for n in numbers),
                    ],
                    ["part", "filter_order", "step", *names],
                )

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in names))


def audit_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit all orders of the five document filters for every source of the documents table."""
    return audit_orders(document_failures(load_table(spark, root, "documents")), load_table(spark, root, "labels"))
