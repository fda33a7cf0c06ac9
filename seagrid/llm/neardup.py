"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document is its set of distinct five-word shingles. One hash of each shingle
deals it to a bin and orders it there; the smallest per bin is the signature,
and an empty bin borrows from the first filled bin of its own fixed random
order (optimal densification). Bands of the signature name buckets in which
similar sets meet.

Documents with equal sets are one node. In each bucket the best-connected nodes
are hubs, and only the star of pairs between hubs and members is tried, on the
full sets. Most buckets are then one group or have only had hubs. In the few
others a star can miss links, so their nodes also meet by prefix: two sets this
similar share one of their rarest shingles, which finds every link exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seagrid.llm.bpe import text_slices
from seagrid.llm.components import connected
from seagrid.llm.words import BLOCK_BYTES, TextBlock, mixed, windows
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
BINS = BANDS * BAND_ROWS
#: Equal bins, of BINS, that a pair must have before its full sets are compared. At a similarity of 0.85
#: a pair has 106 on average with a deviation of 4, so fewer than 80 happen once in ten billion pairs.
LEAST_EQUAL_BINS = 80
#: Least similarity whose pairs are found: one in 20,000 has no equal band at 80 percent.
LEAST_PERCENT = 80
#: Hubs per bucket in the first and the second round of stars.
HUBS = (1, 6)
#: Bits of the map that tells most unwanted rows before they are shuffled; 8 MB.
FILTER_BITS = 1 << 26

_random = np.random.default_rng(20_012)
BIN_ORDERS = np.array([_random.permutation(BINS) for _ in range(BINS)])
BIN_SALTS = _random.integers(1, 2**63, BINS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each UTF-8 text.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    than five words is one shingle; one without words has none.
    """
    block = TextBlock(texts, lower=True)
    whole = windows(block.words, SHINGLE_WORDS)
    out = []
    for a, b in zip(block.first_word[:-1].tolist(), block.first_word[1:].tolist(), strict=True):
        few = windows(block.words[a:b], SHINGLE_WORDS)[:1] if b - a < SHINGLE_WORDS else None
        out.append(np.unique(whole[a : b - SHINGLE_WORDS + 1]) if few is None else few)
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set; empty bins borrow."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    out, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    at = bins[first].astype(np.int64)
    out[at], filled[at] = shingles[first], True
    if len(first) < BINS:
        lender = BIN_ORDERS[np.arange(BINS), filled[BIN_ORDERS].argmax(axis=1)]
        out = np.where(filled, out, out[lender])
    return out


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles, the key of its set, bucket names and one byte of each bin."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(2), BLOCK_BYTES):
                sets = shingle_sets(batch.column(2)[a:b].to_pylist())
                held = [i for i, s in enumerate(sets) if len(s)]
                signs = np.array([signature(sets[i]) for i in held], dtype=np.uint64).reshape(-1, BINS)
                buckets = mixed((signs * BIN_SALTS).reshape(-1, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                sketches = mixed(signs).astype(np.uint8)
                named: list = [None] * len(sets)
                bins: list = [None] * len(sets)
                for i, row, sketch in zip(held, buckets, sketches, strict=True):
                    named[i], bins[i] = row, sketch.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        batch.column(1)[a:b],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array(named, pa.list_(pa.int64())),
                        pa.array(bins, pa.binary()),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "node", "buckets", "sketch"],
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(
        run, "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, buckets array<bigint>, sketch binary"
    )


@F.pandas_udf(T.BooleanType())
def alike(a, b):
    """Whether two sketches have enough equal bins to compare the full sets."""
    if not len(a):
        return a.astype(bool)
    left, right = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(-1, BINS) for x in (a, b))
    return a.__class__((left == right).sum(axis=1) >= LEAST_EQUAL_BINS)


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose 64-bit hash in `column` may be among the wanted ones (hash), found without a shuffle of the rows.

    The wanted hashes set bits in a map of FILTER_BITS bits, so what is broadcast
    has a fixed size. No wanted row is missed; others can pass.
    """

    def slot(c: str) -> Column:
        return F.pmod(F.col(c), F.lit(FILTER_BITS))

    maps = wanted.groupBy(F.bitmap_bucket_number(slot("hash")).alias("__map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("hash"))).alias("__bits")
    )
    place = F.bitmap_bit_position(slot(column)).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.join(F.broadcast(maps), F.bitmap_bucket_number(slot(column)) == F.col("__map"))
    return held.where(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0).drop("__map", "__bits")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) for some nodes, computed again from the text of one document each."""
    wanted = materialize(
        nodes.select("node", F.col("source.doc_id").alias("id"), F.col("source.text_hash").alias("hash")), "neardup_wanted"
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    found = possibly_in(rows, "text_hash", wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                sets = shingle_sets(batch.column(1)[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"]
                )

    return materialize(found.select("node", "text").mapInArrow(run, "node binary, shingles binary"), "neardup_sets")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) pairs of nodes whose full sets are similar enough."""

    @F.pandas_udf(T.BooleanType())
    def linked(a, b):
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return a.__class__(out, dtype=bool)

    pairs = materialize(pairs.distinct(), "neardup_pairs")
    left, right = (
        sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")).join(pairs.select(c).distinct(), c, "left_semi")
        for c in "ab"
    )
    near = pairs.join(left, "a").join(right, "b").where(linked("set_a", "set_b"))
    return materialize(near.select("a", "b").distinct(), "neardup_links")


def star_pairs(members: DataFrame, hubs: int) -> DataFrame:
    """Pairs of each bucket's hubs with its members of other groups."""
    first = Window.partitionBy("bucket").orderBy(F.desc("reach"), "node")
    stars = members.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= hubs)
    stars = stars.select("bucket", F.col("node").alias("hub"), F.col("label").alias("group"), F.col("sketch").alias("hub_sketch"))
    met = members.join(stars, "bucket").where((F.col("label") != F.col("group")) & alike("sketch", "hub_sketch"))
    return met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))


def prefix_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (node, label, sketch) of different groups that share one of their rarest shingles.

    A set of n shingles can only be similar enough to another if they share one
    of its n - ceil(n * percent / 100) + 1 first shingles, in an order common to
    all sets, and if after the first shared one enough shingles are left in both
    to be common. Rare shingles come first, so texts with many changes of their
    own meet nobody.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def listed(column):
        return column.map(lambda b: np.frombuffer(b, np.int64))

    spread = nodes.select("node", "label").join(sets, "node").select(
        "node", "label", (F.length("shingles") / 8).cast("bigint").alias("n"), F.explode(listed("shingles")).alias("shingle")
    )
    spread = materialize(spread.distinct(), "neardup_shingles")
    common = spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("node").orderBy("holders", "shingle")
    first = spread.join(common, "shingle").withColumn("rank", F.row_number().over(order))
    first = first.where((F.col("holders") > 1) & (F.col("rank") <= F.floor(F.col("n") * (100 - percent) / 100) + 1))
    first = materialize(first.select("node", "label", "shingle", "n", "rank"), "neardup_prefixes")
    # Of two members of different groups, at least one is outside the shingle's largest group.
    sizes = first.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("label", "size").alias("largest"), F.count(F.lit(1)).alias("groups"))
    largest = largest.where("groups > 1").drop("groups")
    outside = first.join(largest, "shingle").where(F.col("label") != F.col("largest"))
    outside = outside.select(
        F.col("shingle").alias("shared"), F.col("node").alias("other"), F.col("label").alias("group"), F.col("n").alias("m"), F.col("rank").alias("place")
    )
    common = 1 + F.least(F.col("n") - F.col("rank"), F.col("m") - F.col("place"))
    enough = (100 + percent) * common >= percent * (F.col("n") + F.col("m"))
    met = first.join(outside, (F.col("shingle") == F.col("shared")) & (F.col("label") != F.col("group")) & enough)
    pairs = met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    left, right = (nodes.select(F.col("node").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(alike("sketch_a", "sketch_b")).select("a", "b")


def open_buckets(members: DataFrame, labels: DataFrame, hubs: int) -> DataFrame:
    """Members, with their new labels, of buckets that hold several groups and more nodes than there were hubs."""
    members = members.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    kept = members.where(F.col("size") > hubs).groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
    return materialize(members.join(kept.where("x != y").select("bucket"), "bucket", "left_semi"), "neardup_members")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of shingles.

    Two documents are linked when 100 times their common shingles is at least
    `percent` times the shingles of either. Returns one row per row of docs:
    doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether the row has that id). Documents without words, null texts included,
    are linked with nothing. Rows with equal ids are kept or not together; a
    null id is never the smallest unless its group has no other, and then kept.
    The bands find pairs from 80 percent on, so lower values raise ValueError.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"links below {LEAST_PERCENT} percent can't be found reliably, got {percent}")
    docs = docs.select("doc_id", "text")
    signed = materialize(sign_documents(docs), "neardup_signatures")
    worded = signed.where(F.col("node").isNotNull())
    nodes = materialize(
        worded.groupBy("node").agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct("doc_id", "text_hash")).alias("source"),
            F.first("buckets").alias("buckets"),
            F.first("sketch").alias("sketch"),
        ),
        "neardup_nodes",
    )
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(shared, "neardup_buckets")
    placed = possibly_in(placed, "bucket", shared.select(F.col("bucket").alias("hash")))
    placed = materialize(placed.join(shared, "bucket"), "neardup_members")
    reach = placed.groupBy("node").agg(F.sum("size").alias("reach"))
    members = materialize(
        placed.join(reach, "node").join(nodes.select("node", "sketch"), "node").withColumn("label", F.col("node")),
        "neardup_members",
    )
    sets = full_sets(docs, nodes.join(reach.select("node"), "node"))

    links = confirm(star_pairs(members, HUBS[0]), sets, percent)
    labels = connected(links)
    members = open_buckets(members, labels, HUBS[0])
    links = links.unionByName(confirm(star_pairs(members, HUBS[1]), sets, percent))
    labels = connected(links)
    rest = open_buckets(members, labels, HUBS[1]).select("node", "label", "sketch").distinct()
    links = links.unionByName(confirm(prefix_pairs(rest, sets, percent), sets, percent))
    labels = connected(links)

    groups = nodes.select("node", "smallest").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = groups.groupBy("label").agg(F.min("smallest").alias("component_id"))
    found = groups.join(least, "label").select("node", "component_id")
    out = signed.select("doc_id", "n_shingles", "node").join(found, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(load_table(spark, root, "documents"))
