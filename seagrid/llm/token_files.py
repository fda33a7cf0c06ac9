"""Token ids in directly addressable files.

Ids are split into chunks of eight bits. The first level holds the lowest chunk
of every id, the second level the next chunk of those ids that have one, and so
on. A bitmap beside each level says which ids continue, and a directory holds
the number of continuing ids before every 64th, so the place of an id in the
next level is known at once: any token can be read without decoding the others.

A file is a Parquet table of segments. Each segment holds whole documents in
ascending order with their codes, and is decoded on its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices, vocabulary, vocabulary_path
from seagrid.llm.library_tokens import encoder
from seagrid.plans.workspace import materialize, new_work_dir
from seagrid.sources.tables import load_table

#: Tokens after which a segment ends, at the next end of a document.
SEGMENT_TOKENS = 1 << 20
SEGMENT_SCHEMA = (
    "part int, segment int, start_in_part bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
)


def pack_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Layout, little-endian: the number of levels, then for each level its number
    of ids, its chunks padded to a multiple of 8 bytes, the bitmap in 64-bit
    words and the directory in 64-bit counts.
    """
    levels = []
    rest = np.ascontiguousarray(ids, dtype=np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        words = np.zeros(-(-len(rest) // 64) * 8, dtype=np.uint8)
        bits = np.packbits(more, bitorder="little")
        words[: len(bits)] = bits
        words = words.view("<u8")
        counts = np.cumsum(np.bitwise_count(words), dtype="<u8")
        before = np.concatenate([np.zeros(1, "<u8"), counts[:-1]])[: len(words)]
        chunks = (rest & 255).astype(np.uint8).tobytes()
        levels += [np.uint64(len(rest)).tobytes(), chunks, bytes(-len(chunks) % 8), words.tobytes(), before.tobytes()]
        rest = rest[more] >> 8
    return np.uint64(len(levels) // 5).tobytes() + b"".join(levels)


class Codes:
    """Reader of `pack_codes`: `take` gives the ids at any positions."""

    def __init__(self, blob: bytes):
        self.levels = []
        at = 8
        for _ in range(int.from_bytes(blob[:8], "little")):
            n = int.from_bytes(blob[at : at + 8], "little")
            words = -(-n // 64)
            chunks = np.frombuffer(blob, np.uint8, n, at + 8)
            at += 8 + n + -n % 8
            self.levels.append((chunks, np.frombuffer(blob, "<u8", words, at), np.frombuffer(blob, "<u8", words, at + 8 * words)))
            at += 16 * words

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given positions, in their order."""
        out = np.zeros(len(places), dtype=np.uint32)
        rows, places = np.arange(len(places)), np.asarray(places, dtype=np.uint64)
        for level, (chunks, bitmap, before) in enumerate(self.levels):
            if not len(rows):
                break
            out[rows] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            word, bit = bitmap[places >> np.uint64(6)], places & np.uint64(63)
            on = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places = (before[places >> np.uint64(6)] + below)[on]
            rows = rows[on]
        return out


def write_token_table(docs: DataFrame, vocabulary_file: str, path: str, end_id: int = 2) -> None:
    """Encode documents and write their ids, each followed by `end_id`, in ascending order of doc_id.

    A null text counts as empty; null ids come first; rows with equal ids are
    ordered by their text's hash, and equal rows give equal entries. The range
    partitioning spreads documents over as many files as the data needs.
    """
    held = vocabulary(docs.sparkSession, vocabulary_file)
    end = np.array([end_id], dtype=np.uint32)

    def run(batches):
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        encode = encoder(held.value).encode
        doc_ids, coded, tokens = [], [], 0

        def close():
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "segment": segment,
                        "start_in_part": start,
                        "tokens": tokens,
                        "doc_ids": doc_ids,
                        "lengths": list(map(len, coded)),
                        "codes": pack_codes(np.concatenate(coded)),
                    }
                ],
                schema=SEGMENT_ARROW,
            )

        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(np.concatenate([encode(text), end]))
                    tokens += len(coded[-1])
                    if tokens >= SEGMENT_TOKENS:
                        yield close()
                        segment, start = segment + 1, start + tokens
                        doc_ids, coded, tokens = [], [], 0
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


SEGMENT_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("start_in_part", pa.int64()),
        ("tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("codes", pa.binary()),
    ]
)


def read_token_table(spark: SparkSession, path: str, check: bool = False) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers; with `check`, their CRC-32
    (ids_crc32) stands in their place.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote the table.
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(parts.select("part", before.cast("bigint").alias("part_start")), "token_table_parts")
    placed = segments.join(starts, "part").select(
        (F.col("part_start") + F.col("start_in_part")).alias("start"), "doc_ids", "lengths", "codes"
    )
    last = ("ids_crc32", pa.int64()) if check else ("ids", pa.binary())

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["codes"])
                ids = codes.take(np.arange(len(codes))).astype("<u4")
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                each = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(map(zlib.crc32, each) if check else each, last[1]),
                    ],
                    ["doc_id", "start", "n_tokens", last[0]],
                )

    return placed.mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, {last[0]} {'bigint' if check else 'binary'}")


def token_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to a token table and read it back, one row per document with a checksum."""
    path = new_work_dir(spark, "token_table")
    write_token_table(load_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_token_table(spark, path, check=True)
