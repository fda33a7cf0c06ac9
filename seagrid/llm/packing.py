"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of its documents' tokens, and deficit round-robin serves
the queues: each round adds a source's quota to its credit, the whole lumps it
can pay for are taken, and the rest of the credit is carried on, over sequences
and partitions alike. Since the credit after any round follows from the number
of rounds, each task finds the place of its own documents from the sources'
totals alone and no task has to see the whole stream.

The tokens, in the order they are served, are cut into sequences of full
length; what is left at the end is cut into powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.llm.bpe import codec, text_slices, vocabulary, vocabulary_path
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Credit is counted in this part of a token.
FRACTION = 1024


@dataclass
class Mixture:
    """Order in which source queues are served. Arrays have one entry per source."""

    totals: np.ndarray
    quotas: np.ndarray
    sequence: int
    lump: int

    @classmethod
    def of(cls, totals: list[int], shares: list[float], sequence: int, lump: int) -> Mixture:
        """shares: target parts of every sequence; a source that runs dry leaves its part to the others."""
        whole = sum(shares) or 1
        quotas = [max(1, -int(-sequence * FRACTION * s // whole)) for s in shares]
        return cls(np.array(totals, np.int64), np.array(quotas, np.int64), sequence, lump)

    @property
    def rounds(self) -> int:
        return int((-(-self.totals * FRACTION // self.quotas)).max(initial=0)) + 1

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens taken from each source before the given rounds, one row per round."""
        paid = rounds[:, None] * self.quotas // FRACTION // self.lump * self.lump
        return np.where(rounds[:, None] >= self.rounds, self.totals, np.minimum(self.totals, paid))

    def round_of(self, source: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The round that takes the token at a place of a source's queue."""
        due = (place // self.lump + 1) * self.lump * FRACTION
        return np.minimum(-(-due // self.quotas[source]), self.rounds) - 1

    def cuts(self, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of token runs, given by source, place in its queue and length (at least 1).

        Returns arrays with the run's index, the piece's start in the run, its
        length, its sequence and its offset there.
        """
        first, last = start // self.lump, (start + length - 1) // self.lump
        run, lump = spans(last - first + 1)
        lump += first[run]
        low = np.maximum(lump * self.lump, start[run])
        turn = self.round_of(source[run], low)
        new = np.concatenate([[True], (run[1:] != run[:-1]) | (turn[1:] != turn[:-1])])
        run, low, turn = run[new], low[new], turn[new]
        ends = start + length
        high = np.where(np.append(run[1:] == run[:-1], False), np.append(low[1:], 0), ends[run])

        rounds, back = np.unique(turn, return_inverse=True)
        before, after = self.served(rounds), self.served(rounds + 1)
        taken = after - before
        base = before.sum(axis=1)[:, None] + np.cumsum(taken, axis=1) - taken - before
        at = base[back, source[run]] + low
        first, last = self.sequence_of(at), self.sequence_of(at + high - low - 1)
        piece, number = spans(last - first + 1)
        number += first[piece]
        left = np.maximum(at[piece], self.sequence_start(number))
        right = np.minimum((at + high - low)[piece], self.sequence_start(number + 1))
        within = left - at[piece] + (low - start[run])[piece]
        return run[piece], within, right - left, number, left - self.sequence_start(number)

    @property
    def tail(self) -> np.ndarray:
        """Ends of the last sequences: the powers of two that make up what full sequences leave."""
        rest = int(self.totals.sum()) % self.sequence
        return np.cumsum([1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], dtype=np.int64)

    def sequence_of(self, at: np.ndarray) -> np.ndarray:
        full = int(self.totals.sum()) // self.sequence
        return np.where(
            at < full * self.sequence, at // self.sequence, full + np.searchsorted(self.tail, at - full * self.sequence, "right")
        )

    def sequence_start(self, number: np.ndarray) -> np.ndarray:
        full = int(self.totals.sum()) // self.sequence
        starts = np.concatenate([[0], self.tail])
        return np.minimum(number, full) * self.sequence + starts[np.clip(number - full, 0, len(starts) - 1)]


def spans(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, counts[i] times i, and beside it the numbers from 0 to counts[i] - 1."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def queue_documents(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Documents with ids and their place among the same partition's documents of their source.

    Ids take two bytes where the vocabulary allows it. Written to the shared
    folder, so the places stay as they are when executors are lost.
    """
    held = vocabulary(docs.sparkSession, vocabulary_file)

    def run(batches):
        bpe, part, places = codec(held.value), TaskContext.get().partitionId(), {}
        width = "<u2" if max(bpe.size, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype=width).tobytes()
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                sources = batch.column(1)[a:b].to_pylist()
                coded = [
                    np.frombuffer(c, "<u4").astype(width).tobytes() + end for c in bpe.encode(batch.column(2)[a:b].to_pylist())
                ]
                sizes = [len(c) // int(width[-1]) for c in coded]
                starts = []
                for source, n in zip(sources, sizes, strict=True):
                    starts.append(places.get(source, 0))
                    places[source] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(sources, pa.string()),
                        pa.array([part] * len(sizes), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(coded, pa.binary()),
                    ],
                    ["doc_id", "source", "part", "place", "doc_tokens", "ids"],
                )

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return materialize(
        rows.mapInArrow(run, "doc_id bigint, source string, part int, place bigint, doc_tokens bigint, ids binary"),
        "queued_documents",
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int = 2,
    sequence: int = 4096,
    lump: int = 64,
    shares: dict[str, float] | None = None,
    ids: bool = True,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most `sequence` tokens.

    docs has doc_id, source and text; a null text counts as empty, a null source
    as the empty one. Each document's ids are followed by `end_id`. `shares`
    gives the target part of each source in every sequence; by default, and for
    sources it doesn't name, that is the source's part of all tokens. Sources
    are served in lumps of `lump` tokens, so small ones are not scattered.

    Returns doc_id, start (of the piece in its document), length, ids_crc32,
    doc_tokens, sequence_id and offset, and with `ids` the piece's ids (little-
    endian unsigned 32-bit). Every row of docs is packed once, repeated rows too;
    an empty table gives no pieces. The driver holds one number per source.
    """
    queued = queue_documents(docs, vocabulary_file, end_id)
    parts = materialize(queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "queue_parts")
    sums = {r["source"]: int(r["tokens"]) for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    names = sorted(sums)
    whole = sum(sums.values()) or 1
    mixture = Mixture.of(
        [sums[n] for n in names], [(shares or {}).get(n, sums[n] / whole) for n in names], sequence, lump
    )
    number = {n: i for i, n in enumerate(names)}
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).cast("bigint").alias("base"))
    placed = queued.join(starts, ["source", "part"]).select(
        "doc_id", "source", (F.col("base") + F.col("place")).alias("place"), "doc_tokens", "ids"
    )

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            doc_ids, sources, place, sizes, coded = batch.columns
            place, sizes = place.to_numpy(), sizes.to_numpy()
            source = np.array([number[s] for s in sources.to_pylist()])
            doc, start, length, sequence_id, offset = mixture.cuts(source, place, sizes)
            coded = coded.to_pylist()
            blobs, last, held = [], -1, None
            for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True):
                if d != last:
                    last, held = d, np.frombuffer(coded[d], f"<u{len(coded[d]) // int(sizes[d])}").astype("<u4")
                blobs.append(held[a : a + n].tobytes())
            columns = {
                "doc_id": doc_ids.take(pa.array(doc)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(map(zlib.crc32, blobs), pa.int64()),
                "doc_tokens": pa.array(sizes[doc]),
                "sequence_id": pa.array(sequence_id),
                "offset": pa.array(offset),
            }
            if ids:
                columns["ids"] = pa.array(blobs, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return placed.mapInArrow(run, schema + ", ids binary" * ids)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents with the lower-case word vocabulary; every source keeps its part of the corpus."""
    return pack_documents(load_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"), ids=False)
