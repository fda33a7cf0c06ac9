"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where. A document is a bag of
sentences; a linear model gives each sentence a probability, and the document is
toxic unless every sentence is clean (noisy-or). Training this on document
labels makes the model find the sentences that explain them, so it can also
point them out.

A sentence's features are its hashed byte n-grams, lower-cased. They catch the
stem of an insult in any of its forms and need no list of words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices
from seagrid.llm.words import BLOCK_BYTES
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

SIZES = (4, 6)
BITS = 18
#: Documents of each class that a model is trained on, at most; the first by a hash of their id.
TRAINING_DOCUMENTS = 3000
#: A missed toxic document weighs as much as this many clean ones taken for toxic.
TOXIC_WEIGHT = 2.0
#: Passes over the examples; more if they would give fewer steps than this.
EPOCHS, LEAST_STEPS = 12, 1000
BATCH_DOCUMENTS = 32
#: Step size, and the sum of squared slopes that a feature starts from, which keeps its first steps small.
RATE, START = 0.1, 1e-4
THRESHOLD = 0.3

VALUES = np.random.default_rng(7_003).integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Sentences:
    """Sentences of some texts: runs of bytes up to and with a full stop, question or exclamation mark or line feed."""

    def __init__(self, texts: list[bytes | None]):
        raw = np.frombuffer((b"\n".join(t or b"" for t in texts) + b"\n").lower(), dtype=np.uint8)
        self.text_end = np.cumsum([len(t or b"") + 1 for t in texts])
        self.end = np.flatnonzero(SENTENCE_ENDS[raw]) + 1
        self.start = np.concatenate([[0], self.end[:-1]])
        self.text = np.searchsorted(self.text_end, self.start, side="right")
        self.first = np.searchsorted(self.start, np.concatenate([[0], self.text_end[:-1]]))
        # Bytes left in its text from each byte on; an n-gram that would pass the end is none.
        left = np.repeat(self.text_end, np.diff(self.text_end, prepend=0)) - np.arange(len(raw))
        value, self.features = VALUES[raw], []
        for size in SIZES:
            h = np.zeros(len(raw), dtype=np.uint64)
            for k in range(min(size, len(raw))):
                h[: len(raw) - k] = h[: len(raw) - k] * STEP + value[k:]
            h ^= h >> np.uint64(31)
            self.features.append(np.where(left >= size, (h * STEP >> np.uint64(64 - BITS)).astype(np.int64), 0))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each sentence's features."""
        return np.add.reduceat(sum(weights.take(f) for f in self.features), self.start)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, sentences: Sentences) -> np.ndarray:
        return sentences.sums(self.weights).astype(np.float64) + self.bias

    def documents(self, sentences: Sentences) -> np.ndarray:
        """Probability that a text has a toxic sentence."""
        clean = np.add.reduceat(np.logaddexp(0, self.sentence_logits(sentences)), sentences.first)
        return -np.expm1(-clean)


def fit(texts: list[bytes | None], labels: np.ndarray) -> Model:
    """Fit by stochastic gradient steps with a step size of its own for each feature."""
    weights, seen = np.zeros(1 << BITS, dtype=np.float32), np.full(1 << BITS, START, dtype=np.float32)
    bias, bias_seen, rng = -6.0, 1e-2, np.random.default_rng(11)
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH_DOCUMENTS // max(1, len(texts)))):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH_DOCUMENTS):
            part = order[i : i + BATCH_DOCUMENTS]
            sentences = Sentences([texts[j] for j in part])
            logits = Model(weights, bias).sentence_logits(sentences)
            clean = np.maximum(np.add.reduceat(np.logaddexp(0, logits), sentences.first), 1e-9)
            # Slope of the log-loss by -log P(clean): 1 for a clean text, -1 / (e^clean - 1) for a toxic one.
            slope = np.where(labels[part] == 1, -TOXIC_WEIGHT / np.expm1(np.minimum(clean, 50)), 1.0)
            pull = slope[sentences.text] / (1 + np.exp(-np.clip(logits, -50, 50))) / len(part)
            spread = np.repeat(pull, sentences.end - sentences.start)
            gradient = sum(np.bincount(f, spread, minlength=1 << BITS) for f in sentences.features).astype(np.float32)
            gradient[0] = 0
            seen += gradient**2
            weights -= RATE * gradient / np.sqrt(seen)
            bias_seen += pull.sum() ** 2
            bias -= 0.1 * pull.sum() / bias_seen**0.5
    return Model(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> Model:
    """Model from documents (doc_id, text) with labels (doc_id, toxic 0 or 1); null labels are left out.

    At most `at_most` documents of each class are used; one task trains on them.
    Without examples of both classes, every text gets a score near 0.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = (labelled.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most) for c in (1, 0))
    chosen = materialize(toxic.unionByName(clean), "toxicity_examples")
    examples = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").repartition(1)

    def run(batches):
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        rows.sort(key=lambda r: (r[0], r[1] or b""))
        if len({r[2] for r in rows}) == 2:
            model = fit([r[1] for r in rows], np.array([r[2] for r in rows]))
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    found = examples.mapInArrow(run, "weights binary, bias double").collect()
    if not found:
        return Model(np.zeros(1 << BITS, dtype=np.float32), -30.0)
    return Model(np.frombuffer(found[0]["weights"], dtype=np.float32), found[0]["bias"])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of docs; a null text counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                scores = held.value.documents(Sentences(batch.column(1)[a:b].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id bigint, score double")


def toxic_sentences(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The sentences that make documents toxic: doc_id, sentence (from 0), its text and its score."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                texts = batch.column(1)[a:b].to_pylist()
                found = Sentences(texts)
                score = 1 / (1 + np.exp(-np.clip(held.value.sentence_logits(found), -700, 700)))
                begin, rows = np.concatenate([[0], found.text_end]), []
                for i in np.flatnonzero(score >= threshold).tolist():
                    text = int(found.text[i])
                    said = (texts[text] or b"")[found.start[i] - begin[text] : found.end[i] - begin[text]]
                    rows.append((batch.column(0)[a + text].as_py(), i - int(found.first[text]), said.decode().strip(), float(score[i])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.float64()))],
                    ["doc_id", "sentence", "text", "score"],
                )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, sentence bigint, text string, score double")


def held_out(buckets: int, rest: int):
    """Whether a doc_id is kept from training: the CRC-32 of its decimal text leaves `rest`; false for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == rest, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the held-out quarter and score every document.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on).
    """
    scores = score_documents(docs, train(docs, labels.where(~held_out(4, 2))))
    return scores.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(load_table(spark, root, "documents"), load_table(spark, root, "labels"))
