"""Text quality by regularised quadratic discriminant analysis.

A document is described by transformed statistics of its characters and words.
Good and bad documents each get a mean and a covariance, shrunk towards the
covariance of both and towards a round one, so it can always be inverted. The
score is the probability of the good class from the difference of the two log
densities, whose Mahalanobis distances use Cholesky factors computed once.

The class moments are sums over all labelled documents, added up in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices
from seagrid.llm.toxicity import held_out
from seagrid.llm.words import BLOCK_BYTES, TextBlock, windows
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Parts of a class's covariance taken from the pooled and from the round covariance.
POOLED, ROUND = 0.1, 0.02
THRESHOLD = 0.3


def byte_class(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


UPPER, DIGIT = byte_class(bytes(range(65, 91))), byte_class(bytes(range(48, 58)))
SYMBOL, STOP = byte_class(b"#*$%&|<>{}[]@^~=+_\\/"), byte_class(b".,;:!?\"'()-")
LOUD, FEED = byte_class(b"!?"), byte_class(b"\n")


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of transformed statistics per text; a null text counts as empty."""
    block = TextBlock(texts)
    size = np.diff(block.text_start) - 1
    words = np.diff(block.first_word)
    shares = [
        block.per_text(c[block.bytes]) / np.maximum(size, 1) for c in (UPPER, DIGIT, SYMBOL, STOP, LOUD, FEED)
    ]
    pairs, spans = windows(block.words, 2), windows(block.words, 3)
    same = np.append(block.words[1:] == block.words[:-1], False)
    repeats = []
    for a, b in zip(block.first_word[:-1].tolist(), block.first_word[1:].tolist(), strict=True):
        n = b - a
        # Parts of words, pairs and triples that are new, and of words equal to the next one.
        new = [len(np.unique(h[a : b - k])) / (n - k) if n > k else 1.0 for k, h in enumerate((block.words, pairs, spans))]
        repeats.append([new[0] * np.log1p(n) / 5, new[1], new[2], same[a : b - 1].mean() if n > 1 else 0.0])
    length = (size - block.per_text(block.space)) / np.maximum(words, 1)
    return np.column_stack([np.log1p(words), np.log1p(length), *(np.log(s + 0.003) for s in shares), np.array(repeats)])


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes bad (0) and good (1)."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
        """From each class's number of rows, sum of rows and sum of outer products of rows."""
        means = sums / counts[:, None]
        spread = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), spread, 1)
        scale = np.diag(np.diag(pooled) + 1e-6)
        shrunk = (1 - POOLED - ROUND) * spread + POOLED * pooled + ROUND * scale
        lower = np.linalg.cholesky(shrunk)
        weights = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(lower), weights)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        density = [w - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def describe_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row of docs."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                rows = statistics(batch.column(1)[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "stats"]
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id bigint, stats array<double>")


def train(described: DataFrame, labels: DataFrame) -> Discriminant | float:
    """Fit on all described documents with a label (doc_id, quality 0 or 1).

    Without at least two examples of both classes, the share of good ones (1 if
    there is no example) is returned and serves as every score.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def run(batches):
        for batch in batches:
            if len(batch):
                rows, good = np.array(batch.column(0).to_pylist()), batch.column(1).to_numpy()
                for c in (0, 1):
                    x = rows[good == c]
                    sums = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
                    yield pa.RecordBatch.from_pydict(
                        {"quality": [c] * len(sums), "place": range(len(sums)), "value": sums},
                        pa.schema([("quality", pa.int32()), ("place", pa.int32()), ("value", pa.float64())]),
                    )

    moments = described.join(labelled, "doc_id").select("stats", "quality").mapInArrow(run, "quality int, place int, value double")
    found = moments.groupBy("quality", "place").agg(F.sum("value").alias("value")).collect()
    if not found:
        return 1.0
    width = 1 + max(r["place"] for r in found)
    table = np.zeros((2, width))
    for r in found:
        table[r["quality"], r["place"]] = r["value"]
    counts = table[:, 0]
    if counts.min() < 2:
        return float(counts[1] / counts.sum())
    d = int(round((-1 + (1 + 4 * (width - 1)) ** 0.5) / 2))
    return Discriminant.fit(counts, table[:, 1 : d + 1], table[:, d + 1 :].reshape(2, d, d))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the held-out fifth and score every document.

    Returns doc_id, held_out, score (higher: better) and predicted (1 from 0.3
    on), one row per row of docs; a null text counts as empty.
    """
    described = materialize(describe_documents(docs), "document_statistics")
    model = train(described, labels.where(~held_out(5, 0)))

    def run(batches):
        for batch in batches:
            if len(batch):
                rows = np.array(batch.column(1).to_pylist())
                scores = model.score(rows) if isinstance(model, Discriminant) else np.full(len(rows), model)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scores = described.mapInArrow(run, "doc_id bigint, score double")
    return scores.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(load_table(spark, root, "documents"), load_table(spark, root, "labels"))
