"""Quality rules: repetition counts and divergence from the profile of a language.

A document is compared with references for several languages by two histograms,
one of character classes and one of common words. A text whose histograms are
far from every language's, by Jensen-Shannon distance, is no prose in any of
them: tables, symbol noise, shouting. Short texts have unsteady histograms, so
each is only judged from a minimum length on.

The references are the mean histograms of the corpus's own documents in each
language, taken over all documents that pass the repetition rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices
from seagrid.llm.words import BLOCK_BYTES, TextBlock, windows
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

#: Frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son mais nous",
}
#: Least words before the common words are judged, and least characters before the character classes are.
LEAST_WORDS, LEAST_CHARS = 50, 200
#: Largest Jensen-Shannon distance (0 to 1) of the characters from the nearest language.
CHARS_APART = 0.13
#: Largest distance of the common words from a language, as a part of the distance that a text without any has from it.
WORDS_APART = 0.93

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CLASSES = 8
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def _character_classes() -> np.ndarray:
    """Class of each byte.

    Letters beyond ASCII are told by their first byte and continued bytes have
    none. Digits count as letters, since clean texts hold numbers of any length.
    """
    classes = np.full(256, 7)
    groups = (
        (0, [*range(97, 123), *range(48, 58)]),
        (1, range(65, 91)),
        (2, b" \t\r\v\f"),
        (3, b"\n"),
        (4, b".,;:"),
        (5, b"!?'\"()-"),
        (6, range(192, 256)),
        (8, range(128, 192)),
    )
    for number, members in groups:
        classes[list(members)] = number
    return classes


CHARACTER_CLASS = _character_classes()
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def common_word_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words and their numbers."""
    hashes = TextBlock([" ".join(VOCABULARY).encode()]).words
    order = np.argsort(hashes)
    return hashes[order], order


def measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts of each text and its two histograms, joined; a null text counts as empty."""
    block = TextBlock(texts)
    n = len(texts)
    n_words = np.diff(block.first_word)
    continued = (block.bytes & 0xC0) == 0x80
    line_end = np.flatnonzero(block.bytes == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    worded = np.searchsorted(block.start, line_end) > np.searchsorted(block.start, line_start)
    lines = block.hashes(line_start, line_end)
    first_line = np.searchsorted(line_start, block.text_start)
    triples = windows(block.words, 3)
    dup_lines, repeat_words = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(n):
        own = lines[first_line[i] : first_line[i + 1]][worded[first_line[i] : first_line[i + 1]]]
        dup_lines[i] = len(own) - len(np.unique(own))
        if n_words[i] > 3:
            _, back, times = np.unique(triples[block.first_word[i] : block.first_word[i + 1] - 2], return_inverse=True, return_counts=True)
            again = np.zeros(n_words[i], dtype=bool)
            at = np.flatnonzero(times[back] > 1)
            for k in range(3):
                again[at + k] = True
            repeat_words[i] = again.sum()

    text = np.repeat(np.arange(n), np.diff(block.text_start))
    inside = np.ones(len(text), dtype=bool)
    inside[block.text_start[1:] - 1] = False
    chars = np.bincount((text * (CLASSES + 1) + CHARACTER_CLASS[block.bytes])[inside], minlength=(CLASSES + 1) * n).reshape(n, -1)[:, :CLASSES]
    # A word is looked up without the punctuation mark that ends it and in lower case.
    marked = np.isin(block.bytes[block.end - 1], list(b".,;:!?")) & (block.end - block.start > 1)
    bare = TextBlock.__new__(TextBlock)
    bare.bytes = LOWER_CASE[block.bytes]
    hashes, number = common_word_table()
    word = bare.hashes(block.start, block.end - marked)
    at = np.minimum(np.searchsorted(hashes, word), len(hashes) - 1)
    kind = np.where(hashes[at] == word, number[at], len(VOCABULARY))
    owner = np.repeat(np.arange(n), n_words)
    width = len(VOCABULARY) + 1
    words = np.bincount(owner * width + kind, minlength=width * n).reshape(n, width)
    return {
        "n_words": n_words,
        "word_chars": block.per_text(~block.space & ~continued),
        "n_symbols": block.per_text(SYMBOLS[block.bytes]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "histogram": np.hstack([chars, words]),
    }


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each histogram in the rows of p from each in the rows of q."""
    p = p[:, None, :] / np.maximum(p.sum(axis=1), 1e-12)[:, None, None]
    q = q[None] / np.maximum(q.sum(axis=1), 1e-12)[None, :, None]
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=2) / 2, 0, 1))


def judge(histograms: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distance of characters and of common words from the nearest language, and whether both are near enough."""
    if not len(references):
        return np.zeros(len(histograms)), np.zeros(len(histograms)), np.ones(len(histograms), dtype=bool)
    chars = distance(histograms[:, :CLASSES], references[:, :CLASSES]).min(axis=1)
    words = distance(histograms[:, CLASSES:], references[:, CLASSES:])
    wordless = np.eye(1, len(VOCABULARY) + 1, len(VOCABULARY))
    foreign = (words > WORDS_APART * distance(wordless, references[:, CLASSES:])).all(axis=1)
    strange = (chars > CHARS_APART) & (histograms[:, :CLASSES].sum(axis=1) >= LEAST_CHARS)
    strange |= foreign & (histograms[:, CLASSES:].sum(axis=1) >= LEAST_WORDS)
    return chars, words.min(axis=1), ~strange


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts and the histogram of every row of docs."""

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(2), BLOCK_BYTES):
                found = measure(batch.column(2)[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        batch.column(1)[a:b],
                        *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                        pa.array(list(found["histogram"].astype(np.int32)), pa.list_(pa.int32())),
                    ],
                    ["doc_id", "lang", *COUNTS, "histogram"],
                )

    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id bigint, lang string, {counts}, histogram array<int>")


def language_references(measured: DataFrame) -> np.ndarray:
    """Mean histogram of each language with a list of common words, over documents that pass the repetition rules."""

    def run(batches):
        for batch in batches:
            lang, rows = np.array(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), dtype=float)
            for name in set(lang.tolist()):
                own = rows[lang == name]
                total = np.hstack([(h / h.sum(axis=1, keepdims=True)).sum(axis=0) for h in (own[:, :CLASSES], own[:, CLASSES:])])
                yield pa.RecordBatch.from_pydict(
                    {"lang": [name] * len(total), "place": range(len(total)), "value": total},
                    pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.float64())]),
                )

    good = measured.where(~F.col("base_failed") & F.col("lang").isin(*COMMON_WORDS)).select("lang", "histogram")
    sums = good.mapInArrow(run, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = {(r["lang"], r["place"]): r["value"] for r in sums.collect()}
    return np.array([[found[n, i] for i in range(CLASSES + len(VOCABULARY) + 1)] for n in sorted({k[0] for k in found})])


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by its repetitions and its distance from the language references.

    Returns, one row per row of docs: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or more than
    half of them in repeated three-word windows), kept, and the two distances. A
    null text counts as empty and fails; a null language is in no reference.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = materialize(measure_documents(docs), "document_profiles").withColumn("base_failed", failed)
    references = language_references(measured)
    shown = ["doc_id", *COUNTS, "base_failed"]

    def run(batches):
        for batch in batches:
            if len(batch):
                rows = np.array(batch.column(len(shown)).to_pylist(), dtype=float)
                chars, words, near = judge(rows, references)
                kept = near & ~np.array(batch.column(len(shown) - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(kept), pa.array(chars), pa.array(words)],
                    [*shown, "kept", "chars_distance", "words_distance"],
                )

    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return measured.select(*shown, "histogram").mapInArrow(
        run, f"doc_id bigint, {counts}, base_failed boolean, kept boolean, chars_distance double, words_distance double"
    )


def apply_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules on all documents."""
    return apply_rules(load_table(spark, root, "documents"))
