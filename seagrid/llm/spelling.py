"""Grouping spelling variants: words that differ by one letter, found in suffix-rank indexes.

One error leaves one half of a word intact. So each half is first matched exactly
and the search then goes on across the other half, allowing one error. The index
(`SuffixRanks`) is a Burrows-Wheeler transform of the delimited vocabulary with
rank directories: the words that match so far are an interval of suffix ranks,
and one more letter takes two rank look-ups, however many words there are. For
searches that begin with the left half, words are indexed in reverse.

The vocabulary is spread over many such indexes by the intact half, which two
similar words share; crowded groups are split. No task sees all words, and no
group's pairs are listed to find the similar ones.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.bpe import text_slices
from seagrid.llm.packing import spans
from seagrid.plans.workspace import materialize
from seagrid.sources.tables import load_table

LETTERS = "A-Za-zÀ-ÿ"
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Code points of the shortest words that are compared, and how often a word must occur.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that occurs this many times as often.
TIMES_AS_OFTEN = 10
#: Words in one index, about, and queries that are searched at once.
INDEX_WORDS = 1 << 15
QUERIES = 1 << 14
#: Different words counted in a task before they are handed on.
COUNTED_WORDS = 200_000
SEGMENT = 1 << 20


class SuffixRanks:
    """Index of distinct words, given as Latin-1 bytes, that is searched from the words' ends.

    Suffixes are sorted up to the end of their word; equal ones keep the order
    of the words. `step` leads from the rank of a suffix, as the border of an
    interval, to that of the suffix with one more letter before it. The letter
    code 0 is the border of a word, `unknown` a letter that no word has.
    """

    def __init__(self, words: list[bytes]):
        flat = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        self.word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        to_end = ends[self.word] - np.arange(len(flat))
        letters = np.unique(np.append(flat, 0))
        self.unknown = len(letters)
        self.code = np.full(256, self.unknown)
        self.code[letters] = np.arange(self.unknown)

        rank, width = self.code[flat], 1
        while width <= to_end.max():
            after = np.where(to_end >= width, rank[np.minimum(np.arange(len(flat)) + width, len(flat) - 1)], 0)
            key = rank * (len(flat) + 1) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.diff(key[order], prepend=0) > 0)
            width *= 2
        order = np.argsort(rank, kind="stable")
        self.before = self.code[flat[order - 1]]
        self.blocks = len(flat) // 64 + 1
        bits = np.zeros((self.unknown + 1, self.blocks * 64), dtype=bool)
        bits[self.before, np.arange(len(flat))] = True
        self.bits = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
        counts = np.bitwise_count(self.bits).astype(np.int64).reshape(self.unknown + 1, self.blocks)
        total = counts.sum(axis=1)
        self.counts = (np.cumsum(counts, axis=1) - counts + (np.cumsum(total) - total)[:, None]).ravel()
        self.whole_word = self.word[order[self.before == 0]]

    def step(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        block = letter * self.blocks + (rank >> 6)
        below = (np.uint64(1) << (rank & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts.take(block) + np.bitwise_count(self.bits.take(block) & below)

    def near(self, queries: list[bytes], exact: np.ndarray, left_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) numbers of words with one letter replaced or left out, in the order they are read.

        queries are read from their first byte on, against the words' ends, and
        match exactly in their first `exact` letters. Of equal letters in a row
        only the rightmost is left out, so each word is found once; `left_first`
        says that a query's first byte is the leftmost letter.
        """
        length = np.array(list(map(len, queries)))
        start = np.cumsum(length + 1) - length
        letters = self.code[np.frombuffer(b"\0" + b"\0".join(queries) + b"\0", dtype=np.uint8)]
        beside = 1 if left_first else -1
        clean = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(self.whole_word))
        changed = tuple(np.zeros(0, np.int64) for _ in range(3))
        found = []
        for at in range(int(length.max(initial=0)) + 1):
            ended = length[changed[0]] == at
            query, low, high = (c[ended] for c in changed)
            low, high = self.step(0 * low, low), self.step(0 * high, high)
            whole = high > low
            found.append((query[whole], self.whole_word[low[whole]]))
            changed = tuple(c[~ended] for c in changed)
            clean = tuple(c[length[clean[0]] > at] for c in clean)
            if not len(clean[0]) and not len(changed[0]):
                break
            open_ = tuple(c[exact[clean[0]] <= at] for c in clean)
            place = start[open_[0]] + at
            leaves = letters[place] != letters[place + beside]
            new = [tuple(c[leaves] for c in open_), self._replaced(*open_, letters[place])]
            clean = self._read(clean, letters[start[clean[0]] + at])
            changed = self._read(changed, letters[start[changed[0]] + at])
            changed = tuple(np.concatenate(c) for c in zip(changed, *new, strict=True))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def _read(self, states: tuple[np.ndarray, ...], letter: np.ndarray) -> tuple[np.ndarray, ...]:
        query, low, high = states
        low, high = self.step(letter, low), self.step(letter, high)
        some = high > low
        return query[some], low[some], high[some]

    def _replaced(self, query, low, high, letter) -> tuple[np.ndarray, ...]:
        """Intervals after any letter but the given one. Short intervals name their letters, for others all are tried."""
        short = high - low < self.unknown
        state, number = spans(np.where(short, high - low, self.unknown))
        row = low[state] + number
        other = np.where(short[state], self.before.take(row, mode="clip"), number)
        wanted = (other != letter[state]) & (other != 0)
        state, row, other = state[wanted], row[wanted], other[wanted]
        new_low, new_high = self.step(other, low[state]), self.step(other, high[state])
        first = (new_high > new_low) & (~short[state] | (self.step(other, np.where(short[state], row, 0)) == new_low))
        return query[state[first]], new_low[first], new_high[first]


def near_words(
    words: list[str], counts: np.ndarray, asked: np.ndarray, indexed: np.ndarray, left_first: bool
) -> tuple[np.ndarray, ...]:
    """Similar words within one group: those marked `asked` are searched for among those marked `indexed`.

    Words that are a letter shorter or of equal length are found from the asked
    word, longer ones from their own search. Returns for each word with any: its
    number, how many it has, and the number of the most frequent one (of equals
    the first in code-point order), or -1 if that isn't frequent enough.
    """
    data = [w.encode("latin-1") for w in words]
    read = data if left_first else [w[::-1] for w in data]
    length = np.array(list(map(len, data)))
    half = length // 2 if left_first else length - length // 2
    query, home = np.flatnonzero(asked), np.flatnonzero(indexed)
    pairs = [(query[:0], home[:0])]
    if len(query) and len(home):
        index = SuffixRanks([read[i][::-1] for i in home.tolist()])
        for i in range(0, len(query), QUERIES):
            part = query[i : i + QUERIES]
            word, near = index.near([read[k] for k in part.tolist()], half[part], left_first)
            word, near = part[word], home[near]
            shorter = length[near] < length[word]
            pairs += [(word, near), (near[shorter], word[shorter])]
    word, near = (np.concatenate(c) for c in zip(*pairs, strict=True))
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=data.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[near], -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best = near[first]
    often = counts[best] >= TIMES_AS_OFTEN * counts[word[first]]
    return word[first], np.diff(np.append(first, len(word))), np.where(often, best, -1)


def count_words(docs: DataFrame) -> DataFrame:
    """Words of all texts and how often they occur (word, n), from `LEAST_LETTERS` letters and `LEAST_COUNT` times on.

    Words are runs of letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. One in 31 combinations of document and word, chosen by the
    CRC-32 of "doc_id:word", loses a letter, as slips of the pen would. A null
    id counts as the empty one and a null text has no words.
    """
    letters = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")
    border = re.compile(f"[^{LETTERS}]")

    def flush(counted: Counter):
        rows = [pa.array(list(counted), pa.string()), pa.array(list(counted.values()), pa.int64())]
        counted.clear()
        return pa.RecordBatch.from_arrays(rows, ["word", "n"])

    def run(batches):
        counted: Counter = Counter()
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), strict=True):
                    seed, start, text = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode()), 0, text or ""
                    while start < len(text):
                        cut = border.search(text, start + SEGMENT)
                        end = cut.start() if cut else len(text)
                        for word, n in Counter(letters.findall(text[start:end].translate(UPPER_TO_LOWER))).items():
                            h = zlib.crc32(word.encode(), seed)
                            if h % 31 == 0:
                                lost = h % len(word)
                                word = word[:lost] + word[lost + 1 :]
                                if len(word) < LEAST_LETTERS:
                                    continue
                            counted[word] += n
                        start = end
                        if len(counted) > COUNTED_WORDS:
                            yield flush(counted)
        yield flush(counted)

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def find_near(words: DataFrame) -> DataFrame:
    """For words (word, n; distinct) with any near word: word, n_near, form and form_n.

    Near words differ by exactly one letter that is inserted, deleted or
    replaced. The form is the most frequent near word, if it occurs at least
    `TIMES_AS_OFTEN` times as often. Words must hold Latin-1 letters only.
    """
    rows = words.count()
    groups = max(1, -(-2 * rows // INDEX_WORDS))
    # A word is searched for by either half, among the words that would share it were they the query or a letter shorter.
    halves = []
    for longer in (0, 1):
        size = F.length("word") + longer
        left = F.floor(size / 2).cast("int")
        for side, half in ((0, F.substring("word", F.lit(1), left)), (1, F.expr("reverse(word)").substr(F.lit(1), size - left))):
            group = F.pmod(F.xxhash64(size, half), F.lit(groups)) * 2 + side
            halves.append(F.struct(group.alias("group"), F.lit(longer == 0).alias("asked")))
    placed = words.select("word", "n", F.explode(F.array(*halves)).alias("at")).select("word", "n", "at.*")
    sizes = placed.groupBy("group").agg(F.ceil(F.count("*") / (4 * INDEX_WORDS)).cast("int").alias("chunks"))
    spread = placed.join(materialize(sizes, "spelling_groups"), "group")
    own = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    # In a split group a word is indexed in its own chunk and searched for in all.
    chunk = F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array(own)))
    spread = spread.select("word", "n", "group", "asked", own.alias("own"), chunk.alias("chunk"))

    def search(table: pa.Table) -> pa.Table:
        held: dict[str, list] = {}
        left_first = table["group"][0].as_py() % 2 == 0
        for word, n, asked, own, chunk in zip(*(table[c].to_pylist() for c in ("word", "n", "asked", "own", "chunk")), strict=True):
            entry = held.setdefault(word, [n, False, False])
            entry[1] |= asked
            entry[2] |= own == chunk
        texts = list(held)
        counts, asked, indexed = map(np.array, zip(*held.values(), strict=True))
        word, near, best = near_words(texts, counts, asked, indexed, left_first)
        names = np.array([*texts, None], dtype=object)
        return pa.table(
            {
                "word": pa.array(names[word], pa.string()),
                "n_near": pa.array(near, pa.int64()),
                "form": pa.array(names[best], pa.string()),
                "form_n": pa.array(np.append(counts, 0)[best], pa.int64()),
            }
        )

    found = (
        spread.repartition(2 * groups, "group", "chunk")
        .groupBy("group", "chunk")
        .applyInArrow(search, "word string, n_near bigint, form string, form_n bigint")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form (root) that each word (word, form) leads to.

    Every round doubles the steps taken. Since a form is ten times as frequent
    as its variants, a few rounds reach the end of every chain.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling_links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = materialize(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_links"
        )


def group_variants(docs: DataFrame) -> DataFrame:
    """The words of docs (doc_id, text) with the more frequent spelling they vary.

    Returns word, form, root (the form that following forms ends at, or the word
    itself), n, n_near and form_n. Repeated rows are counted as often as they
    occur; a table without words gives no rows.
    """
    words = materialize(count_words(docs), "spelling_words")
    near = materialize(find_near(words), "spelling_near")
    roots = follow_forms(near.where("form IS NOT NULL"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            "form_n",
        )
    )


def group_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among all words of the documents table."""
    return group_variants(load_table(spark, root, "documents"))
