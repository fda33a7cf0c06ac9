"""Byte-level byte-pair encoding with prefix tables, for rank files in tiktoken's format.

Every prefix of a word has exactly one encoding, so it has one valid last
token. A table of these last tokens is filled from left to right: a token that
ends at a place is the valid one there if the last token of the prefix before it
stays apart from it. The encoding of the whole word is then read backwards. The
time is linear in the word's length, also for words of millions of letters.

An entry depends only on the few entries before it. So text can be appended
without looking at the start again, and after an edit the table is filled from
the edit on until it agrees with the old one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from seagrid.llm.bpe import BYTE_LEVEL_PATTERN, SPACE, text_slices, vocabulary, vocabulary_path
from seagrid.sources.tables import load_table

#: Memory, in bytes, for the ids of recurring pieces of text in one Python worker.
KEPT_BYTES = 128 << 20
#: Characters of a text that are encoded at once.
SEGMENT = 1 << 20
LETTERS = 256


def common_prefix(a: bytes | str, b: bytes | str) -> int:
    """Length of the longest common prefix, found by comparing ever smaller slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PieceTable(dict):
    """Ids of pieces of text, computed when first asked for, in about `most` bytes of memory.

    When half of that is used, the content becomes the older generation, of which
    only what is asked for again is kept.
    """

    def __init__(self, encode, most: int = KEPT_BYTES):
        self.encode, self.most, self.held, self.older = encode, most // 2, 0, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        # Strings, their ids and dictionary entries take about 200 bytes beside their content.
        size = 200 + 2 * len(piece) + len(ids)
        if self.held + size > self.most:
            self.older, self.held = dict(self), 0
            self.clear()
        if size <= self.most:
            self[piece] = ids
            self.held += size
        return ids


class Neighbours(dict):
    """Whether token b can follow token a within a word, by a * size + b; computed when first asked for."""

    def __init__(self, bpe: PrefixBpe, most: int = 1 << 18):
        self.bpe, self.most = bpe, most

    def __missing__(self, key: int) -> bool:
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.bpe._stay_apart(*divmod(key, self.bpe.size), self.bpe.size)
        return found


class PrefixBpe:
    """Encoder and decoder for a rank file: lines of a token in base64 and its rank.

    `encode` equals `tiktoken.Encoding.encode_ordinary` with the same ranks and
    split pattern. Raises ValueError for ranks that no sequence of merges gives,
    for which last tokens would not be unique.
    """

    def __init__(self, ranks: str, pattern: str = BYTE_LEVEL_PATTERN):
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(str.split, ranks.splitlines()))
        self.tokens = [token for _, token in pairs]
        self.size = len(pairs)
        self.ids = {token: rank for rank, token in pairs}
        self.lengths = np.array(list(map(len, self.tokens)))
        self.sizes = self.lengths.tolist()
        self.longest = max(self.sizes)
        if [r for r, _ in pairs] != list(range(self.size)) or self.lengths[:LETTERS].max() > 1 or self.size < LETTERS:
            raise ValueError("ranks must count from 0 and begin with the 256 single bytes")
        self.left, self.right = list(range(self.size)), list(range(self.size))
        for token in range(LETTERS, self.size):
            self.left[token], self.right[token] = self._halves(token)
        self.apart = Neighbours(self)

        self.endings = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, token in enumerate(self.tokens):
            self.endings.add_word(token.decode("latin-1"), i)
        self.endings.make_automaton()

        spaced = pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
        self.pattern = regex.compile(spaced)
        # No token reaches from a character that isn't white space into white space.
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.boundary = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
        self.space_before_space = re.compile(f" (?:[{SPACE}]|\\Z)")
        self.pieces = PieceTable(self._encode_piece, KEPT_BYTES // 8)
        self.after_space = PieceTable(lambda piece: self._encode_piece(" " + piece), KEPT_BYTES // 8 * 7)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes a token."""
        data = self.tokens[token]
        for cut in range(1, len(data)):
            a, b = self.ids.get(data[:cut], token), self.ids.get(data[cut:], token)
            if a < token and b < token and self._stay_apart(a, b, token):
                return a, b
        raise ValueError(f"no merge of lower ranks makes {data!r}")

    def _stay_apart(self, a: int, b: int, until: int) -> bool:
        """Whether no merge of a rank below `until` joins text across the border of two tokens.

        Merges on both sides are undone, the latest first. The two symbols that
        then meet at the border were neighbours until that merge. Of equal
        merges the left one comes first.
        """
        while self.ids.get(self.tokens[a] + self.tokens[b], self.size) >= until:
            if max(a, b) < LETTERS:
                return True
            if a > b:
                until, a = a, self.right[a]
            else:
                until, b = b + 1, self.left[b]
        return False

    def fill(self, table: list[int], data: bytes, end: int) -> None:
        """Continue a table of last tokens up to the first `end` bytes of a word."""
        size, sizes, apart = self.size, self.sizes, self.apart
        done = len(table)
        first = max(0, done - self.longest)
        at_first = first + 1
        for at, token in self.endings.iter(data[first:end].decode("latin-1")):
            at += at_first
            if at == done:
                start = at - sizes[token]
                if not start or apart[table[start] * size + token]:
                    table.append(token)
                    done += 1

    def last_to_first(self, table: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds, read from its end."""
        out, end, sizes = [], len(table) - 1, self.sizes
        while end:
            token = table[end]
            out.append(token)
            end -= sizes[token]
        return out[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("I")
        # Letters alone, also after a space, are one match of the pattern.
        alone = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
        for word in [piece] if alone else self.pattern.findall(piece):
            data = word.encode("utf-8")
            whole = self.ids.get(data)
            if whole is None:
                table = [-1]
                self.fill(table, data, len(data))
                ids.extend(self.last_to_first(table))
            else:
                ids.append(whole)
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        coded, start, text = [], 0, text or ""
        while start < len(text):
            border = self.boundary.search(text, start + SEGMENT)
            end = border.start() if border else len(text)
            part = text[start:end]
            if self.space_before_space.search(part):
                coded.append(b"".join(map(self.pieces.__getitem__, self.cut.findall(part))))
            else:
                first, *others = part.split(" ")
                coded.append(self.pieces[first] + b"".join(map(self.after_space.__getitem__, others)))
            start = end
        return b"".join(coded)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that ids, as `encode` gives them, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def revise(self, old: str, ids: bytes, new: str) -> bytes:
        """Ids of a changed text from those of the old one; only the words at the change are encoded.

        Equals `encode(new)`. The unchanged ends are cut where white space
        follows another character, which no token crosses.
        """
        start = common_prefix(old, new)
        most = min(len(old), len(new)) - start
        same = common_prefix(old[len(old) - most :][::-1], new[len(new) - most :][::-1])
        start = max((m.start() for m in self._boundaries_before(new, start)), default=0)
        after = self.boundary.search(new, len(new) - same + 1) if same > 1 else None
        end = after.start() if after else len(new)
        coded = np.frombuffer(ids, dtype="<u4")
        ends = np.cumsum(self.lengths[coded])
        head = np.searchsorted(ends, len(new[:start].encode()), "right")
        tail = np.searchsorted(ends, len(old.encode()) - len(new[end:].encode()), "right")
        return coded[:head].tobytes() + self.encode(new[start:end]) + coded[tail:].tobytes()

    def _boundaries_before(self, text: str, end: int):
        """Boundaries in the last stretch of text[:end] that has any."""
        step = 256
        while end > 1:
            start = max(0, end - step)
            found = list(self.boundary.finditer(text, start, end))
            if found or not start:
                return found
            step *= 4
        return []


class PrefixTable:
    """The valid last token of every prefix of one word; `last[n]` is that of its first n bytes."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", [-1]
        self.filled = 0
        self.update(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries for what was there before are kept."""
        self.update(self.data + more)

    def update(self, data: bytes) -> None:
        """Change the word. `filled` says how many entries had to be computed.

        Entries of the common start are kept. Once as many entries in a row as
        the longest token has bytes equal the old ones, all later ones do too.
        """
        old, longest = self.last, self.bpe.longest
        kept = common_prefix(self.data, data)
        shift = len(data) - len(self.data)
        most = min(len(data), len(self.data)) - kept
        changed = len(data) - common_prefix(self.data[::-1][:most], data[::-1][:most])
        table, end, step = old[: kept + 1], kept, 2 * longest
        while end < len(data):
            end = min(len(data), max(end, changed) + step)
            self.bpe.fill(table, data, end)
            step *= 2
            window = slice(end + 1 - longest - shift, end + 1 - shift)
            if end - longest >= changed and table[-longest:] == old[window]:
                table += old[end + 1 - shift :]
                break
        self.filled = end - kept
        self.data, self.last = data, table

    def ids(self) -> list[int]:
        """The word's encoding."""
        return self.bpe.last_to_first(self.last)


@lru_cache(maxsize=2)
def codec(ranks: str) -> PrefixBpe:
    """The encoder of a rank file's content, built once in each Python worker."""
    return PrefixBpe(ranks)


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace a text column by its token ids, binary little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids. Other columns are kept, save
    one that already has the name of the ids.
    """
    held = vocabulary(docs.sparkSession, path)
    others = [c for c in docs.columns if c not in (text, ids)]

    def run(batches):
        bpe = codec(held.value)
        for batch in batches:
            for a, b in text_slices(batch.column(len(others)), SEGMENT):
                coded = pa.array(map(bpe.encode, batch.column(len(others))[a:b].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:-1]), coded], [*others, ids])

    return docs.select(*others, text).mapInArrow(run, docs.select(*others).schema.add(ids, "binary"))


def revise_documents(docs: DataFrame, path: str, old: str, ids: str, new: str) -> DataFrame:
    """Bring the ids of edited documents up to date, encoding only the words at each change.

    `old` and `new` name the texts before and after the edit and `ids` the ids
    of the old one, as `encode_documents` makes them. Null texts count as empty.
    Returns docs with the ids replaced.
    """
    held = vocabulary(docs.sparkSession, path)
    others = [c for c in docs.columns if c not in (old, ids, new)]
    kept = [*others, old, new]

    def run(batches):
        bpe = codec(held.value)
        for batch in batches:
            for start, end in text_slices(batch.column(len(others)), SEGMENT):
                part = batch[start:end]
                rows = zip(*(c.to_pylist() for c in part.columns[-3:]), strict=True)
                coded = pa.array((bpe.revise(a or "", c or b"", b or "") for a, b, c in rows), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], coded], [*kept, ids])

    return docs.select(*kept, ids).mapInArrow(run, docs.select(*kept).schema.add(ids, "binary"))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of the bytes they decode to.

    Ids are digested as little-endian unsigned 32-bit integers. A null text
    counts as empty; every row gives one row, repeated rows and null ids included.
    """
    held = vocabulary(docs.sparkSession, path)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches):
        bpe = codec(held.value)
        for batch in batches:
            for a, b in text_slices(batch.column(1), SEGMENT):
                rows = []
                for text in batch.column(1)[a:b].to_pylist():
                    ids = bpe.encode(text)
                    digests = (hashlib.sha256(data).hexdigest() for data in (ids, bpe.decode(ids)))
                    rows.append((len(ids) // 4, *digests))
                columns = map(pa.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def round_trip_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the vocabulary for many languages."""
    return round_trip_digests(load_table(spark, root, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))
