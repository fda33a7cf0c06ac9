"""Byte-pair encoding and decoding with the vocabulary files of the `tokenizers` library.

Merges are found with a segment tree. Its leaves hold the merge rank of every
adjacent pair of symbols and each node the smallest (rank, position) below it,
so the root names the leftmost pair of lowest rank. A merge changes three
leaves, each repaired in a logarithmic number of steps, and the word is done
when the root holds no rank. Many words are encoded at once: the trees of words
of similar length lie in one array and advance together.

Texts are cut at white space, where no token can cross, and the ids of the
pieces met so far are kept in a bounded table, since most words recur.
"""

from __future__ import annotations

import ctypes
import hashlib
import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.sources.tables import load_table

# White space as the vocabulary files' patterns understand it; Python's own \s also has U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.int64(1 << 62)
#: Memory, in bytes, for the ids of recurring pieces of text in one Python worker.
KEPT_BYTES = 96 << 20
#: Bytes of text that are encoded at once.
SLICE_BYTES = 1 << 21
#: Symbols in the trees that advance together.
TREE_SYMBOLS = 1 << 16


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one byte-pair vocabulary, given as the JSON text of its file.

    `encode` equals `Tokenizer.encode(text, add_special_tokens=False)` and
    `decode` equals `Tokenizer.decode(ids, skip_special_tokens=False)`.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        vocab: dict[str, int] = dict(model["vocab"])
        end = model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(*vocab.values(), *special.values()) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * (self.size + 1) + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        symbols = byte_symbols()
        self.byte_ids = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.last_ids = np.array([vocab[s + end] for s in symbols], dtype=np.int64)

        steps = spec["normalizer"] or {"normalizers": []}
        kinds = [s["type"] for s in steps.get("normalizers", [steps])]
        if not set(kinds) <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"normalizers {kinds} are not supported")
        self.composed, self.lower = "NFC" in kinds, "Lowercase" in kinds
        before = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        own = next((p["pattern"]["Regex"] for p in before if p["type"] == "Split"), None)
        pattern = (own or BYTE_LEVEL_PATTERN).replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]")
        self.pattern = regex.compile(pattern.replace(r"\S", f"[^{SPACE}]"))
        # A piece of text is a word with the white space before it, or a bare word where white space is dropped.
        self.cut = re.compile(f"[^{SPACE}]+" if own else f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.plain_split = bool(own)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.marks = tuple(special)
        self.special_ids = {t: np.uint32(i).tobytes() for t, i in special.items()}

        self.byte_decoder = None
        if (spec["decoder"] or {}).get("type") == "ByteLevel":
            back = {s: b for b, s in enumerate(symbols)}
            self.byte_decoder = [
                bytes(back[c] for c in t) if all(c in back for c in t) else t.encode() for t in self.tokens
            ]
        # When the newer half of the kept pieces is full, it becomes the older one.
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NO_MERGE where the pair does not merge; -1 is no symbol."""
        keys = left * (self.size + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys.take(at, mode="clip") == keys, self.pair_ranks.take(at, mode="clip"), NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids, as little-endian 32-bit integers, of words given as UTF-8 bytes."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, TREE_SYMBOLS // width)
            for i in range(0, len(rows), step):
                part = rows[i : i + step]
                ids, counts = self._merge_block(b"".join([words[r] for r in part]), lengths[part], width)
                blob, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
                for row, start, end in zip(part.tolist(), [0, *ends], ends, strict=False):
                    out[row] = blob[start:end]
        return out

    def _merge_block(self, joined: bytes, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most `width` bytes, a power of two, and how many ids each word has.

        Symbols of a word stand at places 1 to its length, between two empty
        places. The leaf of place p, at p - 1, is the pair it forms with the next
        symbol; the last leaf is never a pair and also serves the empty first place.
        """
        n, levels, row = len(lengths), width.bit_length() - 1, width + 2
        ends = np.cumsum(lengths)
        raw = np.frombuffer(joined, dtype=np.uint8)
        ids = self.byte_ids[raw]
        ids[ends - 1] = self.last_ids[raw[ends - 1]]
        place = np.arange(len(raw)) - np.repeat(ends - lengths, lengths)
        word = np.repeat(np.arange(n), lengths)
        symbol = np.full(n * row, -1)
        symbol[word * row + place + 1] = ids
        after = np.tile(np.arange(1, row + 1), n)
        before = np.tile(np.arange(-1, row - 1), n)

        tree = np.full((n, 2 * width), NO_MERGE)
        rank = self.ranks(ids[:-1], ids[1:])
        pair = np.flatnonzero((rank < NO_MERGE) & (word[:-1] == word[1:]))
        tree[word[pair], width + place[pair]] = rank[pair] * width + place[pair]
        for level in range(levels - 1, -1, -1):
            a, b = 1 << level, 2 << level
            np.minimum(tree[:, b : 2 * b : 2], tree[:, b + 1 : 2 * b : 2], out=tree[:, a:b])
        tree = tree.reshape(-1)

        active = np.flatnonzero(tree[1 :: 2 * width] < NO_MERGE)
        while len(active):
            cell, root = active * row, active * (2 * width)
            top = tree.take(root + 1)
            at = (top & (width - 1)) + 1
            new = self.merged.take(top >> levels)
            gone, prior = after.take(cell + at), before.take(cell + at)
            follow = after.take(cell + gone)
            symbol[cell + at] = new
            symbol[cell + gone] = -1
            after[cell + at] = follow
            before[cell + follow] = at
            left = np.concatenate([symbol.take(cell + prior), new])
            rank = self.ranks(left, np.concatenate([new, symbol.take(cell + follow)]))
            leaf = np.concatenate([prior, at, gone]) - 1 & width - 1
            base = np.concatenate([root, root, root])
            two = leaf[: len(rank)]
            tree[base + width + leaf] = np.concatenate(
                [np.where(rank < NO_MERGE, rank * width + two, NO_MERGE), np.full(len(active), NO_MERGE)]
            )
            node = leaf + width
            for _ in range(levels):
                pairs = base + (node & ~1)
                node >>= 1
                tree[base + node] = np.minimum(tree.take(pairs), tree.take(pairs + 1))
            active = active[tree.take(root + 1) < NO_MERGE]

        held = symbol >= 0
        return symbol[held].astype("<u4"), held.reshape(n, row).sum(axis=1)

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces of text to the kept table."""
        words: list[bytes] = []
        counts: list[int] = []
        for piece in pieces:
            text = piece
            if self.composed and not text.isascii():
                text = unicodedata.normalize("NFC", text)
            if self.lower:
                # Character by character: a final sigma stays an ordinary one.
                text = text.replace("Σ", "σ").lower()
            if text.isalpha() or (text[0] == " " and text[1:].isalpha()):
                # Letters alone are one match of the pattern.
                words.append(text.encode("utf-8"))
                counts.append(1)
            else:
                found = self.pattern.findall(text)
                words += [w.encode("utf-8") for w in found]
                counts.append(len(found))
        ids = self.merge_words(words)
        start = 0
        for piece, count in zip(pieces, counts, strict=True):
            self.kept[piece] = ids[start] if count == 1 else b"".join(ids[start : start + count])
            start += count
        # Strings, their ids and dictionary entries take about 200 bytes beside their content.
        self.held += 200 * len(pieces) + 2 * sum(map(len, pieces)) + sum(map(len, ids))

    def _pieces(self, text: str) -> list[str]:
        if self.plain_split and text.isascii() and not re.search("[\x1c-\x1f]", text):
            return text.split()
        return self.cut.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        parts = [
            self.special.split(t) if any(m in t for m in self.marks) else [t] for t in (t or "" for t in texts)
        ]
        cut = [[self._pieces(s) if s not in self.special_ids else s for s in p] for p in parts]
        if self.held > KEPT_BYTES // 2:
            self.older, self.kept, self.held = self.kept, {}, 0
        new = set().union(*(s for p in cut for s in p if isinstance(s, list))).difference(self.kept)
        known = new.intersection(self.older)
        self.kept.update(zip(known, map(self.older.__getitem__, known), strict=True))
        self.held += 220 * len(known)
        self._learn(list(new.difference(known)))
        get = self.kept.__getitem__
        return [
            b"".join(self.special_ids[s] if isinstance(s, str) else b"".join(map(get, s)) for s in p) for p in cut
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids, special tokens included."""
        if self.byte_decoder:
            return b"".join(map(self.byte_decoder.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def codec(text: str) -> Bpe:
    """The encoder of a vocabulary file's content, built once in each Python worker."""
    return Bpe(text)


def vocabulary(spark: SparkSession, path: str):
    """The vocabulary file at a path on the driver's machine, sent to all executors (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _find_trim():
    try:
        return ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):  # C libraries other than glibc give memory back by themselves
        return lambda pad: 0


_trim = _find_trim()


def text_slices(texts: pa.Array, most: int = SLICE_BYTES):
    """(start, end) ranges of a column of texts holding about `most` bytes each, so memory stays bounded.

    After the last one, freed memory goes back to the system: Python workers
    live on through later stages and would hold it beside their executor.
    """
    start = held = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + (n or 0) > most:
            yield start, i
            start, held = i, 0
        held += n or 0
    if start < len(texts):
        yield start, len(texts)
    pa.default_memory_pool().release_unused()
    _trim(0)


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace a text column by its token ids, binary little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids. Other columns are kept.
    """
    held = vocabulary(docs.sparkSession, path)
    others = [c for c in docs.columns if c != text]
    schema = docs.select(*others).schema.add(ids, "binary")

    def run(batches):
        bpe = codec(held.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for a, b in text_slices(texts):
                coded = bpe.encode(texts[a:b].to_pylist())
                kept = [batch.column(batch.schema.get_field_index(c))[a:b] for c in others]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(coded, pa.binary())], [*others, ids])

    return docs.mapInArrow(run, schema)


def decode_documents(coded: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace a column of ids, as `encode_documents` makes it, by the decoded text."""
    held = vocabulary(coded.sparkSession, path)

    @F.pandas_udf("string")
    def decoded(column):
        bpe = codec(held.value)
        return column.map(lambda b: bpe.decode(np.frombuffer(b or b"", dtype="<u4")))

    return coded.withColumn(text, decoded(ids)).drop(ids)


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids and of their decoded text.

    Ids are digested as decimal numbers joined by one space. A null text counts
    as empty; every row gives one row, repeated rows and null ids included.
    """
    held = vocabulary(docs.sparkSession, path)

    def run(batches):
        bpe = codec(held.value)
        numbers = list(map(str, range(bpe.size)))
        for batch in batches:
            texts = batch.column(1)
            for a, b in text_slices(texts):
                rows = []
                for coded in bpe.encode(texts[a:b].to_pylist()):
                    ids = np.frombuffer(coded, dtype="<u4")
                    listed = " ".join(map(numbers.__getitem__, ids.tolist()))
                    digests = (hashlib.sha256(s.encode()).hexdigest() for s in (listed, bpe.decode(ids)))
                    rows.append((len(ids), *digests))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], *(pa.array(c) for c in zip(*rows, strict=True))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def round_trip_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the lower-case word vocabulary."""
    return round_trip_digests(load_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"))
