"""Prefix-table encoding against the tiktoken library, appends, edits and unusual texts."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import numpy as np
import pytest
import tiktoken

from seagrid.llm import prefix_bpe
from seagrid.llm.bpe import BYTE_LEVEL_PATTERN, vocabulary_path

PATH = vocabulary_path("byte_bpe_multi_50k.tiktoken")
# Made-up strings: odd white space, scripts without spaces, contractions, digits and joined emoji.
ODD = [
    "", " ", "  ", "\n", " \n ", "a  b", "a \n b", "end. \n\n Start", "\tx  y　z ", "I'll we've 'tis don''t",
    "価格は12,300円です。", "สวัสดีครับ", "👩‍👩‍👧 ok 🏴", "́́a", "1234567890 12345", "\x00\x1c\x1d a", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe():
    return prefix_bpe.PrefixBpe(open(PATH).read())


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, open(PATH))}
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    alphabets = ["ab", "aeinst ", "the re'll \n\t", "éèàüñ ça", "0123 .,", "漢字かなカナ ", "абвг де", "-=#_*/ "]
    return ["".join(rng.choices("".join(rng.sample(alphabets, 2)), k=rng.randrange(1, 60))) for _ in range(n)]


def test_equals_the_library(bpe, library):
    for text in ODD + random_texts(5000) + [t.decode("utf-8", "ignore") for t in bpe.tokens]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert bpe.decode(ids).decode() == text


def test_every_token_is_its_own_encoding(bpe):
    for i, token in enumerate(bpe.tokens):
        assert prefix_bpe.PrefixTable(bpe, token).ids() == [i]


def test_appends_and_edits_of_a_word_fill_few_entries(bpe):
    rng = random.Random(6)
    data = bytes(rng.choices(b"abcdefghij", k=20_000))
    table = prefix_bpe.PrefixTable(bpe, data)
    table.append(b"klm")
    assert table.filled == 3
    for _ in range(50):
        at, gone = rng.randrange(len(table.data)), rng.randrange(4)
        table.update(table.data[:at] + bytes(rng.choices(b"abcxyz", k=rng.randrange(4))) + table.data[at + gone :])
        assert table.filled < 400
        assert table.ids() == prefix_bpe.PrefixTable(bpe, table.data).ids()


def test_revised_texts_equal_fresh_encodings(bpe):
    rng = random.Random(7)
    for old in random_texts(1500) + ODD:
        at = rng.randrange(len(old) + 1)
        new = old[:at] + rng.choice(["", " ", "x", "'l", "\n\n", " new words "]) + old[at + rng.randrange(3) :]
        assert bpe.revise(old, bpe.encode(old), new) == bpe.encode(new), (old, new)


def test_long_words_and_long_white_space_take_linear_time(bpe):
    start = time.monotonic()
    rng = random.Random(8)
    for text in ("".join(rng.choices("ACGT", k=1_000_000)), " " * 1_000_000, "x" + "\n" * 1_000_000, "ab " * 1_000_000):
        assert bpe.decode(bpe.encode(text)).decode() == text
    assert time.monotonic() - start < 60


def test_small_tables_of_kept_pieces_change_nothing(bpe):
    table = prefix_bpe.PieceTable(bpe._encode_piece, 1000)
    for text in random_texts(50) * 2:
        assert table[text] == bpe._encode_piece(text)
        assert table.held <= 500


def test_ranks_that_no_merges_give_are_rejected():
    single = [base64.b64encode(bytes([i])).decode() + f" {i}" for i in range(256)]
    with pytest.raises(ValueError, match="no merge"):
        prefix_bpe.PrefixBpe("\n".join([*single, base64.b64encode(b"abc").decode() + " 256"]))
    with pytest.raises(ValueError, match="single bytes"):
        prefix_bpe.PrefixBpe("\n".join(single[:200]))


def test_documents(spark, library):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = prefix_bpe.round_trip_digests(docs, PATH).collect()
    want = []
    for doc_id, text in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want.append((doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in (ids.tobytes(), (text or "").encode()))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert prefix_bpe.round_trip_digests(docs.limit(0), PATH).count() == 0


def test_revised_documents(spark, bpe):
    docs = spark.createDataFrame([(1, "old text here", 7), (2, None, 8)], "doc_id bigint, text string, ids int")
    coded = prefix_bpe.encode_documents(docs, PATH)
    edited = coded.join(docs.select("doc_id", "text"), "doc_id").selectExpr(
        "doc_id", "text", "ids", "concat_ws(' ', text, 'and more') AS now"
    )
    for row in prefix_bpe.revise_documents(edited, PATH, "text", "ids", "now").collect():
        assert bytes(row.ids) == bpe.encode(row.now)
