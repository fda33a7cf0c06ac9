"""Encoding, token files and packing, against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from seagrid.llm import bpe, packing, token_files

# Made up for the test: odd white space, special tokens, scripts, long words.
TEXTS = [
    "Hello  wORld<|endoftext|> x",
    "Σας ΣΑΣ a\x1cb  c",
    "",
    None,
    "don't it's 123 ½ é İ é",
    "a​b c\x85d \x1f",
    "  a  \n b\n\n",
    "x" * 3000,
    "ab" * 2000 + " q",
    "日本語 ١٢٣ 🎉🎉!! 'll 's'",
    "the same the same the same",
    "the same the same the same",
    " " * 5000 + "end",
]
ROWS = [(i if i != 4 else None, t, f"s{i % 3}" if i != 5 else None, 1) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "s0", 1)]
SCHEMA = "doc_id bigint, text string, source string, start int"


def ids_of(name, text):
    return Tokenizer.from_file(bpe.vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_equal_the_library(name):
    own, library = bpe.Bpe(open(bpe.vocabulary_path(name)).read()), Tokenizer.from_file(bpe.vocabulary_path(name))
    for text, coded in zip(TEXTS, own.encode(TEXTS), strict=True):
        ids = np.frombuffer(coded, "<u4")
        assert ids.tolist() == ids_of(name, text)
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_digests_of_documents(spark):
    got = bpe.round_trip_digests(spark.createDataFrame(ROWS, SCHEMA), bpe.vocabulary_path("word_bpe_49k.json")).collect()
    want = []
    for i, text, *_ in ROWS:
        ids = ids_of("word_bpe_49k.json", text)
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:3]) for r in got)
    assert bpe.round_trip_digests(spark.createDataFrame([], SCHEMA), bpe.vocabulary_path("word_bpe_49k.json")).count() == 0


def test_documents_survive_encoding_and_decoding(spark):
    path = bpe.vocabulary_path("byte_bpe_50k.json")
    docs = spark.createDataFrame(ROWS, SCHEMA)
    back = bpe.decode_documents(bpe.encode_documents(docs, path), path)
    assert sorted(str((r.doc_id, r.text, r.source)) for r in back.collect()) == sorted(
        str((i, t or "", s)) for i, t, s, _ in ROWS
    )


def test_codes_give_any_token():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 50256, 65536, 2**32 - 1], 5000).astype(np.uint32)
    codes = token_files.Codes(token_files.pack_codes(ids))
    places = np.random.default_rng(2).integers(0, 5000, 700)
    assert (codes.take(places) == ids[places]).all()
    assert len(token_files.Codes(token_files.pack_codes(ids[:0]))) == 0


def test_token_table_keeps_documents_in_order(spark, scratch):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    token_files.write_token_table(docs, bpe.vocabulary_path("byte_bpe_50k.json"), f"{scratch}/t")
    got = sorted(map(tuple, token_files.read_token_table(spark, f"{scratch}/t", check=True).collect()), key=lambda r: r[1])
    want = {str(i): [*ids_of("byte_bpe_50k.json", t), 2] for i, t, *_ in ROWS}
    assert [r[0] for r in got] == [None, 0, 1, 2, 3, 5, 6, 7, 8, 9, 9, 10, 11, 12]
    start = 0
    for doc_id, at, n, crc in got:
        ids = want[str(doc_id)]
        assert (at, n, crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += n
    token_files.write_token_table(docs.limit(0), bpe.vocabulary_path("byte_bpe_50k.json"), f"{scratch}/e")
    assert token_files.read_token_table(spark, f"{scratch}/e").count() == 0


@pytest.mark.parametrize("shares", [None, {"s0": 0.7, "s1": 0.2}])
def test_packing_holds_every_token_once(spark, shares):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = bpe.vocabulary_path("word_bpe_49k.json")
    got = packing.pack_documents(docs, path, sequence=256, lump=8, shares=shares).collect()
    tokens = sum(len(ids_of("word_bpe_49k.json", t)) + 1 for _, t, *_ in ROWS)
    assert sum(r.length for r in got) == tokens
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(ends) == list(range(len(ends)))
    assert all(n == 256 or n & (n - 1) == 0 for n in ends.values())
    whole = sorted((r for r in got if r.doc_id == 8), key=lambda r: r.start)
    assert np.frombuffer(b"".join(r.ids for r in whole), "<u4").tolist() == [*ids_of("word_bpe_49k.json", TEXTS[8]), 2]
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_every_sequence_has_the_target_mixture():
    totals = [300_000, 60_000, 30_000, 10_000]
    mixture = packing.Mixture.of(totals, totals, 1000, 10)
    counts = np.zeros((401, 4), int)
    for source, total in enumerate(totals):
        starts = np.arange(0, total, 500)
        run, _, length, number, _ = mixture.cuts(np.full(len(starts), source), starts, np.full(len(starts), 500))
        np.add.at(counts[:, source], number, length)
        assert (np.bincount(run, length) == 500).all()
    inner = counts[:399] / 1000
    assert (counts[:400].sum(axis=1) == 1000).all()
    assert np.abs(inner - np.array(totals) / 400_000).max() < 0.03
