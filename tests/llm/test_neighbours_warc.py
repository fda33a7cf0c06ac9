"""Neighbour search against brute force, and derivatives of made-up web captures."""

from __future__ import annotations

import gzip
import os
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seagrid.llm import neighbours, warc


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    bad = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([*rows, rows[7], *((i, v, None) for i, v in bad)], "vec_id bigint, embedding array<float>, score string")
    got = neighbours.nearest(table).collect()
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 1500, 20):
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(score, 12)))[:20]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], exact[[r.vec_id for r in own]] @ exact[query])
        hits += len(set(best.tolist()) & {r.vec_id for r in own})
        if query in (100, 120):
            assert [r.vec_id for r in own][:3] == [i for i in (100, 101, 102, 103) if i != query][:3]
    assert len(got) == 75 * 20 and hits / len(got) >= 0.9
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_queries_far_from_the_dense_groups_get_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 32)) * 0.15
    lone = np.arange(0, 3000, 200)
    vectors[lone] = rng.normal(size=(len(lone), 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 150 and {len(f) for f in found.values()} == {20}
    score = vectors @ vectors.T
    np.fill_diagonal(score, -np.inf)
    assert np.mean([len(found[q] & set(np.argsort(-score[q])[:20].tolist())) for q in found]) >= 0.9 * 20
    few = neighbours.nearest(table.where("vec_id < 15")).collect()
    assert [(r.query_id, r.rank) for r in sorted(few, key=lambda r: r["rank"])] == [(0, i) for i in range(1, 15)]


def test_probing_finds_every_code_in_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (3000, 8), dtype=np.uint8)
    index = neighbours.CodeIndex(codes)
    for radius in (0, 9, 20, 27):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(axis=1) <= radius)
        assert index.within(codes[5], radius).tolist() == want.tolist()


PAGE = "<html><head><title>A &amp; B</title></head><body><p>One  two</p><script>no()</script><a href='/x?a=1&amp;b=2'>Thrée</a><br>four</body></html>"


def record(kind="response", page=PAGE, content="text/html; charset=utf-8"):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {content}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n{page}".encode()
    top = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://example.org/\r\nContent-Length: {len(http)}\r\n\r\n"
    return top.encode() + http + b"\r\n\r\n"


def test_derivatives_refer_to_their_response(spark, scratch):
    records = [record(), None, b"", b"noise", record("request"), record(page="", content="image/png"), record(page="plain", content="text/plain; charset=none")]
    table = spark.createDataFrame([(bytearray(r) if r is not None else None, 1) for r in records], "record binary, content int")
    got = warc.build_derivatives(table).collect()
    assert sorted(r.record_type for r in got) == ["conversion"] * 2 + ["metadata"] * 3
    text = next(r for r in got if r.record_type == "conversion" and "One" in r.content)
    assert text.content == "One two\nThrée\nfour" and text.refers_to == "<urn:uuid:1>"
    assert text.source_headers["set-cookie"] == "a, b" and text.target_uri == "http://example.org/"
    assert text.payload_digest == warc.digest(PAGE.encode()) and text.block_digest == warc.digest(text.content.encode())
    about = next(r for r in got if r.record_type == "metadata" and "title" in r.content)
    assert "title: A & B\r\n" in about.content and "outlink: /x?a=1&b=2\r\n" in about.content
    warc.write_warc(warc.build_derivatives(table), f"{scratch}/w")
    blob = b"".join(gzip.open(f"{scratch}/w/{f}").read() for f in os.listdir(f"{scratch}/w") if f.endswith(".gz"))
    assert blob.count(b"WARC/1.1\r\n") == 5 and b"WARC-Refers-To: <urn:uuid:1>\r\n" in blob
    assert blob.count(b"\r\nsourceHeader: set-cookie: a, b\r\n") == 3


# The same by plain patterns, which take long on unclosed elements.
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)


@given(st.lists(st.sampled_from(["<script>", "</script >", "<HEAD a=1>", "</head>", "<!--", "-->", "<style", ">", "<", "a", "\n", "<title>", "</title>", "ſ"]), max_size=30).map("".join))
def test_hidden_elements_and_tags_are_those_of_plain_patterns(page):
    assert warc.without_hidden(page) == HIDDEN.sub(" ", page)
    plain = warc.html.unescape(warc.TAG.sub(" ", warc.BREAK.sub("\n", HIDDEN.sub(" ", page))))
    assert warc.page_text(page).split() == plain.split()
    title = re.search(r"<title\b[^>]*>(.*?)</title", page, re.S | re.I)
    assert warc.page_title(page) == (" ".join(title[1].split()) if title else None)


@pytest.mark.parametrize("part", ["<script>", "<!--", "<", "<a ", "<title", "<title>", "<p", "<a href ", "<head><style>"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(part):
    start = time.process_time()
    assert len(warc.derive(record(page=part * (1_000_000 // len(part))))) == 2
    assert time.process_time() - start < 10
