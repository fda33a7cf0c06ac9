"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from seagrid.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def counted(rows: list[tuple]) -> dict[str, int]:
    words: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def brute_force(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def made_up_documents(n: int) -> list[tuple]:
    """Texts of few letters, so that words have many near ones and runs of equal letters."""
    rng = random.Random(4)
    stems = ["".join(rng.choices("aabÀß", k=rng.randrange(6, 12))) for _ in range(60)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(40):
            w = stems[min(int(rng.expovariate(0.15)), 59)]
            if rng.random() < 0.2:
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "a", "B", "÷"]) + w[at + rng.randrange(2) :]
            words.append(w)
        rows.append((i, " ,9".join(words)))
    return [*rows, rows[0], rows[0], (None, rows[1][1]), (None, None), (n, ""), (n + 1, "z" * 50_000), (n + 2, "z" * 50_000)]


@pytest.mark.parametrize("index_words", [1 << 15, 40])
def test_equals_comparing_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rows = made_up_documents(400)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    want = brute_force(counted(rows))
    assert len(want) > 300 and sum(f is not None for f, *_ in want.values()) > 50
    assert got == want


def test_searches_in_small_indexes():
    rng = random.Random(9)
    for letters in ("ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyzäöüß"):
        words = sorted({"".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(500)} - {""})
        data = [w.encode("latin-1") for w in words]
        for left_first in (True, False):
            read = data if left_first else [w[::-1] for w in data]
            index = spelling.SuffixRanks([w[::-1] for w in read])
            query, found = index.near(read, np.ones(len(words), np.int64), left_first)
            edge = 0 if left_first else -1
            # A letter left out of a run that begins at the exact letter can't be told from that letter itself.
            want = {
                (a, b)
                for a in words
                for b in words
                if one_apart(a, b) and len(b) <= len(a) and a[edge] == b[edge : edge + 1 or None] and len(a) > 1
            }
            pairs = [(words[q], words[f]) for q, f in zip(query, found, strict=True)]
            assert len(pairs) == len(set(pairs))
            assert set(pairs) <= want
            missing = want - set(pairs)
            assert all(not left_first and a[:-1].endswith(a[-1]) for a, _ in missing)


def test_forms_are_followed_to_the_end(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(17)]
    forms = spark.createDataFrame([*chain, ("v", "w16")], "word string, form string")
    assert {r.root for r in spelling.follow_forms(forms).collect()} == {"w17"}


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, "short words"), (2, None)], "doc_id bigint, text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.limit(0)).count() == 0
