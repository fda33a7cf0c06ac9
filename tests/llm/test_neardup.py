"""Near-duplicate groups against all pairs of small sets of made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from seagrid.llm.components import connected
from seagrid.llm.neardup import FILTER_BITS, near_duplicates, possibly_in

SCHEMA = "doc_id bigint, text string, node string"


def brute_force(rows):
    """doc_id, number of shingles and smallest linked doc_id of each row."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return sorted((str(r[0]), len(sets[i]), str(least.get(root(i)))) for i, r in enumerate(rows))


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return out


def test_groups_equal_all_pairs(spark):
    # Made up for the test: families around a common text, chains of edits, short and odd texts.
    rng = random.Random(5)
    texts = []
    for size in (12, 60, 150, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, rng.randrange(1 + size // 15))) for _ in range(25)]
        step = base
        for _ in range(10):
            step = edited(rng, step, max(1, size // 80))
            texts.append(" ".join(step))
    texts += ["one two", "One TWO", "É a b", "é a b", "", None, " \n", "a b c d e", "a\x1cb c d e f", "x" * 20000, texts[0].upper(), texts[0]]
    rows = [(i * 7 % 1000, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "only here with five words", "x"), (None, texts[40], None)]
    rng.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chain_is_one_group(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a int, b int")
    assert {(r.node, r.label) for r in connected(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_the_bit_map_loses_no_wanted_row_and_tells_most_others(spark):
    rows = spark.range(2000).select("id", F.xxhash64("id").alias("text_hash"))
    edges = spark.createDataFrame([(-1, 0), (-2, FILTER_BITS), (-3, -1), (-4, 32768)], "id long, text_hash long")
    wanted = rows.where("id % 10 = 0").unionByName(edges)
    found = possibly_in(rows.unionByName(edges), "text_hash", wanted.select(F.col("text_hash").alias("hash")))
    ids = {r["id"] for r in found.select("id").collect()}
    assert {*range(0, 2000, 10), -1, -2, -3, -4} <= ids and len(ids) < 220


def test_similarities_that_bands_would_miss_are_rejected(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    with pytest.raises(ValueError, match="80 percent"):
        near_duplicates(docs, percent=55)
