"""Recurring lines and the whole pipeline on small made-up corpora."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from seagrid.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, words=60):
    """Invented sentences of eight words."""
    text = ""
    for i in range(words // 2):
        invented = "".join(map(rng.choice, ("bcdfgh", "aeiou", "klmnp", "aeiou", "rstvz", "aeo", "nm")))
        text += f"{rng.choice('the of and to in a is that'.split())} {invented}{'. ' if i % 4 == 3 else ' '}"
    return text.strip()


def test_templates_with_variable_fields_are_dropped_after_the_first(spark):
    rng = random.Random(1)
    names = ["Ann", "Bob", "Cleo", "Dan", "Eve"]
    own = [prose(rng) for _ in range(6)]
    texts = [f"{own[i]}\nLast updated on {i + 1} May 2021 at 9:3{i}\nThis page was written by {names[i]} for the club" for i in range(5)]
    texts.append(f"{own[5]}\nshared by two\n\n12 34\n")
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    rows += [(10, "shared by two\n12 34", None, None, None), (11, "12 34", "", "", 0), (12, None, None, None, None), (13, "", "", "", 0), (None, own[0], "", "", 0)]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "lines_dropped"]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in got.collect()}
    assert got[0] == (texts[0], 0)
    assert all(got[i] == (own[i], 2) for i in range(1, 5))
    assert got[10] == ("12 34", 1) and got[None] == ("", 1)
    assert all(got[i] == (text, 0) for i, text, *_ in rows[5:] if i not in (10, None))
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prose_with_equal_beginnings_stays(spark):
    rng = random.Random(2)
    rows = [(i, f"In the morning {prose(rng, 20)}", "en", "s", 1) for i in range(60)]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.lines_dropped for r in got) == 0


def test_an_unchanged_line_is_dropped_from_its_second_document_on(spark):
    passage = prose(random.Random(4))
    texts = [f"{passage}\nopened in 1987", f" {passage}\nopened in 1987", "opened in 1988\n12 34"]
    got = drop_recurring_lines(spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts[:2])], SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in got} == {0: (texts[0], 0), 1: ("", 2)}
    got = drop_recurring_lines(spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts[1:])], SCHEMA)).collect()
    assert [r.lines_dropped for r in got] == [0, 0]


def test_unrelated_lines_of_equal_start_and_length_stay(spark):
    one, other = "In the morning boats leave the quiet harbour early", "In the morning nobody reads these long printed letters"
    rows = [(i, text, "en", "s", 1) for i, text in enumerate([one, other, other])]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == one and got[1] == other


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with invented insults, noise, copies and boilerplate, made up for the test."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    docs, toxic = [], []
    for i in range(300):
        text = prose(rng, 160) + "\n" + prose(rng, 90)
        if i % 10 == 0:
            text, _ = text.replace(" the ", " you zworglish ", 2), toxic.append(i)
        docs.append((i, text, "en", f"s{i % 3}", len(text)))
    docs += [(400 + i, docs[5][1], "en", "s0", 1) for i in range(2)]
    docs += [(500, " | ".join("x#%d" % rng.randrange(10**6) for _ in range(200)), "en", "s1", 1), (501, "short", None, None, None), (502, None, None, None, None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_copies_that_share_four_fifths_of_their_shingles_are_kept_once(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 1) for i, t in enumerate([words, changed])], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [0]


def test_pipeline_keeps_clean_documents_once(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in pieces}
    clean = {i for i in range(300) if i % 10}
    assert len(clean - kept) <= 5
    assert len({i for i in range(0, 300, 10)} & kept) <= 2
    assert not kept & {400, 401, 500, 501, 502}


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == 0


def test_repeated_rows_and_rows_without_an_id_leave_once(spark):
    rng = random.Random(8)
    one, other, third = (prose(rng, 100) for _ in range(3))
    rows = [(1, one), (1, one), (1, one), (None, other), (None, other), (None, third), (7, third), (2, None), (2, None)]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], SCHEMA)
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    texts = [r.text for r in got.collect()]
    assert sorted(map(str, texts)) == sorted([one, other, third, "None"])


def test_a_clean_row_without_an_id_keeps_no_toxic_one(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 300")
    anonymous = docs.selectExpr("CASE WHEN doc_id >= 250 THEN null ELSE doc_id END AS doc_id", "text", "lang", "source", "n_chars")
    left = corpus_pipeline.clean_language(spark, anonymous, tables).where("doc_id IS NULL").collect()
    assert len(left) >= 40 and sum("zworglish" in r.text for r in left) <= 1
