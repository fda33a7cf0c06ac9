"""Quality, rules and toxicity on made-up texts, against brute-force counts and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from seagrid.llm import profile_rules, quality, toxicity

SCHEMA = "doc_id bigint, text string, lang string, score string"
ODD = [None, "", " \n ", "one", "a b a b a b a b", "É é\x1cè  x\nÉ é\x1cè  x\n\n", "# * | $\n" * 40, "w" * 30000]


def prose(rng, words=80):
    text = [rng.choice("the of and to harbour sails were in a calm wind that day for boats it was".split()) for _ in range(words)]
    return ". ".join(" ".join(text[i : i + 8]).capitalize() for i in range(0, words, 8)) + "."


def test_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + [prose(rng, n) for n in (5, 60, 300)] + ["\n".join([prose(rng, 20), prose(rng, 20)] * 2)]
    got = profile_rules.apply_rules(spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    for r in sorted(got, key=lambda r: r.doc_id):
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r)[1:6] == want
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_tables_and_noise_are_far_from_prose(spark):
    rng = random.Random(3)
    clean = [prose(rng) for _ in range(60)]
    noise = [" | ".join(f"{rng.randrange(10**6)}x#" for _ in range(80)), " ".join(f"{w}***" for w in prose(rng).upper().split())]
    rows = [(i, t, "en" if i % 2 else None, None) for i, t in enumerate(clean + noise)]
    kept = {r.doc_id: r.kept for r in profile_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] for i in range(60) if not kept[i] is None and len(set(clean[i].split())) > 10) and not kept[60] and not kept[61]


def test_text_of_ordinary_characters_without_common_words_is_rejected(spark):
    rng = random.Random(5)

    def invented(found):
        return "".join(rng.choices("bcdgklmz", k=len(found[0])))

    # Texts of which about a quarter are common words, and one of made-up words with the same letters, lengths and marks.
    clean = [re.sub("[a-z]+", lambda m: m[0] if rng.random() < 0.4 else invented(m), prose(rng, 200)) for _ in range(60)]
    strange = re.sub("[a-z]+", invented, clean[0].lower()).replace(". b", ". B")
    rows = [(i, t, "en", "x") for i, t in enumerate(clean)] + [(60, strange, None, "x")]
    got = {r.doc_id: r for r in profile_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[60].chars_distance < profile_rules.CHARS_APART and not got[60].base_failed and not got[60].kept
    assert all(got[i].kept for i in range(60) if not got[i].base_failed) and not got[0].base_failed


def test_distance_is_zero_for_equal_and_one_for_disjoint():
    p = np.array([[1.0, 1, 0, 0], [0, 0, 2, 2]])
    assert np.allclose(profile_rules.distance(p, p), [[0, 1], [1, 0]])


def check_scores(got, truth, least):
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 20
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) >= least


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    texts = {i: prose(rng) if i % 3 else " ".join(["SALE!!"] * 30 + [str(rng.random())] * 9) for i in range(300)}
    rows = [(i, t, None, "x") for i, t in texts.items()] + [(1000 + i, t, "en", None) for i, t in enumerate(ODD)] + [(None, "x", "", "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    got = quality.score_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(got) == len(rows)
    check_scores(got, {i: int(i % 3 > 0) for i in texts}, 0.95)
    assert {r.score for r in quality.score_quality(spark.createDataFrame(rows, SCHEMA), labels.limit(0)).collect()} == {1.0}


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Invented insults in clean text, made up for the test.
    rng = random.Random(6)
    texts = {}
    for i in range(400):
        sentences = prose(rng, 64).split(". ")
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += f" you zworgle{rng.choice(['', 's', 'ish'])}"
        texts[i] = ". ".join(sentences)
    rows = [(i, t, None, "x") for i, t in texts.items()] + [(1000 + i, t, "en", None) for i, t in enumerate(ODD)] + [(None, "x", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    check_scores(got, {i: int(i % 4 == 0) for i in texts}, 0.95)
    found = toxicity.toxic_sentences(docs, toxicity.train(docs, labels)).collect()
    assert np.mean(["zworgle" in r.text for r in found]) > 0.9 and len({r.doc_id for r in found}) > 80
    assert max(r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()) < 0.01
