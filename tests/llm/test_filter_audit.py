"""The filter audit against a run of every order, document by document."""

from __future__ import annotations

import random
from itertools import permutations

from seagrid.llm import filter_audit


def fails(texts: list[tuple], doc_id, text: str) -> set[str]:
    """Plain statement of the five conditions."""
    words = text.encode().split()
    return {
        name
        for name, failed in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in texts),
        }.items()
        if failed
    }


def brute_force(texts: list[tuple], good: set[int], toxic: set[int]) -> dict:
    judged = [(i, s or "", fails(texts, i, t or "")) for i, s, t in texts]
    out = {}
    for part in {s for _, s, _ in judged}:
        rows = [(i, f) for i, s, f in judged if s == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                redundant = sum(name in r[1] for r in rows) - len(gone)
                left = [r for r in left if name not in r[1]]
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    redundant,
                    sum(r[1] == {name} for r in rows),
                    sum(r[0] in good for r in gone),
                    sum(r[0] in toxic for r in gone),
                ]
        for (p, order, step), numbers in out.items():
            if p == part:
                numbers.append(removed_by[order[step - 1]])
    return out


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    texts = []
    for i in range(120):
        stems, kinds = ["sea", "wind", "Ähre", "BOAT"], rng.choice([5, 5000])
        words = [rng.choice(stems) + str(rng.randrange(kinds)) for _ in range(rng.choice([0, 50, 199, 200, 300]))]
        texts.append((i, rng.choice(["a", "b", None, ""]), " ".join(words) + rng.choice(["", "", " #", "\x1c", " \x0b"])))
    texts += [(i + 200, "copies", rng.choice(texts[:10])[2]) for i in range(40)]
    # Rows without text or id, and a repeated row.
    return [*texts, (300, "a", None), (301, "b", None), (None, "a", texts[3][2]), (None, None, None), texts[5], texts[5]]


def test_equals_running_every_order(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id bigint, source string, text string, mask int")
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 240, 2)] + [(0, 1, None), (0, 1, None), (2, None, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    got = filter_audit.audit_orders(
        filter_audit.document_failures(docs), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    )
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()} == brute_force(texts, good, toxic)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.document_failures(docs), labels).count() == 0


def test_fields_hold_large_counts():
    outcomes = filter_audit.StepOutcomes(3)
    many = (1 << 62) + 12_345
    kept, removed, redundant, unique = outcomes.unpack(many * outcomes.of_mask[0b011] + 5 * outcomes.of_mask[0])
    assert kept[0].tolist() == [5, 5, 5]
    assert removed[0].tolist() == [many, 0, 0]
    assert redundant[0].tolist() == [0, many, 0]
    assert not unique.any()


def test_long_texts_are_read_in_segments():
    text = "word other " * 400_000
    assert filter_audit.text_failures(text.encode(), len(text)) == 0b0010
